"""Read and write multi-member gzip files by byte range from Spark tasks.

Each file is valid gzip as a whole, and each member can also be decompressed independently.
Directories are URIs on any filesystem Arrow supports: a shared filesystem, HDFS, S3, GCS or Azure.
"""

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyarrow.fs import FileSystem

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4


def write_members(
    base_uri: str, suffix: str, members: Iterable[tuple], max_file_bytes: int = 2**30
) -> Iterator[tuple]:
    """Write each ``(content, *metadata)`` and yield ``(filename, offset, length, *metadata)``.

    Files have unique names and stay hidden until complete. Task retries therefore never overwrite
    existing output, and only files from the attempt that Spark accepts are referenced.
    """
    fs, root = _resolve_filesystem(base_uri)
    members = iter(members)
    for first_member in members:
        filename = f"{uuid.uuid4().hex}{suffix}"
        temp_path, offset = f"{root}/.{filename}.open", 0
        fs.create_dir(root)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            for content, *metadata in chain([first_member], members):
                length = file.write(
                    zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
                )
                yield filename, offset, length, *metadata
                offset += length
                if offset >= max_file_bytes:
                    break
        fs.move(temp_path, f"{root}/{filename}")


def read_members(base_uri: str, byte_ranges: Iterable[tuple]) -> Iterator[tuple]:
    """Yield ``(content, *metadata)`` for each ``(filename, offset, length, *metadata)``.

    Only the requested byte ranges are read. Consecutive ranges in the same file share a handle.
    """
    fs, root = _resolve_filesystem(base_uri)
    for filename, file_ranges in groupby(byte_ranges, itemgetter(0)):
        with fs.open_input_file(f"{root}/{filename}") as file:
            for _, offset, length, *metadata in file_ranges:
                yield zlib.decompress(
                    file.read_at(length, offset), _GZIP_WBITS
                ), *metadata


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
