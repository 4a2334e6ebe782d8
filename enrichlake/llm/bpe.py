"""Byte-level BPE encoding and decoding, using divide and conquer to encode long texts.

A long text is repeatedly halved, ignoring word boundaries, into short chunks (leaves) that are
encoded in parallel across the cluster. Two encoded halves are merged by re-encoding a window around
their boundary, doubling the window until the tokens at both of its ends are unchanged.

The result is exact. A token sequence is a valid BPE encoding if every adjacent pair is, and
pre-tokenization depends on only a few characters of context. Once the window matches over a margin
on both sides, no token outside it can change.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from enrichlake.llm.batches import Rows, map_rows
from enrichlake.llm.columns import doc_id, text_or_empty

# Standard byte-level BPE pre-tokenization. Long whitespace runs are consumed 64 characters at
# a time, which gives the same matches while limiting the regex engine's stack depth.
_PRETOKENIZE_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
    r"|(?:\s{64}(?=\s\s))*+\s+(?!\S)|\s"
)
# Bytes that map to themselves in a tokenizer file; the rest map to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_MIN_MARGIN = 16


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id (which is also the merge rank), plus the special tokens."""

    tokens: Sequence[bytes]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file. Executors do not need access to the file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a plain byte-level BPE with ids in order of merging"
            )
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        to_latin_1 = dict(enumerate(non_printable_bytes, 256))
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens_by_id = {
            token_id: text.encode() for text, token_id in special_tokens.items()
        } | {
            token_id: text.translate(to_latin_1).encode("latin-1")
            for text, token_id in config["model"]["vocab"].items()
            if text not in special_tokens
        }
        return cls(
            [tokens_by_id[token_id] for token_id in range(len(tokens_by_id))],
            special_tokens,
        )


class Codec:
    """Task-local tokenizer that encodes leaves, merges their tokens and decodes token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokens = vocabulary.tokens
        self.special = vocabulary.special
        self.margin = max([_MIN_MARGIN, *(len(text.encode()) for text in self.special)])

    def encode(self, text: str) -> np.ndarray:
        """Encode a text to token ids without splitting it into leaves."""
        return self._merger.encode_to_numpy(text, allowed_special="all").view(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        token_bytes = self._spelling.take(ids[(ids >= 0) & (ids < len(self.tokens))])
        [joined] = pc.binary_join(
            pa.ListArray.from_arrays([0, len(token_bytes)], token_bytes), b""
        )
        return joined.as_py().decode(errors="replace")

    def concatenate(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the token ids of consecutive leaves into the encoding of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self._join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        tokens = np.concatenate([left, right])
        margin = self.margin
        radius = 2 * margin
        while True:
            start = self._between_characters(tokens, max(len(left) - radius, 0), -1)
            stop = self._between_characters(
                tokens, min(len(left) + radius, len(tokens)), 1
            )
            old = tokens[start:stop]
            new = self.encode(self.decode(old))
            left_matches = start == 0 or np.array_equal(new[:margin], old[:margin])
            right_matches = stop == len(tokens) or np.array_equal(
                new[-margin:], old[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([tokens[:start], new, tokens[stop:]])
            radius *= 2

    def _between_characters(self, tokens: np.ndarray, index: int, step: int) -> int:
        """Move ``index`` by ``step`` past tokens that start with a UTF-8 continuation byte."""
        while 0 < index < len(tokens) and self.tokens[tokens[index]][0] & 0xC0 == 0x80:
            index += step
        return index

    @cached_property
    def _spelling(self) -> pa.Array:
        return pa.array(self.tokens, pa.binary())

    @cached_property
    def _merger(self) -> Encoding:
        special_ids = set(self.special.values())
        ranks = {
            token: rank
            for rank, token in enumerate(self.tokens)
            if rank not in special_ids
        }
        return Encoding(
            "leaf",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.special,
        )


def encode_texts(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    leaf_chars: int = 2**14,
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each ``doc_id``, ``text`` row to token ``ids``, matching the ``tokenizers`` library.

    Special tokens are recognized in the text but never added. A text of up to ``leaf_chars``
    characters is a single leaf and is encoded without a shuffle. Null and empty texts have no
    tokens, and nothing is truncated. Returns one row per input row, including duplicate rows and
    rows with duplicate or null ids. Empty input returns an empty DataFrame.

    ``round_trip`` adds a ``decoded`` column with the decoded text. This uses half the Python
    workers, and half the worker memory, of applying `decode_tokens` to the result.
    """

    def build_row(codec: Codec, key: int | None, ids: np.ndarray) -> tuple:
        return (key, ids, codec.decode(ids)) if round_trip else (key, ids)

    def encode_short_texts(rows: Rows) -> Rows:
        codec = Codec(vocabulary)
        return (build_row(codec, key, codec.encode(text)) for key, text in rows)

    def encode_leaves(rows: Rows) -> Rows:
        codec = Codec(vocabulary)
        return ((*metadata, codec.encode(leaf).tobytes()) for leaf, *metadata in rows)

    def merge_leaves(rows: Rows) -> Rows:
        codec = Codec(vocabulary)
        for key, n_rows, leaves in rows:
            ids = codec.concatenate([np.frombuffer(leaf, np.int32) for leaf in leaves])
            yield from repeat(build_row(codec, key, ids), n_rows)

    texts_df = docs_df.select(doc_id(), text_or_empty())
    is_long = F.length("text") > leaf_chars
    leaves_df = (
        texts_df.where(is_long)
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
        .select(
            "doc_id",
            "digest",
            F.posexplode(_split_into_leaves("text", leaf_chars)).alias("at", "leaf"),
        )
        .groupBy("leaf", "doc_id", "digest", "at")
        .count()
    )
    leaf_schema = "doc_id bigint, digest binary, at int, n_rows bigint, ids binary"
    grouped_leaves_df = (
        map_rows(leaves_df, encode_leaves, leaf_schema)
        .repartition("doc_id", "digest")
        .groupBy("doc_id", "digest", "n_rows")
        .agg(F.sort_array(F.collect_list(F.struct("at", "ids")))["ids"].alias("leaves"))
        .drop("digest")
    )
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    encoded_short_df = map_rows(texts_df.where(~is_long), encode_short_texts, schema)
    return encoded_short_df.union(map_rows(grouped_leaves_df, merge_leaves, schema))


def decode_tokens(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Null input returns null. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)

        def decode_row(row: pa.ListScalar) -> str | None:
            return (
                codec.decode(row.values.drop_null().to_numpy())
                if row.is_valid
                else None
            )

        for batch in batches:
            yield pa.array([decode_row(row) for row in batch], pa.string())

    return decode(ids)


def _split_into_leaves(text_col: str, leaf_chars: int) -> Column:
    n_leaves = F.pow(F.lit(2), F.ceil(F.log2(F.length(text_col) / leaf_chars)))
    leaf_pattern = F.format_string(
        "(?s).{1,%d}+", F.ceil(F.length(text_col) / n_leaves)
    )
    return F.regexp_extract_all(text_col, leaf_pattern, 0)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or config["normalizer"]
    ):
        return False
    unsupported_options = [
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        ),
    ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(unsupported_options) and merged_ids == sorted(set(merged_ids))
