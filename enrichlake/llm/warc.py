"""Write pages to WARC files with a capture index, and read them back using that index."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlake import settings
from enrichlake.llm.batches import Rows, map_rows
from enrichlake.llm.capture_index import (
    search_index,
    target_uri,
    url_key,
    url_ranges,
    write_index,
)
from enrichlake.llm.gzip_members import read_members, write_members
from enrichlake.llm.warc_records import RECORD_SCHEMA, Page, format_record, parse_record
from enrichlake.operators.joins import fits_broadcast, null_safe_join
from enrichlake.scratch import materialize
from enrichlake.sources import files

_CAPTURE_SCHEMA = (
    "filename string, offset bigint, length bigint, record_id string, url string"
)
_READ_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class WebArchive:
    """A shared directory with ``.warc.gz`` files in ``warc`` and their index in ``index``."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        *,
        min_revisit_bytes: int = 0,
        block_lines: int = 3000,
        max_file_bytes: int = 2**30,
    ) -> None:
        """Archive (``page_id``, ``url``, ``html``) rows to a new or empty directory.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first page by id
        and then URL is stored as a response record, and the others as revisits that refer to it.

        Null HTML becomes an empty payload, and long payloads are not truncated. A null or empty
        URL becomes ``about:blank``, and whitespace in URLs becomes ``%20``. Null ids sort last.
        Duplicate rows produce duplicate records. Empty input produces an empty archive.
        """
        if files.list_names(self.spark, self.folder):
            raise FileExistsError(f"{self.folder} is not empty")
        warc_dir = self._uri("warc")
        utc_time = captured_at.astimezone(UTC)
        date = f"{utc_time:%Y-%m-%dT%H:%M:%SZ}"

        def write_partition(rows: Rows) -> Rows:
            records = (
                (
                    *format_record(
                        Page(page_id, url), payload, date, original and Page(**original)
                    ),
                    url,
                )
                for page_id, url, payload, original in rows
            )
            return write_members(warc_dir, ".warc.gz", records, max_file_bytes)

        captures = map_rows(
            _with_originals(pages, min_revisit_bytes), write_partition, _CAPTURE_SCHEMA
        )
        entries = materialize(captures, "captures").select(
            url_key(F.col("url")).alias("key"),
            F.concat(
                F.lit(f"{utc_time:%Y%m%d%H%M%S} "), F.to_json(F.struct("*"))
            ).alias("value"),
        )
        write_index(entries, self._uri("index"), block_lines)

    def find(self, ranges: DataFrame) -> DataFrame:
        """Look up captures in key ranges from `url_ranges` or `domain_ranges`.

        Reads only the index. Returns ``filename``, ``offset``, ``length``, ``record_id``, ``url``.
        """
        fields = F.from_json(F.split("value", " ", 2)[1], _CAPTURE_SCHEMA)
        return search_index(ranges, self._uri("index")).select(
            F.inline(F.array(fields))
        )

    def read_records(self, captures: DataFrame) -> DataFrame:
        """Read and validate the captures' records by byte range. Revisits have null ``payload``."""
        warc_dir = self._uri("warc")

        def read_partition(rows: Rows) -> Rows:
            return (parse_record(record) for (record,) in read_members(warc_dir, rows))

        offset_bucket = F.floor(F.col("offset") / _READ_BATCH_BYTES)
        byte_ranges = (
            captures.select("filename", "offset", "length")
            .repartition(settings.parallelism(self.spark), "filename", offset_bucket)
            .sortWithinPartitions("filename", "offset")
        )
        return map_rows(byte_ranges, read_partition, RECORD_SCHEMA)

    def read_pages(self, captures: DataFrame) -> DataFrame:
        """Return each capture's ``page_id``, ``url`` and ``html``, resolving revisit records."""
        records = materialize(self.read_records(captures), "records")
        references = records.select("refers_to_url", "refers_to_record").dropna()
        targets = references.toDF("url", "record_id").distinct()
        responses = self.find(url_ranges(targets)).dropDuplicates(["record_id"])
        responses = responses.join(targets, "record_id", "left_semi")
        originals = self.read_records(responses).select("record_id", "payload")
        originals = originals.toDF("refers_to_record", "original")
        is_revisit = F.col("record_type") == "revisit"
        revisits = null_safe_join(
            records.where(is_revisit), originals, ["refers_to_record"], "left"
        )
        resolved = records.where(~is_revisit).unionByName(
            revisits, allowMissingColumns=True
        )
        html = F.coalesce("payload", "original").cast("string")
        return resolved.select("page_id", "url", html.alias("html"))

    def _uri(self, name: str) -> str:
        return files.as_uri(self.spark, f"{self.folder}/{name}")


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's payload and, for revisits, the ``original`` page it duplicates.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        target_uri(F.col("url")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    first_page = F.min(F.struct(F.col("page_id").isNull(), "page_id", "url"))
    duplicates = materialize(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page.alias("first"), F.count("*").alias("n_pages"))
        .where(F.col("n_pages") > 1)
        .select("digest", "first.page_id", "first.url")
        .toDF("digest", "first_id", "first_url"),
        "repeated-payloads",
    )
    if fits_broadcast(duplicates):
        duplicates = F.broadcast(duplicates)
    original = F.struct(
        F.col("first_id").alias("page_id"), F.col("first_url").alias("url")
    )
    is_revisit = F.col("first_url").isNotNull() & (
        F.struct("page_id", "url") != original
    )
    return payloads.join(duplicates, "digest", "left").select(
        "page_id", "url", "payload", F.when(is_revisit, original).alias("original")
    )
