"""Small test corpora and helpers. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
content row group chunk recipe keep_id kept fingerprint mask key size target position n_rows
n_wanted count score keep draw ids leaf digest spans turn host path payload before _tie _place
_stretch a.b
""".split()

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta ve wi xo zü".split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate random synthetic words grouped into sentences and paragraphs."""
    rng, sentences = random.Random(seed), []
    while n_words > 0:
        length = min(rng.randint(5, 14), n_words)
        words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
        )
        sentences.append(
            " ".join(words).capitalize() + rng.choice([". "] * 4 + [".\n"])
        )
        n_words -= length
    return "".join(sentences).strip()


LONG_TEXT = generate_text(0, 60_000)

EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n", None),
    (4, "Word", "b"),
    (5, generate_text(1), "a"),
    (5, generate_text(1), "a"),
    (6, generate_text(1), None),
    (6, generate_text(2), "b"),
    (None, generate_text(2), "b"),
    (None, generate_text(3), None),
    (None, generate_text(3), None),
    (7, LONG_TEXT, "a"),
    (8, LONG_TEXT + " x", "b"),
    (-(2**63), "ÉA 🙂 ſ\x00İ", ""),
    (2**63 - 1, "éa 🙂 ſ\x00İ", ""),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame that also includes all conflicting columns."""
    return with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))


def collect_without_conflicting_columns(
    result_df: DataFrame, input_df: DataFrame
) -> list[tuple]:
    """Assert that all input columns are preserved and return rows without the conflicting columns."""
    assert result_df.dtypes == input_df.dtypes
    rows = [tuple(row) for row in result_df.collect()]
    assert all(set(row[3:]) == {"mine"} for row in rows)
    return [row[:3] for row in rows]
