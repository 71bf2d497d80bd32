"""Synthetic text generators and DataFrame builders for the corpus tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "bucket component_id content count digest draw epoch header hits host ids kept key leads mark matches measures "
    "offset path payload record salt score seed set set_id shard size slot spans target tokens toxic lookup_key".split()
)

_SYLLABLES = (
    "ba ce di fo gu ha ke li mo nu pa re si to vu wa xe yo zu lan mer tis".split()
)
_FUNCTION_WORDS = "the of and a to in is it on as".split()


def generate_prose_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]


def prose(rng: random.Random, num_words: int) -> str:
    """Generate text with one sentence of up to twelve words per line."""
    words = generate_prose_words(rng, num_words)
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], pa.schema(types))
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    df = table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
    )
    return df.withColumn("n_chars", F.length("text").cast("long"))


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def make_benchmark_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in [*CLASHING_NAMES, "odd.name"] if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


ORDINARY_TEXT = prose(random.Random(1), 120)
LONG_TEXT = prose(random.Random(2), 150_000)
EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\n\x0b\x0c\r ", "en", None),
    (4, ORDINARY_TEXT, "en", "a"),
    (4, ORDINARY_TEXT, "en", "a"),
    (5, ORDINARY_TEXT, None, None),
    (6, "Éa\x00 😀 中文\u00a0x <|endoftext|> İ ß", "de", "b"),
    (6, "another text under the same id", "de", "b"),
    (None, prose(random.Random(3), 80), "en", "b"),
    (-(2**63), "one", "en", "b"),
    (2**63 - 1, LONG_TEXT, "fr", "b"),
]
