"""Test helpers for building synthetic texts and DataFrames with edge-case rows."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Column names the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "words",
    "block",
    "draw",
    "first",
    "band",
    "left",
    "document",
    "result",
    "a.b",
)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(3)


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal columns and the given output columns."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
        ),
    )


def collect_without_conflicting_columns(df: DataFrame) -> list:
    """Collect the rows, asserting that column names are unique and ``INTERNAL_COLUMN_NAMES`` values are unchanged."""
    rows = df.collect()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)
    return rows


def words(seed: int, count: int, vocab_size: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(
    seed: int, count: int, common: str = "the of and to a in is that it for"
) -> str:
    """Generate text of random words, about a third of them stopwords, with occasional full stops."""
    rng = random.Random(seed)
    stopwords = common.split()

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choices(
                stopwords, [1 / rank for rank in range(1, len(stopwords) + 1)]
            )[0]
        return "".join(rng.choices("abdeghilmnorstu", k=rng.randint(4, 8))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(count))


def split(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def edge_case_documents() -> list[tuple]:
    """Return rows with null, empty, blank, non-ASCII and very long texts, and null, duplicate and negative ids."""
    passage = " ".join(words(900, 70))
    long_text = " ".join(words(901, 40_000))
    return [
        (-5, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "É é x \U0001f600\x00   日本語"),
        (9004, "x" * 5_000 + " " + "x" * 4_999 + "y"),
        (9005, long_text),
        (9006, f"{long_text} end"),
        (9007, passage),
        (9007, passage),
        (9007, "another text under the same id"),
        (9008, f"\n{passage.replace(' ', '  ')} "),
        (None, passage),
        (None, None),
    ]
