"""Text column expressions, and helpers for adding operator outputs while preserving input columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Java regexes, whitespace means the space character and ASCII codes 9 to 13.
WORD_PATTERN = r"\S+"
KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def encode_utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Count the matches of ``pattern`` in ``text``."""
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if array functions reference it repeatedly."""
    return F.transform(F.array(value), func)[0]


def document_key() -> Column:
    """Build a non-null composite key whose text hash distinguishes documents with null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's ``key`` and UTF-8 encoded ``text``."""
    return docs.select(document_key().alias("key"), encode_utf8().alias("text"))


def pack_input_columns(df: DataFrame, **derived_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, and add ``derived_columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in derived_columns.items())
    )


def restore_input_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Undo ``pack_input_columns`` and append ``output_columns``, replacing input columns of the same name."""
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_columns), *output_columns
    )


def with_document(docs: DataFrame) -> DataFrame:
    """Select the operator input columns, plus the full row as a ``document`` struct that outputs cannot overwrite."""
    input_columns = [
        name for name in ("doc_id", "text", "lang", "source") if name in docs.columns
    ]
    return docs.select(*input_columns, F.struct("*").alias("document"))
