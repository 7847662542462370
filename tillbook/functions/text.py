"""Expressions that normalise text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType

# Placeholders for missing values in source data. Matched exactly, before any trimming.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")
UNKNOWN_REGION = "Unknown"
SUBSCRIBER_DIGITS = 10

_MAX_NULL_TOKEN_LENGTH = max(map(len, NULL_TOKENS))
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_NORMALIZED_NAME_PATTERN = r"\A[A-Z][a-z]*+(?:[ '-][A-Z][a-z]*+)*+\z"
_CASED_LETTER_PATTERN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def as_text(value: Column, data_type: DataType) -> Column:
    """Cast a value to string. Whole numbers have no fraction or exponent, regardless of type."""
    if isinstance(data_type, FractionalType):
        integral_value = F.when(value % 1 == 0, value.try_cast("decimal(38,0)"))
        return F.coalesce(integral_value.cast("string"), value.cast("string"))
    return value.cast("string")


def null_if_token(text: Column) -> Column:
    """Replace missing-value tokens with null. The length check short-circuits for most values."""
    return F.when(
        (F.octet_length(text) > _MAX_NULL_TOKEN_LENGTH) | ~text.isin(*NULL_TOKENS), text
    )


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_mobile(text: Column) -> Column:
    """Keep only Unicode decimal digits. Leading zeros and country codes are preserved."""
    return F.regexp_replace(text, r"\P{Nd}+", "")


def subscriber_number(mobile: Column | str) -> Column:
    """Return a mobile number without its dialling prefix: the last ten digits, or null if it has fewer."""
    return F.when(
        F.length(mobile) >= SUBSCRIBER_DIGITS, F.right(mobile, F.lit(SUBSCRIBER_DIGITS))
    )


def strip_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only ASCII spaces."""
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def title_case(text: Column) -> Column:
    """Capitalise each sequence of cased letters: ``o'neil-ray 3RD`` becomes ``O'Neil-Ray 3Rd``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted before each sequence.
    """
    padded = F.regexp_replace(text, f"{_CASED_LETTER_PATTERN}+", " $0")
    return F.regexp_replace(F.initcap(padded), f" (?={_CASED_LETTER_PATTERN})", "")


def normalize_name(text: Column) -> Column:
    """Strip and title-case a name; return null if blank. Most are already normalised and take a fast path."""
    return F.when(text.rlike(_NORMALIZED_NAME_PATTERN), text).when(
        text.rlike(f"[^{_WHITESPACE_PATTERN}]"), title_case(strip_text(text))
    )


def region_label(region: Column) -> Column:
    """Return a region's report label, defaulting to ``UNKNOWN_REGION`` if it is null or empty."""
    return F.coalesce(null_if_empty(region), F.lit(UNKNOWN_REGION))
