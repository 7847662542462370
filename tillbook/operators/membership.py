"""Filter rows by key membership in another table, using semi joins, anti joins and Bloom filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tillbook.operators.columns import quoted_col
from tillbook.operators.sizing import is_broadcastable
from tillbook.operators.skew import lookup

# The Bloom filter uses at most this many 64-bit rows, regardless of the number of keys.
_MAX_BITMAP_ROWS = 1 << 20


def _filter_by_keys(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    keys = keys.select(key)
    hashable_cols = [
        field.name for field in rows.schema if not isinstance(field.dataType, MapType)
    ]
    filtered = lookup(
        rows,
        keys if is_broadcastable(keys) else keys.distinct(),
        key,
        how,
        spread_by=hashable_cols,
    )
    return filtered.select(*map(quoted_col, rows.columns))


def semi_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows that have a match in ``keys`` on the ``key`` column."""
    return _filter_by_keys(rows, keys, key, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows that have no match in ``keys`` on the ``key`` column."""
    return _filter_by_keys(rows, keys, key, "left_anti")


def hash_to_bitmask(key_hash: Column) -> Column:
    """Map a hash to a 64-bit mask with a single bit set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, F.lit(64)).cast("int")
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``keys`` and definite non-matches, without shuffling them.

    If the keys are too large to broadcast, only one bit per key hash is broadcast, so the first result may
    contain false positives. Both inputs should be cheap to read.
    """
    if is_broadcastable(keys.select(key)):
        return semi_join(rows, keys, key), anti_join(rows, keys, key)
    key_hash = F.xxhash64(F.col(key).cast("string"))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_MAX_BITMAP_ROWS))
    bitmask = hash_to_bitmask(key_hash)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bitmask) != 0
    columns = list(map(quoted_col, rows.columns))
    return joined.filter(might_match).select(columns), joined.filter(
        ~might_match
    ).select(columns)


def prefiltered_semi_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Run ``semi_join`` with a Bloom prefilter to reduce shuffling for stored tables where few rows match."""
    return semi_join(
        (
            rows
            if is_broadcastable(keys.select(key))
            else split_by_bloom_filter(rows, keys, key)[0]
        ),
        keys,
        key,
    )
