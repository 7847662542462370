"""Skew-aware joins and group aggregates.

A shop counter's mobile number can appear on a third of all orders. Aggregations tolerate this through
partial aggregation before the shuffle. Joins and windows do not, and adaptive query execution cannot
split a window, or a join whose other side was just aggregated on the join key. These operators detect
hot keys first and distribute only those. Which keys are classified as hot never affects the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.columns import quoted_col
from tillbook.operators.sizing import is_broadcastable, get_shuffle_partitions

# A key is hot if it has at least this many rows and would fill half of an average shuffle partition.
MIN_HOT_KEY_ROWS = 20_000
# This session setting overrides that rule with a fixed row count threshold.
HOT_KEY_ROWS_SETTING = "spark.tillbook.hotKeyRows"
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 50


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that selects rows with hot keys, or None if there are no hot keys.

    Unless ``df`` is small enough to broadcast, this runs one job to count a sample of the key columns.
    """
    if is_broadcastable(df):
        return None
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    threshold_override = spark.conf.get(HOT_KEY_ROWS_SETTING, None)
    min_rows = int(threshold_override or MIN_HOT_KEY_ROWS)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    top_counts = dict(
        df.select(*keys)
        .sample(fraction=fraction, seed=0)
        .rollup(key_hash)
        .count()
        .filter(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS + 1)
    )
    skew_threshold = top_counts.pop(None, 0) / get_shuffle_partitions(spark) / 2
    hot_hashes = [
        hashed
        for hashed, count in top_counts.items()
        if threshold_override or count >= skew_threshold
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        quoted_col(key).eqNullSafe(quoted_col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str | Sequence[str],
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to ``lookup_df`` (inner, left, semi or anti).

    Spark broadcasts a small lookup table automatically. Otherwise, rows with a hot key are salted by the
    hash of their ``spread_by`` columns, and the matching lookup rows are replicated for every salt value.
    The salt is deterministic, so a retried task partitions its rows the same way. Rows with a null key,
    which a left join retains, are always salted in that case.

    If ``df`` is expensive to compute, pass a cheaper DataFrame with the same hot keys as ``keyed_like``.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, key, how)
    is_hot = detect_hot_keys(keyed_like or df, [key])
    if how == "left":
        is_hot = F.col(key).isNull() if is_hot is None else is_hot | F.col(key).isNull()
    if is_hot is None:
        return df.join(lookup_df, key, how)
    num_salts = 4 * get_shuffle_partitions(df.sparkSession)
    row_hash = F.hash(
        *map(quoted_col, [spread_by] if isinstance(spread_by, str) else spread_by)
    )
    salt = F.when(is_hot, F.pmod(row_hash, F.lit(num_salts))).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    replicated = lookup_df.dropna(subset=key).withColumn("_salt", exploded_salts)
    return (
        df.withColumn("_salt", salt).join(replicated, [key, "_salt"], how).drop("_salt")
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Add group-level aggregates to every row.

    Non-hot groups use a single window. Hot groups are aggregated separately so their rows are never
    shuffled; their totals, at most ``MAX_HOT_KEYS`` rows, are added back with a broadcast join.
    """
    windowed = {
        name: expr.over(Window.partitionBy(*keys)) for name, expr in aggregates.items()
    }
    is_hot = detect_hot_keys(keyed_like or df, keys)
    if is_hot is None:
        return df.withColumns(windowed)
    hot_df = df.filter(is_hot)
    hot_totals = hot_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return (
        df.filter(~is_hot)
        .withColumns(windowed)
        .unionByName(join_null_safe(hot_df, F.broadcast(hot_totals), keys))
    )
