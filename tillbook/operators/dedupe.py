"""Row deduplication. Spark does not guarantee row order, so arrival order always comes from explicit columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.columns import quoted_col
from tillbook.operators.ranking import top_k_per_group


def drop_exact_duplicates(df: DataFrame, position_col: str) -> DataFrame:
    """Deduplicate rows that differ only in ``position_col``, keeping the first. Nulls compare as equal."""
    if position_col not in df.columns:
        return df.distinct()
    value_cols = [quoted_col(name) for name in df.columns if name != position_col]
    deduplicated_df = df.groupBy(*value_cols).agg(
        F.min(position_col).alias(position_col)
    )
    return deduplicated_df.select(*map(quoted_col, df.columns))


def keep_latest_by_key(
    df: DataFrame, key: Sequence[str], arrival_cols: Sequence[str]
) -> DataFrame:
    """Return the entire latest row for each key, ordered by ``arrival_cols``. Nulls count as earliest."""
    latest_first = [F.desc_nulls_last(name) for name in arrival_cols]
    return top_k_per_group(df, key, latest_first, 1, position="_recency").drop(
        "_recency"
    )
