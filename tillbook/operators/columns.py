"""Column validation and projection helpers for DataFrames."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import MissingColumns


def require_columns(
    df: DataFrame, required_cols: Iterable[str], entity: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumns`` listing every missing required column."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise MissingColumns(entity, missing_cols)
    return df


def transform_existing_columns(
    df: DataFrame, rules: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Apply each rule to its column if that column exists. All other columns pass through."""
    return df.withColumns(
        {name: rule(F.col(name)) for name, rule in rules.items() if name in df.columns}
    )


def conform_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the columns in ``column_types``, filling missing columns with nulls."""
    existing_cols = set(df.columns)
    return df.select(
        [
            (F.col(name) if name in existing_cols else F.lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in column_types.items()
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, quoted because source names may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
