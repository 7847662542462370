"""Metadata for a stored table: a list of Parquet folders that Spark reads in a single scan.

A table that is updated by key is range-partitioned on that key. A job reads and rewrites only the
partitions that cover its keys, and an oversized partition is split when it is rewritten.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTITION_ROWS_SETTING = "spark.tillbook.partitionRows"
DEFAULT_PARTITION_ROWS = 1_000_000
# Approximate cap on a table's partition count. Beyond it, partitions grow in size instead.
MAX_PARTITIONS = 50_000

_SAMPLED_KEYS_PER_PARTITION = 20

Key = str | int


class Partition(NamedTuple):
    """A data folder. In a keyed table it covers the keys from ``low`` up to the next partition's lower bound."""

    folder: str
    rows: int
    low: Key | None = None


@dataclass(frozen=True)
class Table:
    """A table's schema and partitions. If ``key`` is set, the partitions are ordered by key range."""

    schema: dict
    partitions: list[Partition]
    key: str | None = None
    is_export: bool = False

    @classmethod
    def from_json(cls, entry: dict) -> Self:
        """Deserialize a table from its manifest entry."""
        return cls(
            **entry
            | {
                "partitions": [
                    Partition(*partition) for partition in entry["partitions"]
                ]
            }
        )

    @property
    def row_type(self) -> StructType:
        """The table's schema as a ``StructType``."""
        return StructType.fromJson(self.schema)

    @property
    def folders(self) -> list[str]:
        """The data folder of each partition."""
        return [partition.folder for partition in self.partitions]

    @property
    def rows(self) -> int:
        """The row count recorded at write time."""
        return sum(partition.rows for partition in self.partitions)

    def with_rows(self, other: Self) -> Self:
        """Return this table with the partitions of ``other`` appended and any new columns merged into the schema."""
        new_fields = [
            field for field in other.row_type if field.name not in self.row_type.names
        ]
        partitions = (
            self.partitions + other.partitions if other.rows else self.partitions
        )
        return replace(
            self,
            schema=StructType(self.row_type.fields + new_fields).jsonValue(),
            partitions=partitions,
            key=None,
        )

    def ranges(self, key: str) -> tuple[list[Key], list[list[Partition]]]:
        """Return the range bounds for ``key`` and each range's partitions. An unkeyed table is a single range."""
        if key != self.key or not self.partitions:
            return [], [self.partitions]
        return [partition.low for partition in self.partitions[1:]], [
            [partition] for partition in self.partitions
        ]


def range_index(key: str, bounds: Sequence[Key]) -> Column:
    """Find a row's range index by binary search: the number of ascending ``bounds`` at or below its key."""
    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]
    bounds_array = F.lit(list(bounds))

    def advance(idx: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, idx + step - 1) <= F.col(key), idx + step
        ).otherwise(idx)

    return F.aggregate(F.lit(steps), F.lit(0), advance) if bounds else F.lit(0)


def count_rows_per_range(
    df: DataFrame, key: str, bounds: Sequence[Key]
) -> dict[int, int]:
    """Return the row count of each non-empty range, keyed by range index."""
    return dict(
        df.select(range_index(key, bounds).alias("range"))
        .groupBy("range")
        .count()
        .collect()
    )


def target_partition_rows(spark: SparkSession, table_rows: int) -> int:
    """Return the target row count per partition. A partition is split once it exceeds twice this size."""
    return max(
        int(spark.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS))),
        table_rows // MAX_PARTITIONS,
    )


def sample_split_bounds(
    keys_df: DataFrame, bounds: Sequence[Key], oversized: set[int], target_rows: int
) -> set[Key]:
    """Sample ``keys_df`` for bounds that split the ``oversized`` ranges into partitions of about ``target_rows``."""
    sample = (
        keys_df.dropna()
        .sample(fraction=min(1.0, _SAMPLED_KEYS_PER_PARTITION / target_rows), seed=0)
        .collect()
    )
    step = min(target_rows, _SAMPLED_KEYS_PER_PARTITION)
    keys_by_range = groupby(
        sorted(key for (key,) in sample), lambda key: bisect_right(bounds, key)
    )
    return {
        key
        for idx, range_keys in keys_by_range
        if idx in oversized
        for key in list(range_keys)[step::step]
    }
