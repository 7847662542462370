"""Atomic multi-table publishing, so that readers see all of a run's output or none of it.

A store is a folder of snapshots. A run writes its tables to new folders, then commits by writing a manifest
that lists them; a snapshot without a manifest is invisible to readers. Nothing is ever overwritten or
deleted, and the tables and partitions that a run does not modify are carried over by reference, not copied.

    <store>/<snapshot>/<table>-<attempt>/    data files, in one subfolder per key range if there are several
    <store>/<snapshot>/_stages/              a completion marker for each write, used to resume a run
    <store>/<snapshot>/_manifest.json        table and run metadata

A store expects one writer at a time.
"""

import hashlib
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial
from itertools import islice
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.errors import (
    ConcurrentPublish,
    InvalidParameter,
    NotPublished,
    RunStopped,
)
from tillbook.operators.columns import union_all
from tillbook.operators.membership import (
    prefiltered_semi_join,
    anti_join,
    split_by_bloom_filter,
)
from tillbook.runtime import (
    run_in_parallel,
    create_small_dataframe,
    scratch_scope,
    new_work_folder_path,
)
from tillbook.sources.filesystem import FileSystem
from tillbook.sources.stored_table import (
    Key,
    Partition,
    Table,
    sample_split_bounds,
    target_partition_rows,
    range_index,
    count_rows_per_range,
)

log = logging.getLogger(__name__)

_MANIFEST = "_manifest.json"
_RANGE = "_range"
_FILES_PER_PARTITION = 8

Writer = Callable[[DataFrame, str], None]
# Pass a callable when building the DataFrame itself triggers Spark jobs, so that a resumed run can skip them.
Rows = DataFrame | Callable[[], DataFrame]
# Maps the existing rows of the partitions being rewritten to their new rows. Takes no argument for a new table.
ChangeTransform = Callable[..., DataFrame]
# Row-wise transform for the rows whose keys are not affected by a change.
CarryOverTransform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged (identity transform)."""
    return rows


def write_parquet(rows: DataFrame, folder: str) -> None:
    """Write a table as Parquet, the format that snapshots read."""
    rows.write.parquet(folder)


class Snapshot:
    """A consistent set of tables. ``basis`` identifies the input they were built from."""

    def __init__(
        self,
        store: "Store",
        name: str,
        basis: str,
        tables: Mapping[str, Table],
        notes: Mapping[str, Any],
    ):
        self.store = store
        self.name = name
        self.basis = basis
        self.tables = dict(tables)
        self.notes = dict(notes)

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    @property
    def identity(self) -> str:
        """A unique identifier for this snapshot, used as the ``basis`` of downstream snapshots."""
        return _digest(f"{self.store.locate(self.name)} {self.basis}")

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table."""
        table = self._table(name)
        if table.is_export:
            raise InvalidParameter(
                f"{name!r} is an export for other tools: read the files in {self.folder(name)}"
            )
        return self.store.scan(table.folders, table.row_type)

    def lookup(self, name: str, keys_df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` occurs in ``keys_df``, pruning partitions that cannot match."""
        table = self._table(name)
        bounds, ranges = table.ranges(key)
        range_ids = count_rows_per_range(keys_df, key, bounds) if bounds else [0]
        folders = [
            partition.folder for range_id in range_ids for partition in ranges[range_id]
        ]
        return prefiltered_semi_join(
            self.store.scan(folders, table.row_type), keys_df, key
        )

    def count(self, name: str) -> int:
        """Return a table's row count from metadata, without scanning it."""
        return self._table(name).rows

    def folder(self, name: str) -> str:
        """Return the path of a single-folder table, such as an export."""
        (folder,) = self._table(name).folders
        return self.store.locate(folder)

    def _table(self, name: str) -> Table:
        if name not in self.tables:
            raise NotPublished(
                f"snapshot {self.name} in {self.store.root} has no table {name!r}"
            )
        return self.tables[name]


class Draft(Snapshot):
    """An unpublished snapshot, initialized with the tables and notes of the latest published one.

    Each write is a stage. If an earlier attempt with the same ``basis`` completed that stage, its output
    is reused; any other output of that attempt is ignored.
    """

    def stage(
        self, stage_name: str, rows: Rows, writer: Writer = write_parquet
    ) -> Table:
        """Materialize an intermediate result so that a resumed run does not recompute it."""
        return self._once(
            stage_name,
            lambda folder: self._save(
                rows if isinstance(rows, DataFrame) else rows(), folder, writer
            ),
        )

    def checkpoint(self, stage_name: str, rows: Rows) -> DataFrame:
        """Materialize rows for reuse within this run, without adding them to the snapshot's tables."""
        staged = self.stage(stage_name, rows)
        return self.store.scan(staged.folders, staged.row_type)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table and return its rows, read back from storage."""
        self.tables[name] = self.stage(name, rows)
        return self.read(name)

    def export(self, name: str, rows: DataFrame, writer: Writer) -> None:
        """Replace a table that is exported in another format for external tools."""
        self.tables[name] = replace(self.stage(name, rows, writer), is_export=True)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return them, read back from storage."""
        if name not in self:
            return self.write(name, rows)
        staged = self.stage(name, rows)
        self.tables[name] = self.tables[name].with_rows(staged)
        return self.store.scan(staged.folders, staged.row_type)

    def delete(self, name: str, condition: Column) -> DataFrame:
        """Delete and return the matching rows of a table built by appends. Only affected folders are rewritten."""
        table = self._table(name)
        deleted_df = self.read(name).filter(condition)
        path_segments = F.explode(F.split("_metadata.file_path", "/"))
        affected_segments = (
            {
                unquote(segment)
                for (segment,) in deleted_df.select(path_segments).distinct().collect()
            }
            if table.partitions
            else set()
        )
        affected = [
            folder
            for folder in table.folders
            if folder.rpartition("/")[2] in affected_segments
        ]
        remaining = self.stage(
            name,
            self.store.scan(affected, table.row_type).filter(
                ~condition.eqNullSafe(True)
            ),
        )
        unaffected = [
            partition
            for partition in table.partitions
            if partition.folder not in affected
        ]
        self.tables[name] = replace(table, partitions=unaffected).with_rows(remaining)
        return deleted_df

    def rewrite(
        self,
        name: str,
        key: str,
        keys_df: DataFrame,
        transform: ChangeTransform,
        sort_by: Sequence[str] = (),
        carry: CarryOverTransform | None = None,
        added: Sequence[DataFrame] = (),
    ) -> None:
        """Rewrite the partitions whose range covers any ``key`` in ``keys_df`` by applying ``transform``.

        ``keys_df`` should be cheap to read. ``transform`` must only return keys from ``keys_df`` or its own input.
        If ``carry`` is given, rows with other keys may pass through it instead and be copied without a shuffle.
        ``added`` rows may also skip the shuffle. They should be sorted by key, and their keys must be in ``keys_df``.
        """
        self.tables[name] = self._once(
            name,
            partial(
                self._rewritten,
                self.tables.get(name),
                key,
                keys_df,
                transform,
                sort_by,
                carry,
                added,
            ),
        )

    def write_by_key(
        self,
        name: str,
        rows: DataFrame,
        key: str,
        keyed_like: DataFrame | None = None,
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace a table, range-partitioned by ``key``. ``keyed_like`` is a cheaper DataFrame with the same keys."""
        self.tables.pop(name, None)
        self.rewrite(name, key, keyed_like or rows, lambda: rows, sort_by)
        return self.read(name)

    def upsert(
        self,
        name: str,
        rows: Rows,
        key: str,
        emptied: DataFrame | None = None,
        in_key_order: bool = False,
    ) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same non-null key, and return them as stored.

        Existing rows for the keys in ``emptied`` are deleted even if they have no replacement. Rows passed
        with ``in_key_order`` are already clustered by range, so they are not shuffled again.
        """
        staged = self.stage(f"{name}.new", rows)
        new_df = self.store.scan(staged.folders, staged.row_type)
        unsorted_df, added = (
            (new_df.limit(0), [new_df]) if in_key_order else (new_df, [])
        )
        if name in self:
            keys_df = (
                new_df.select(key)
                if emptied is None
                else new_df.select(key).union(emptied.select(key))
            )

            def merge_rows(existing_df: DataFrame) -> DataFrame:
                return union_all([anti_join(existing_df, keys_df, key), unsorted_df])

            self.rewrite(name, key, keys_df, merge_rows, carry=unchanged, added=added)
        elif staged.rows > 2 * target_partition_rows(self.store.spark, staged.rows):
            self.rewrite(name, key, new_df, lambda: unsorted_df, added=added)
        else:
            self.tables[name] = replace(staged, key=key)
        return new_df

    def together(self, *writes: Callable[[], Any]) -> list[Any]:
        """Run independent writes in parallel, or sequentially if ``stop_after`` is set."""
        if self.store.stop_after:
            return [write() for write in writes]
        return run_in_parallel(self.store.spark, writes)

    def publish(self) -> Snapshot:
        """Atomically publish all of the draft's tables by writing the manifest."""
        manifest = {
            "basis": self.basis,
            "notes": self.notes,
            "tables": {name: asdict(table) for name, table in self.tables.items()},
        }
        if not self.store.files.create_json(
            self.store.locate(f"{self.name}/{_MANIFEST}"), manifest
        ):
            raise ConcurrentPublish(
                f"snapshot {self.name} already exists in {self.store.root}"
            )
        return Snapshot(self.store, self.name, self.basis, self.tables, self.notes)

    def _once(self, stage_name: str, write: Callable[[str], Table]) -> Table:
        marker_path = self.store.locate(
            f"{self.name}/_stages/{stage_name}-{_digest(self.basis)}.json"
        )
        if self.store.files.exists(marker_path):
            log.info(
                "%s: reusing %s from an earlier attempt", self.store.root, stage_name
            )
            return Table.from_json(self.store.files.read_json(marker_path))
        table = write(f"{self.name}/{stage_name}-{uuid.uuid4().hex[:8]}")
        self.store.files.create_json(marker_path, asdict(table))
        log.info(
            "%s: wrote %s, which has %d rows", self.store.root, stage_name, table.rows
        )
        if stage_name == self.store.stop_after:
            raise RunStopped(f"stopped after writing {stage_name} in {self.store.root}")
        return table

    def _save(
        self, rows: DataFrame, folder: str, writer: Writer = write_parquet
    ) -> Table:
        observation = Observation()
        writer(
            rows.observe(observation, F.count("*").alias("rows")),
            self.store.locate(folder),
        )
        return Table(
            rows.schema.jsonValue(), [Partition(folder, observation.get["rows"])]
        )

    def _save_ranges(
        self,
        indexed_df: DataFrame,
        folder: str,
        bounds: list[Key],
        sort_by: Sequence[str],
    ) -> list[Partition]:
        """Write one subfolder per key range."""
        indexed_df.sortWithinPartitions(_RANGE, *sort_by).write.partitionBy(
            _RANGE
        ).parquet(self.store.locate(folder))
        counts = (
            self.store.scan([folder], indexed_df.schema)
            .groupBy(_RANGE)
            .count()
            .collect()
        )
        lower_bounds = [None, *bounds]
        return [
            Partition(f"{folder}/{_RANGE}={idx}", count, lower_bounds[idx])
            for idx, count in sorted(counts)
        ]

    def _rewritten(
        self,
        table: Table | None,
        key: str,
        keys_df: DataFrame,
        transform: ChangeTransform,
        sort_by: Sequence[str],
        carry: CarryOverTransform | None,
        added: Sequence[DataFrame],
        folder: str,
    ) -> Table:
        keys_df, (bounds, ranges) = keys_df.select(key), (
            table.ranges(key) if table else ([], [[]])
        )
        incoming_counts = (
            count_rows_per_range(keys_df, key, bounds)
            if bounds
            else {0: keys_df.count()}
        )
        target_rows = target_partition_rows(
            self.store.spark,
            (table.rows if table else 0) + sum(incoming_counts.values()),
        )
        oversized_ranges = {
            idx
            for idx, count in incoming_counts.items()
            if count + sum(p.rows for p in ranges[idx]) > 2 * target_rows
        }

        def read_ranges(range_ids: Iterable[int]) -> list[DataFrame]:
            folders = [
                partition.folder
                for range_id in range_ids
                for partition in ranges[range_id]
            ]
            return [self.store.scan(folders, table.row_type)] if table else []

        existing_dfs = read_ranges(incoming_counts)
        if oversized_ranges:
            all_keys_df = union_all(
                [keys_df, *(df.select(key) for df in read_ranges(oversized_ranges))]
            )
            bounds = sorted(
                {
                    *bounds,
                    *sample_split_bounds(
                        all_keys_df, bounds, oversized_ranges, target_rows
                    ),
                }
            )
        if oversized_ranges or len(incoming_counts) > 1:
            if carry and existing_dfs:
                affected_df, unaffected_df = split_by_bloom_filter(
                    existing_dfs[0], keys_df, key
                )
                dfs = [transform(affected_df), carry(unaffected_df), *added]
                # Each copy adds a file to a range, so periodically compact it by shuffling all of its rows.
                is_compact = table.key == key and len(
                    existing_dfs[0].inputFiles()
                ) <= 2 * _FILES_PER_PARTITION * len(incoming_counts)
                shuffle_df, passthrough_dfs = (
                    (dfs[0], dfs[1:]) if is_compact else (union_all(dfs), [])
                )
            else:
                shuffle_df = transform(*existing_dfs)
                passthrough_dfs = added
            indexed_df = _partition_by_range(
                shuffle_df, passthrough_dfs, range_index(key, bounds)
            )
            output_df = indexed_df.drop(_RANGE)
            written = self._save_ranges(indexed_df, folder, bounds, sort_by)
        else:
            output_df = union_all([transform(*existing_dfs), *added])
            coalesced_df = output_df.coalesce(_FILES_PER_PARTITION)
            saved = self._save(
                (
                    coalesced_df.sortWithinPartitions(*sort_by)
                    if sort_by
                    else coalesced_df
                ),
                folder,
            )
            written = [
                Partition(folder, saved.rows, [None, *bounds][idx])
                for idx in incoming_counts
            ]
        unaffected = [
            p
            for idx, partitions in enumerate(ranges)
            if idx not in incoming_counts
            for p in partitions
        ]
        sorted_partitions = sorted(
            unaffected + written, key=lambda p: (p.low is not None, p.low)
        )
        return Table(output_df.schema.jsonValue(), sorted_partitions, key)


class Store:
    """A folder of snapshots. ``stop_after`` names the stage after which a run should stop."""

    def __init__(self, spark: SparkSession, root: str, stop_after: str | None = None):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.stop_after = stop_after

    def has_snapshot(self, name: str) -> bool:
        """Return whether a published snapshot with this name exists."""
        return self.files.exists(self.locate(f"{name}/{_MANIFEST}"))

    def snapshot(self, name: str) -> Snapshot:
        """Load the published snapshot with this name, or raise ``NotPublished``."""
        if not self.has_snapshot(name):
            raise NotPublished(f"no complete snapshot {name} in {self.root}")
        manifest = self.files.read_json(self.locate(f"{name}/{_MANIFEST}"))
        tables = {
            table: Table.from_json(entry) for table, entry in manifest["tables"].items()
        }
        return Snapshot(self, name, manifest["basis"], tables, manifest["notes"])

    def history(self) -> Iterator[Snapshot]:
        """Iterate over the published snapshots in descending name order, regardless of write time."""
        names = sorted(self.files.names_in(self.root), reverse=True)
        return map(self.snapshot, filter(self.has_snapshot, names))

    def latest(self) -> Snapshot | None:
        """Return the published snapshot whose name sorts last, or ``None`` if there is none."""
        return next(self.history(), None)

    def current(self) -> Snapshot:
        """Return the latest published snapshot, or raise ``NotPublished``."""
        latest = self.latest()
        if latest is None:
            raise NotPublished(f"no complete snapshot in {self.root}")
        return latest

    def draft(self, name: str, basis: str | None = None) -> Draft:
        """Start a draft snapshot with an explicit name, such as a date."""
        return self._draft_on(self.latest(), name, basis)

    def update(
        self, apply_changes: Callable[[Draft], object], basis: str | None = None
    ) -> Snapshot:
        """Run ``apply_changes`` on a draft of the next snapshot, and publish it on success.

        If the latest snapshot has the same ``basis``, this is a no-op that returns that snapshot.
        """
        latest = self.latest()
        if latest and latest.basis == basis:
            log.info("%s is up to date", self.root)
            return latest
        draft = self._draft_on(
            latest, _next_version_name(latest.name if latest else ""), basis
        )
        with scratch_scope(self.spark):
            apply_changes(draft)
        return draft.publish()

    def adopt(self, paths: Mapping[str, str]) -> Snapshot:
        """Initialize an empty store by registering existing Parquet tables, without copying or modifying them."""

        def describe_table(name: str) -> tuple[str, Table]:
            fs = FileSystem(self.spark, paths[name])
            if not fs.exists(paths[name]):
                raise NotPublished(
                    f"table {name!r} is missing: there is nothing at {paths[name]}"
                )
            df = self.spark.read.parquet(paths[name])
            return name, Table(
                df.schema.jsonValue(),
                [Partition(fs.qualified(paths[name]), df.count())],
            )

        def register_tables(draft: Draft) -> None:
            draft.tables.update(
                run_in_parallel(
                    self.spark, [partial(describe_table, name) for name in paths]
                )
            )

        return self.latest() or self.update(register_tables)

    def unused_folders(self, keep: int) -> list[str]:
        """List the data folders that neither the latest ``keep`` snapshots nor an in-progress run references."""
        retained = list(islice(self.history(), keep))
        tables = [table for snapshot in retained for table in snapshot.tables.values()]
        referenced = {folder for table in tables for folder in table.folders}
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        finished_runs = [
            name
            for name in self.files.names_in(self.root)
            if retained and name <= retained[0].name
        ]
        folders = {
            f"{name}/{child}"
            for name in finished_runs
            for child in self.files.names_in(self.locate(name))
        }
        for folder in folders & referenced_parents:
            folders |= {
                f"{folder}/{child}"
                for child in self.files.names_in(self.locate(folder))
            }
        return sorted(map(self.locate, folders - referenced - referenced_parents))

    def locate(self, folder: str) -> str:
        """Resolve a manifest folder to its full path. Folders registered by ``adopt`` are outside the store."""
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read Parquet folders as one table. Columns missing from an older folder are null."""
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self.locate, folders))

    def _draft_on(self, latest: Snapshot | None, name: str, basis: str | None) -> Draft:
        tables, notes = (latest.tables, latest.notes) if latest else ({}, {})
        return Draft(self, name, basis or uuid.uuid4().hex, tables, notes)


def output_store(spark: SparkSession, out_dir: str | None, name: str) -> Store:
    """Return the store ``name`` under ``out_dir`` if given, or else a new store in the shared work folder."""
    return Store(
        spark, f"{out_dir}/{name}" if out_dir else new_work_folder_path(spark, name)
    )


def publish_table(rows: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Publish a result as the only table of its output store, and return the stored rows."""
    store = output_store(rows.sparkSession, out_dir, name)
    return store.update(lambda draft: draft.write(name, rows)).read(name)


def _partition_by_range(
    shuffle_df: DataFrame, passthrough_dfs: Sequence[DataFrame], range_id: Column
) -> DataFrame:
    """Tag rows with their range. Only ``shuffle_df`` is rebalanced, which splits a hot key's range across tasks."""
    rebalanced_df = shuffle_df.withColumn(_RANGE, range_id).hint("rebalance", _RANGE)
    return union_all(
        [rebalanced_df, *(df.withColumn(_RANGE, range_id) for df in passthrough_dfs)]
    )


def _next_version_name(name: str) -> str:
    prefix, version = re.fullmatch(r"(.*?)(?:v(\d{10}))?", name).groups()
    return f"{prefix}v{int(version or 0) + 1:010d}"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
