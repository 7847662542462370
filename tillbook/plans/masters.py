"""Clean uploads or daily batches and merge them into the two master tables.

Each master is partitioned by its ID, and a merge reads and rewrites only the affected partitions.
The cost of a daily run therefore scales with that day's input rather than the size of the masters.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.cleaning import clean_customers, clean_lines
from tillbook.operators.columns import union_all
from tillbook.operators.further_columns import further_names, with_further_columns
from tillbook.operators.membership import semi_join
from tillbook.operators.merging import (
    get_arrival_columns,
    as_master_rows,
    merge_customers,
    merge_lines,
)
from tillbook.plans import validation
from tillbook.plans.validation import (
    ACCEPTED,
    DIGESTS,
    FURTHER_FIELDS,
    STRICT,
    VERDICTS,
    Leniency,
)
from tillbook.runtime import materialize, scratch_scope
from tillbook.schema import UPLOADS, Masters, RawRows, Uploads
from tillbook.sources.snapshots import Draft, Snapshot, Store, unchanged

log = logging.getLogger(__name__)

CUSTOMERS = "customers"
LINES = "order_lines"
KEYS = {CUSTOMERS: "customer_id", LINES: "order_id"}
# History of all merged rows, with one folder per run. Regular merges only append to these tables. They support
# incremental loads, and restore overwritten rows when a batch is rolled back or arrives out of order
# relative to a batch without SKUs.
HISTORY_TABLES = {CUSTOMERS: "customer_history", LINES: "line_history"}

# Keys in the snapshot's notes: the batches without a SKU column, and the number of runs that have merged uploads.
WITHOUT_SKU = "without_sku"
RUNS = "runs"

# Each run gets its own range of row numbers so that a corrected upload overrides the original.
_ROW_NUMBERS_PER_RUN = 1 << 32


class RawLineBatches(NamedTuple):
    """Raw order lines from one or more daily batches with the same columns.

    ``last_batch`` gives the latest batch date, which cannot be inferred when ``rows`` is empty.
    """

    rows: DataFrame
    last_batch: date | None = None


class UploadValidationResult(NamedTuple):
    """Validation results (``verdicts``) for a run's uploads, and the ``records`` of the accepted uploads.

    ``without_sku`` is the ID of the latest accepted upload whose order file has no SKU column.
    ``further_fields`` lists the extra fields in the accepted customer files and order files, respectively.
    """

    verdicts: DataFrame
    records: RawRows
    without_sku: int | None
    further_fields: Sequence[list[str]]


def adopt_masters(store: Store, customers_path: str, lines_path: str) -> Snapshot:
    """Initialize an empty store from existing masters. ``row_no`` defines the arrival order of the lines."""
    return store.adopt({CUSTOMERS: customers_path, LINES: lines_path})


def read_masters(snapshot: Snapshot) -> Masters:
    """Read both master tables from the same snapshot."""
    return Masters(snapshot.read(CUSTOMERS), snapshot.read(LINES))


def latest_master_lines(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the order lines of the latest committed snapshot, with the snapshot name and customer count."""
    snapshot = Store(spark, store_path).current()
    customers_df, lines_df = read_masters(snapshot)
    customer_count = customers_df.agg(F.count("*")).scalar()
    return lines_df.select(
        F.lit(snapshot.name).alias("snapshot"),
        customer_count.alias("customer_rows"),
        "*",
    )


def rejected_uploads(snapshot: Snapshot) -> DataFrame:
    """Return the rejected uploads as of a snapshot, with their rejection reasons."""
    return validation.rejected(snapshot.read(VERDICTS))


def get_rows_merged_between(earlier: Snapshot, later: Snapshot) -> Masters | None:
    """Return the cleaned rows merged between two snapshots, or None if the masters changed in any other way."""

    def read_appended_rows(master: str) -> DataFrame | None:
        old_table, new_table = (
            snapshot.tables.get(HISTORY_TABLES[master]) or snapshot.tables[master]
            for snapshot in (earlier, later)
        )
        is_append_only = (
            new_table.folders[: len(old_table.folders)] == old_table.folders
        )
        return (
            later.store.scan(
                new_table.folders[len(old_table.folders) :], new_table.row_type
            )
            if is_append_only
            else None
        )

    customers_df = read_appended_rows(CUSTOMERS)
    lines_df = read_appended_rows(LINES)
    if (
        customers_df is None
        or lines_df is None
        or latest_batch_without_sku(earlier) != latest_batch_without_sku(later)
    ):
        return None
    return Masters(customers_df, lines_df)


def latest_batch_without_sku(snapshot: Snapshot) -> int | str | None:
    """Return the upload ID or ISO date of the latest batch without a SKU column, if any."""
    return max(snapshot.notes.get(WITHOUT_SKU, ()), default=None)


def rebuild_line_master(draft: Draft) -> None:
    """Rebuild the entire line master from its history table."""
    history_df = draft.read(HISTORY_TABLES[LINES])
    draft.write_by_key(
        LINES,
        merge_lines(history_df, without_sku=latest_batch_without_sku(draft)),
        "order_id",
        keyed_like=history_df,
    )


def _append_history(draft: Draft, master: str, incoming: DataFrame) -> DataFrame:
    if master in draft:
        draft.tables.setdefault(HISTORY_TABLES[master], draft.tables[master])
    return draft.append(HISTORY_TABLES[master], incoming)


def fold_customers(draft: Draft, incoming: DataFrame) -> None:
    """Merge cleaned rows, including their arrival columns, into the draft's customer master."""
    incoming = _append_history(draft, CUSTOMERS, incoming)
    draft.rewrite(
        CUSTOMERS,
        "customer_id",
        incoming,
        lambda *existing_dfs: merge_customers(*existing_dfs, incoming),
    )


def fold_lines(
    draft: Draft, incoming: DataFrame, without_sku: Sequence[int | str] = ()
) -> None:
    """Merge cleaned rows, including their arrival columns, into the draft's line master.

    ``without_sku`` lists the incoming batches that have no SKU column.
    """
    incoming, previous_without_sku = _append_history(
        draft, LINES, incoming
    ), latest_batch_without_sku(draft)
    if without_sku:
        draft.notes[WITHOUT_SKU] = sorted(
            {*draft.notes.get(WITHOUT_SKU, ()), *without_sku}
        )
    batch_col = F.col(get_arrival_columns(incoming)[0])
    if latest_batch_without_sku(draft) != previous_without_sku:
        log.warning(
            "batch %s has no sku_id column: the master collapses to one line per order",
            latest_batch_without_sku(draft),
        )
        rebuild_line_master(draft)
    elif (
        previous_without_sku is None
        or incoming.filter(batch_col <= F.lit(previous_without_sku)).isEmpty()
    ):
        # An adopted master may contain duplicate lines, so its first merge must process all of its rows.
        carry = unchanged if LINES in draft and draft.tables[LINES].key else None
        draft.rewrite(
            LINES,
            "order_id",
            incoming,
            lambda *existing_dfs: merge_lines(*existing_dfs, incoming),
            carry=carry,
        )
    else:
        # Late rows from the last batch without SKUs, or earlier, must be deduplicated against the history,
        # because the master may have overwritten the matching lines since then.
        affected_history_df = semi_join(
            draft.read(HISTORY_TABLES[LINES]), incoming, "order_id"
        )
        draft.upsert(
            LINES,
            merge_lines(affected_history_df, without_sku=previous_without_sku),
            "order_id",
        )


def merge_daily_batches(
    store: Store,
    customers: DataFrame | None = None,
    lines: Sequence[RawLineBatches] = (),
) -> Snapshot:
    """Clean raw daily batches and merge them into the master tables, creating the tables if needed."""
    dates_without_sku = [
        batch_group.last_batch or batch_group.rows.agg(F.max("batch_date")).first()[0]
        for batch_group in lines
        if "sku_id" not in batch_group.rows.columns
    ]
    without_sku = [
        batch_date.isoformat() for batch_date in dates_without_sku if batch_date
    ]

    def merge(draft: Draft) -> None:
        merge_actions = []
        if customers is not None:
            merge_actions.append(
                partial(
                    fold_customers, draft, as_master_rows(clean_customers(customers))
                )
            )
        if lines:
            cleaned_df = union_all(
                clean_lines(batch_group.rows) for batch_group in lines
            )
            merge_actions.append(
                partial(fold_lines, draft, as_master_rows(cleaned_df), without_sku)
            )
        draft.together(*merge_actions)

    return store.update(merge)


def validate_uploads(
    draft: Draft, uploads: Uploads, metadata_df: DataFrame, leniency: Leniency = STRICT
) -> UploadValidationResult:
    """Parse and validate uploads, then upsert the results, joined with ``metadata_df``, into the draft."""
    parsed = validation.parse_once(draft, uploads, leniency)
    results_df = draft.upsert(
        VERDICTS,
        validation.judge_uploads(parsed).join(metadata_df, "upload_id"),
        "upload_id",
    )
    without_sku, has_extra_fields = _record_validation_results(draft, results_df)
    extra_fields = [
        (
            further_names(
                validation.accepted(results_df).select(F.explode(column).alias("name"))
            )
            if has_extra_fields
            else []
        )
        for column in FURTHER_FIELDS
    ]
    return UploadValidationResult(
        results_df,
        validation.admitted_records(parsed, results_df),
        without_sku,
        extra_fields,
    )


def merge_accepted_uploads(draft: Draft, admission: UploadValidationResult) -> None:
    """Clean the records of the accepted uploads and merge them into the draft's master tables."""
    previous_run_count = draft.notes.get(RUNS, 0)

    def prepare_master_rows(
        master: str, cleaned_df: DataFrame, extra_fields: list[str]
    ) -> DataFrame:
        row_no = F.col("row_no") + previous_run_count * _ROW_NUMBERS_PER_RUN
        existing_columns = (
            draft.tables[master].row_type.names if master in draft else []
        )
        return with_further_columns(
            as_master_rows(cleaned_df, UPLOADS).withColumn("row_no", row_no),
            extra_fields,
            existing_columns,
        )

    customers_df = prepare_master_rows(
        CUSTOMERS,
        clean_customers(admission.records.customers, UPLOADS),
        admission.further_fields[0],
    )
    lines_df = prepare_master_rows(
        LINES,
        clean_lines(admission.records.lines, UPLOADS),
        admission.further_fields[1],
    )
    without_sku = [] if admission.without_sku is None else [admission.without_sku]
    draft.together(
        partial(fold_customers, draft, customers_df),
        partial(fold_lines, draft, lines_df, without_sku),
    )
    draft.notes[RUNS] = previous_run_count + 1
    draft.notes["row_counts"] |= {
        "master_customers": draft.count(CUSTOMERS),
        "master_order_lines": draft.count(LINES),
    }


def _record_validation_results(
    draft: Draft, results_df: DataFrame
) -> tuple[int | None, bool]:
    """Record the run's validation statistics in the draft's notes and log any rejections.

    Return the ID of the latest accepted upload without SKUs, and whether any accepted upload has extra fields.
    """
    stats_df = results_df.groupBy("status").agg(
        F.count("*").alias("uploads"),
        F.sum("customer_rows").alias("customer_rows"),
        F.sum("order_rows").alias("order_rows"),
        F.max("upload_id").alias("last_id"),
        F.max(F.when(~F.col("has_sku"), F.col("upload_id"))).alias("without_sku"),
        F.bool_or(F.size(F.concat(*FURTHER_FIELDS)) > 0).alias("has_further"),
    )
    stats = {row.status: row for row in stats_df.collect()}
    draft.notes["uploads"] = {status: stats[status].uploads for status in sorted(stats)}
    draft.notes["last_upload_id"] = max(
        [draft.notes.get("last_upload_id", 0), *(row.last_id for row in stats.values())]
    )
    draft.notes["row_counts"] = {
        "raw_customers": sum(row.customer_rows for row in stats.values()),
        "raw_order_lines": sum(row.order_rows for row in stats.values()),
    }
    for status in sorted(stats.keys() - {ACCEPTED}):
        log.warning("%d uploads rejected: %s", stats[status].uploads, status)
    return (
        (stats[ACCEPTED].without_sku, stats[ACCEPTED].has_further)
        if ACCEPTED in stats
        else (None, False)
    )


def _merge_unless_replayed(
    draft: Draft, uploads: Uploads, sent: DataFrame, leniency: Leniency
) -> None:
    if VERDICTS in draft:
        already_accepted_df = validation.accepted(
            draft.lookup(VERDICTS, sent, "upload_id")
        )
        sent = draft.checkpoint(
            "new_uploads",
            sent.join(already_accepted_df, ["upload_id", *DIGESTS], "left_anti"),
        )
        uploads = Uploads(
            *(semi_join(files_df, sent, "upload_id") for files_df in uploads)
        )
    merge_accepted_uploads(draft, validate_uploads(draft, uploads, sent, leniency))


def merge_uploads(
    uploads: Uploads, store: Store, leniency: Leniency = STRICT
) -> Snapshot:
    """Merge uploaded file pairs into the master tables, creating the tables if needed.

    An upload's two files are accepted or rejected together, and both masters are updated atomically.
    A previously accepted upload is skipped if its contents are unchanged; otherwise it is revalidated and
    merged at its original position in the arrival order, after its first version. The snapshot's ``uploads``
    table holds each upload's latest validation result, and its notes hold the run's row counts. Rerunning
    with the same files resumes an interrupted run, or is a no-op if the run completed.
    """
    observation = Observation()
    checksum = F.bit_xor(F.xxhash64("upload_id", *DIGESTS)).alias("checksum")
    with scratch_scope(store.spark):
        digests_df = materialize(
            validation.digests(validation.stacked(uploads)).observe(
                observation, checksum
            )
        )
        merge = partial(
            _merge_unless_replayed, uploads=uploads, sent=digests_df, leniency=leniency
        )
        return store.update(
            merge,
            basis=f"files with checksum {observation.get['checksum']}, {leniency}",
        )
