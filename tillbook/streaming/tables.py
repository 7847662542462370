"""Streaming jobs that maintain the master tables, cleaned order lines and warehouse orders."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.cleaning import get_invalid_lines, get_valid_lines
from tillbook.operators.columns import union_all
from tillbook.operators.constraints import is_too_long
from tillbook.operators.dedupe import drop_exact_duplicates, keep_latest_by_key
from tillbook.operators.matching import with_owner
from tillbook.operators.membership import semi_join
from tillbook.operators.skew import join_null_safe
from tillbook.plans import validation
from tillbook.plans.load import CUSTOMERS, holders_of, store_orders
from tillbook.plans.masters import validate_uploads, merge_accepted_uploads
from tillbook.plans.validation import DIGESTS, INCOMPLETE, STRICT, VERDICTS, Leniency
from tillbook.schema import DAILY_BATCHES, LINE_TYPES, ORDER_KEY, ORDER_TYPES, Uploads
from tillbook.sources.snapshots import Draft
from tillbook.streaming.changes import get_latest_candidates

CLEAN_LINES = "clean_lines"
QUARANTINE = "quarantine"
PENDING_FILES = "waiting_files"
_LOADABLE_LINES = "loadable_lines"


def upload_stream(customer_files: DataFrame, order_files: DataFrame) -> DataFrame:
    """Union customer and order files into one stream, with ``kind`` as the discriminator column."""
    return validation.stacked(Uploads(customer_files, order_files))


def _latest_file_per_kind(files: DataFrame) -> DataFrame:
    """Return the latest file per upload and kind, setting ``fault`` if conflicting files share a micro-batch."""
    window = Window.partitionBy("kind", "upload_id")
    digest = F.when(F.col("is_new"), validation.file_digest(files))
    conflict_error = F.when(
        F.min(digest).over(window) != F.max(digest).over(window),
        "several files of one kind",
    )
    row_num = F.row_number().over(window.orderBy(F.desc("is_new"), digest))
    return (
        files.withColumns(
            {"fault": F.coalesce(conflict_error, "fault"), "turn": row_num}
        )
        .filter("turn = 1")
        .drop("turn", "is_new")
    )


def _drop_replayed_uploads(draft: Draft, files: DataFrame) -> DataFrame:
    """Return the files of uploads with any digest that is new or has changed since their last validation."""
    validated_df = draft.lookup(VERDICTS, files, "upload_id").select(
        "upload_id", *DIGESTS
    )
    previous_digest = F.when(
        F.col("kind") == Uploads._fields[0], F.col(DIGESTS[0])
    ).otherwise(F.col(DIGESTS[1]))
    incoming_df = files.select(
        "upload_id", "kind", validation.file_digest(files).alias("digest")
    )
    changed_df = incoming_df.join(validated_df, "upload_id", "left").filter(
        ~F.col("digest").eqNullSafe(previous_digest)
    )
    return semi_join(
        files,
        draft.checkpoint("new_uploads", changed_df.select("upload_id")),
        "upload_id",
    )


def update_masters(draft: Draft, files: DataFrame, leniency: Leniency = STRICT) -> None:
    """Merge a micro-batch from ``upload_stream`` into the master tables.

    An unpaired file stays pending in the snapshot, with no timeout, until its counterpart arrives. Precedence
    is by upload ID, not arrival time. A redelivered file is skipped if its content is unchanged;
    otherwise its upload is revalidated, which requires both files to be resent.
    """
    files = files.withColumns(
        {"is_new": F.lit(True), "fault": F.lit(None).cast("string")}
    )
    if VERDICTS in draft:
        files = _drop_replayed_uploads(draft, files)
    if PENDING_FILES in draft:
        files = union_all([files, draft.lookup(PENDING_FILES, files, "upload_id")])
    files = draft.checkpoint("files", _latest_file_per_kind(files))
    validation_result = validate_uploads(
        draft, validation.unstacked(files), validation.digests(files), leniency
    )
    pending_df = semi_join(
        files,
        validation_result.verdicts.filter(F.col("status").isin(*INCOMPLETE)),
        "upload_id",
    )
    upsert_pending = partial(
        draft.upsert, PENDING_FILES, pending_df, "upload_id", emptied=files
    )
    draft.together(
        partial(merge_accepted_uploads, draft, validation_result), upsert_pending
    )


def append_clean_lines(draft: Draft, raw: DataFrame) -> None:
    """Append cleaned order lines, deduplicated within each batch date, and quarantine invalid rows.

    Duplicates always share a ``batch_date``, so only existing rows in the micro-batch's date range are read.
    """
    valid_df = get_valid_lines(raw).drop("seq").distinct()
    if CLEAN_LINES in draft:
        min_date, max_date = raw.agg(F.min("batch_date"), F.max("batch_date")).first()
        existing_df = draft.read(CLEAN_LINES).filter(
            F.col("batch_date").between(min_date, max_date)
        )
        valid_df = join_null_safe(valid_df, existing_df, valid_df.columns, "left_anti")
    append_valid = partial(draft.append, CLEAN_LINES, valid_df)
    quarantine_invalid = partial(
        draft.upsert, QUARANTINE, get_invalid_lines(raw), "seq"
    )
    draft.together(append_valid, quarantine_invalid)


def upsert_warehouse_orders(draft: Draft, raw: DataFrame) -> None:
    """Upsert the latest line for each order in the micro-batch, and quarantine lines that exceed length limits."""
    lines_df = get_valid_lines(raw)
    too_long = is_too_long(LINE_TYPES)
    checkpoint_valid = partial(draft.checkpoint, "received", lines_df.filter(~too_long))
    quarantine_too_long = partial(
        draft.upsert,
        QUARANTINE,
        lines_df.filter(too_long).withColumn("reason", F.lit("too_long")),
        "seq",
    )
    incoming_df, _ = draft.together(checkpoint_valid, quarantine_too_long)
    existing_dfs = (
        [draft.lookup(_LOADABLE_LINES, incoming_df, "order_id")]
        if _LOADABLE_LINES in draft
        else []
    )
    candidates_df = draft.upsert(
        _LOADABLE_LINES,
        get_latest_candidates(
            union_all([incoming_df, *existing_dfs]), ORDER_KEY, "seq"
        ),
        "order_id",
    )
    latest_df = keep_latest_by_key(candidates_df, ORDER_KEY, DAILY_BATCHES).select(
        *LINE_TYPES, "batch_date"
    )
    orders_df = with_owner(
        latest_df,
        holders_of(draft.read(CUSTOMERS), candidates_df),
        keyed_like=incoming_df,
    )
    store_orders(draft, orders_df.select(*ORDER_TYPES, "batch_date"), incoming_df)
