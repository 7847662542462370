"""Roll back a faulty daily batch, regardless of when it was merged.

The batch is deleted from both history tables, and the affected customers and orders are rebuilt from the
remaining history. This restores the rows it overwrote, preserves later updates, and allows a corrected
batch with the same date to be merged afterwards.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.errors import InvalidParameter
from tillbook.operators.columns import union_with_label
from tillbook.operators.membership import semi_join
from tillbook.operators.merging import merge_customers, merge_lines
from tillbook.operators.skew import join_null_safe
from tillbook.plans.masters import (
    CUSTOMERS,
    HISTORY_TABLES,
    KEYS,
    LINES,
    WITHOUT_SKU,
    latest_batch_without_sku,
    rebuild_line_master,
)
from tillbook.schema import CUSTOMER_KEY, LINE_KEY
from tillbook.sources.snapshots import Draft, Snapshot, Store


def _roll_back_master(draft: Draft, master: str, batch: date) -> None:
    history_table = HISTORY_TABLES[master]
    key = KEYS[master]
    if "batch_date" not in draft.read(history_table).columns:
        raise InvalidParameter(f"{draft.store.root} was not merged from daily batches")
    affected_keys_df = draft.checkpoint(
        f"withdrawn_{master}",
        draft.delete(history_table, F.col("batch_date") == batch).select(key),
    )
    if master == LINES and batch.isoformat() in draft.notes.get(WITHOUT_SKU, ()):
        draft.notes[WITHOUT_SKU] = [
            iso_date
            for iso_date in draft.notes[WITHOUT_SKU]
            if iso_date != batch.isoformat()
        ]
        rebuild_line_master(draft)
        return
    merge = (
        partial(merge_lines, without_sku=latest_batch_without_sku(draft))
        if master == LINES
        else merge_customers
    )
    draft.upsert(
        master,
        merge(semi_join(draft.read(history_table), affected_keys_df, key)),
        key,
        emptied=affected_keys_df,
    )


def withdraw_batch(store: Store, batch: date) -> Snapshot:
    """Atomically roll back a daily batch in both master tables. This operation is idempotent."""
    snapshot = store.current()
    masters_with_history = [
        master
        for master, history_table in HISTORY_TABLES.items()
        if history_table in snapshot
    ]

    def roll_back(draft: Draft) -> None:
        draft.together(
            *(
                partial(_roll_back_master, draft, master, batch)
                for master in masters_with_history
            )
        )

    return store.update(roll_back, basis=f"without the batch of {batch}")


def get_rollback_changes(before: Snapshot, after: Snapshot, batch: date) -> DataFrame:
    """Return the post-rollback replacement for each master row that came from the batch.

    ``action`` is "restored", or "removed" if there is no replacement. ``restored_from`` is the replacement's batch date.
    """

    def get_master_changes(master: str, key_columns: tuple[str, ...]) -> DataFrame:
        affected_keys_df = (
            before.read(master)
            .filter(F.col("batch_date") == batch)
            .select(*key_columns)
        )
        after_df = after.read(master).withColumnRenamed("batch_date", "restored_from")
        changes_df = join_null_safe(
            affected_keys_df,
            after_df.withColumn("action", F.lit("restored")),
            key_columns,
            "left",
        )
        return changes_df.fillna({"action": "removed"})

    return union_with_label(
        "entity",
        {
            "customer": get_master_changes(CUSTOMERS, CUSTOMER_KEY),
            "order_line": get_master_changes(LINES, LINE_KEY),
        },
    )
