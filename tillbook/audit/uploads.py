"""A dry run of the cleaning job that shows senders which uploads and records would be rejected."""

from functools import partial

from tillbook.audit.intake import dropped_rows
from tillbook.plans import validation
from tillbook.plans.validation import REJECTED_UPLOADS, STRICT, VERDICTS, Leniency
from tillbook.schema import Uploads
from tillbook.sources.snapshots import Draft, Snapshot, Store

QUARANTINE = "quarantine"


def check_uploads(
    uploads: Uploads, store: Store, leniency: Leniency = STRICT
) -> Snapshot:
    """Publish all validation results, the rejected uploads, and the records cleaning drops from accepted uploads."""

    def write_tables(draft: Draft) -> None:
        parsed = validation.parse_once(draft, uploads, leniency)
        validation_results = draft.write(VERDICTS, validation.judge_uploads(parsed))
        draft.together(
            partial(
                draft.write, REJECTED_UPLOADS, validation.rejected(validation_results)
            ),
            partial(
                draft.write,
                QUARANTINE,
                dropped_rows(validation.admitted_records(parsed, validation_results)),
            ),
        )

    return store.update(write_tables)
