"""User-facing exceptions raised by jobs."""

from collections.abc import Iterable


class TillbookError(Exception):
    """Base class for errors with a user-facing message."""


class InvalidParameter(TillbookError, ValueError):
    """A job received an invalid parameter value."""


class MissingColumns(TillbookError, ValueError):
    """An input is missing columns required for cleaning."""

    def __init__(self, entity: str, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(
            f"{entity} input lacks required columns: {', '.join(self.columns)}"
        )


class NotPublished(TillbookError, FileNotFoundError):
    """A store has no complete snapshot, or its snapshot lacks a table."""


class ConcurrentPublish(TillbookError):
    """Another run published a snapshot under the same name first."""


class RunStopped(TillbookError):
    """A run stopped between two stages as requested; rerun it to resume."""


class LoadRefused(TillbookError):
    """Rows violate the warehouse's length or key constraints, so neither table was changed."""

    def __init__(
        self, rows: int, report_folder: str, reason: str = "hold over-long values"
    ):
        self.rows = rows
        self.report_folder = report_folder
        super().__init__(f"load refused: {rows} rows {reason}, see {report_folder}")


class DatabaseUnreachable(TillbookError, ConnectionError):
    """The connection to the external database failed."""
