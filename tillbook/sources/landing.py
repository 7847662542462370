"""List and read landing folders, where senders upload customer CSV files and order XML files.

Files belong to the same upload if their relative paths contain the same date and number: the last
``yyyy-MM-dd`` and the last number outside a date. Files with neither are grouped by directory. Valid paths include::

    customers.csv     2024-10-01/17/customers.csv     orders_17.xml     2024-10-01/orders.xml

The driver only handles file paths, sizes and modification times; executors read the contents.
"""

import hashlib
import re
import time
from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import InvalidParameter
from tillbook.operators.columns import union_all
from tillbook.runtime import create_small_dataframe, override_setting
from tillbook.schema import Uploads
from tillbook.sources.filesystem import FileSystem

# Each file is read as a single value in one task, and Spark values must be smaller than 2 GB.
MAX_FILE_BYTES = 1 << 30
# A file modified within this window may be written again without its modification time changing.
SETTLING_SECONDS = 2

_SUFFIXES = (".csv", ".xml")
_DATE = re.compile(r"\d{4}-\d\d-\d\d", re.ASCII)
_NUMBER = re.compile(r"\d+", re.ASCII)
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")
_NUMBERS_PER_DAY = 10**6

# By default, Spark launches one task per listed path and one per few dozen files read.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILES_PER_TASK = 5_000
_BYTES_PER_TASK = 32 << 20
# Pass paths to and from the JVM as one delimited string to avoid a Py4J call per path. Paths never contain NUL.
_SEPARATOR = "\0"


class LandedFile(NamedTuple):
    """Metadata for a listed file. ``modified`` is in milliseconds since the Unix epoch."""

    uri: str
    length: int = 0
    modified: int = 0


@dataclass
class LandedUpload:
    """The files in one upload. ``name`` is the landing folder plus their shared date and number, or directory."""

    name: str
    path_id: int
    day: date | None
    number: int | None
    files: list[LandedFile] = field(default_factory=list)

    def stamp(self, listed_at: float) -> str | None:
        """Return a file metadata fingerprint, or None if any file is too recent for reliable change detection."""
        is_settled = all(
            file.modified < 1000 * (listed_at - SETTLING_SECONDS) for file in self.files
        )
        return (
            hashlib.sha256(repr(sorted(self.files)).encode()).hexdigest()[:32]
            if is_settled
            else None
        )

    @property
    def upload_date(self) -> date:
        """The date in the path, falling back to the UTC date of the latest file modification."""
        last_modified = max(file.modified for file in self.files) / 1000 or time.time()
        return self.day or datetime.fromtimestamp(last_modified, UTC).date()


def _parse_upload_path(root: str, path: str) -> LandedUpload:
    day = None
    with suppress(IndexError, ValueError):
        day = date.fromisoformat(_DATE.findall(path)[-1])
    numbers = _NUMBER.findall(_DATE.sub("/", path))
    number = int(numbers[-1]) if numbers else None
    upload_key = (
        "/".join(str(part) for part in (day, number) if part is not None)
        or path.rpartition("/")[0]
    )
    if day and (number or 0) < _NUMBERS_PER_DAY:
        path_id = int(f"{day:%Y%m%d}") * (1 if number is None else _NUMBERS_PER_DAY) + (
            number or 0
        )
    elif not day and number is not None and number < 2**63:
        path_id = number
    else:
        path_id = -int(hashlib.sha256(upload_key.encode()).hexdigest()[:15], 16)
    return LandedUpload(f"{root}/{upload_key}".rstrip("/"), path_id, day, number)


def _normalize_uri(uri: str) -> str:
    return uri.replace(":///", ":/", 1)


class LandingListing:
    """A point-in-time listing of the uploads in the given landing folders.

    ``uploads`` is sorted by date, then number, then folder.
    """

    def __init__(self, spark: SparkSession, folders: Sequence[str]):
        self.spark, self.listed_at = spark, time.time()
        self._cores = spark.sparkContext.defaultParallelism
        uploads = [
            upload
            for root in dict.fromkeys(map(self._root, folders))
            for upload in self._list(root)
        ]
        self.uploads = sorted(
            uploads, key=lambda upload: (upload.day or date.min, upload.number or 0)
        )

    def read(self, uploads_by_id: Mapping[int, LandedUpload]) -> Uploads:
        """Read the files of the given uploads, tagged with the given ids. No other files are opened.

        Oversized files and multiple files of the same type in one upload produce a ``fault`` and no content.
        """
        return Uploads(*(self._read(uploads_by_id, suffix) for suffix in _SUFFIXES))

    def _root(self, folder: str) -> str:
        fs = FileSystem(self.spark, folder)
        if not fs.exists(folder):
            raise InvalidParameter(f"there is no landing folder at {folder}")
        return fs.qualified(folder)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        """Return a ``binaryFile`` DataFrame of the CSV and XML files at or under the given paths."""
        reader = self.spark.read.options(
            recursiveFileLookup="true", pathGlobFilter="*.{csv,xml,CSV,XML}"
        )
        escaped_paths = _GLOB_CHARACTER.sub(r"\\\g<0>", _SEPARATOR.join(paths))
        patterns = self.spark._jvm.java.util.regex.Pattern.compile(_SEPARATOR).split(
            escaped_paths
        )
        with override_setting(self.spark, _LISTING_TASKS, str(2 * self._cores)):
            return DataFrame(
                reader.format("binaryFile")._jreader.load(patterns), self.spark
            )

    def _contents(self, files: Collection[LandedFile]) -> DataFrame:
        if not files:
            return create_small_dataframe(
                self.spark, [], "file_path string, content binary"
            )
        num_tasks = max(
            self._cores,
            len(files) // _FILES_PER_TASK,
            sum(f.length for f in files) // _BYTES_PER_TASK,
        )
        files_df = self._scan(sorted({unquote(file.uri) for file in files}))
        return files_df.select("_metadata.file_path", "content").coalesce(num_tasks)

    def _list(self, root: str) -> list[LandedUpload]:
        files_df = self._scan([root])
        # Spark returns no row for an empty file, but still lists it in inputFiles().
        input_uris = self.spark._jvm.org.apache.hadoop.util.StringUtils.join(
            _SEPARATOR, files_df._jdf.inputFiles()
        )
        files_by_uri = {
            uri: LandedFile(uri)
            for uri in map(_normalize_uri, input_uris.split(_SEPARATOR))
            if uri
        }
        metadata_df = files_df.select(
            "_metadata.file_path", "length", F.unix_millis("modificationTime")
        )
        for row in metadata_df.coalesce(self._cores).collect():
            files_by_uri[_normalize_uri(row.file_path)] = LandedFile(*row)
        uploads: dict[int, LandedUpload] = {}
        for uri in sorted(files_by_uri):
            upload = _parse_upload_path(root, unquote(uri)[len(root) + 1 :])
            uploads.setdefault(upload.path_id, upload).files.append(files_by_uri[uri])
        return list(uploads.values())

    def _read(
        self, uploads_by_id: Mapping[int, LandedUpload], suffix: str
    ) -> DataFrame:
        to_read, skipped = [], []
        for upload_id, upload in uploads_by_id.items():
            meta = (upload_id, upload.upload_date)
            files = [file for file in upload.files if file.uri.lower().endswith(suffix)]
            if len(files) > 1:
                skipped.append(
                    (
                        *meta,
                        None,
                        f"several files of one kind: {', '.join(file.uri for file in files)}",
                    )
                )
            elif files and files[0].length > MAX_FILE_BYTES:
                skipped.append(
                    (
                        *meta,
                        None,
                        f"the file has more than {MAX_FILE_BYTES} bytes: send it in parts",
                    )
                )
            elif files and files[0].length == 0:
                skipped.append((*meta, b"", None))
            elif files:
                to_read.append((*meta, files[0]))
        meta_schema = "upload_id bigint, upload_date date"
        df = self._contents([file for *_, file in to_read])
        uris = [(*meta, file.uri) for *meta, file in to_read]
        loaded_df = df.join(
            create_small_dataframe(
                self.spark, uris, f"{meta_schema}, file_path string"
            ),
            "file_path",
        )
        skipped_df = create_small_dataframe(
            self.spark, skipped, f"{meta_schema}, content binary, fault string"
        )
        return union_all([skipped_df, loaded_df.drop("file_path")])


def read_landing(spark: SparkSession, folder: str) -> Uploads:
    """Read all files currently in a landing folder, deriving upload ids from their paths.

    For example, ``2024-10-01/17`` has id 20241001000017. Uploads with neither a date nor a number get a negative id.
    """
    listing = LandingListing(spark, [folder])
    return listing.read({upload.path_id: upload for upload in listing.uploads})
