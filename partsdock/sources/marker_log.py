"""An append-only log of a lake's markers, which lets readers find new markers without listing their folder.

All vendors' markers are stored in one flat, ever-growing folder. Each landing job therefore also writes its marker
paths as a Parquet table under `_marker_log`, then claims the next offset by creating a small numbered file. A reader
that checkpoints its offset only reads later entries. Several landing jobs can append concurrently.

Each entry records the marker folder's modification time (mtime) before and after its landing job. Where folders have
an mtime, as on disks and HDFS, readers use it to detect markers that another program wrote between entries.
"""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from partsdock.columns import MARKER_PREFIX
from partsdock.sources.files import Folder

# Set this to true if every marker is logged. Listings then read the log in parallel instead of listing the folder.
TRUST_SETTING = "spark.partsdock.trustMarkerLog"

MARKER_LOG_DIR = "_marker_log"
_ENTRY_PATH_TEMPLATE = MARKER_LOG_DIR + "/offsets/{:012d}.json"


class LogEntry(NamedTuple):
    """A reference to a table of markers. A full snapshot of the folder supersedes the entries up to offset `covers`."""

    table: str
    stamp_before: int | None
    stamp_after: int | None
    covers: int


class LogPosition(NamedTuple):
    """A reader's checkpoint: the last `offset` and folder mtime (`stamp`) processed, and `steps` since a full scan."""

    offset: int
    stamp: int | None
    steps: int = 0
    waits: bool = False


class MarkerLog:
    """The marker log of the lake at a qualified location. Offsets are contiguous and start at 1."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._folder = Folder(root)
        self.is_trusted = spark.conf.get(TRUST_SETTING, "false").lower() == "true"

    def end(self) -> int:
        """Return the latest offset, or 0 if the log is empty."""
        return self._folder.count_numbered(_ENTRY_PATH_TEMPLATE)

    def folder_stamp(self) -> int | None:
        """Return the marker folder's mtime, or None if the folder doesn't exist or the storage doesn't report one."""
        return self._folder.details([MARKER_PREFIX.rstrip("/")])[0].modified_at

    def append(
        self, markers_df: DataFrame, mtime_before: int | None, covers: int = 0
    ) -> int:
        """Append an entry for the markers written since the folder's mtime was `mtime_before`. Return its offset."""
        entry = LogEntry(
            f"{MARKER_LOG_DIR}/markers/{uuid.uuid4().hex}",
            mtime_before,
            self.folder_stamp(),
            covers,
        )
        markers_df.select("object_path").hint("rebalance").write.parquet(
            f"{self._root}/{entry.table}"
        )
        offset = self.end() + 1
        while not self._folder.write_new(
            _ENTRY_PATH_TEMPLATE.format(offset), json.dumps(entry._asdict()).encode()
        ):
            offset += 1
        return offset

    def entries_after(self, offset: int) -> list[LogEntry]:
        return list(map(self._entry, range(offset + 1, self.end() + 1)))

    def advance(
        self, position: LogPosition | None, full_scan_interval: int, may_wait: bool
    ) -> tuple[LogPosition, list[LogEntry] | None]:
        """Return a reader's next position and the new entries, or None for the entries if a full scan is required.

        The folder needs a full scan on the first read, every `full_scan_interval` steps, and when it has changes that
        no log entry accounts for (unless the log is trusted). With `may_wait`, a landing job that may still be running
        first gets one more step to append its entry.
        """
        current_mtime = self.folder_stamp()
        if position is None:
            return LogPosition(self.end(), current_mtime), None
        entries = self.entries_after(position.offset)
        *expected_mtimes, logged_mtime = position.stamp, *(
            entry.stamp_after for entry in entries
        )
        should_wait = (
            current_mtime != logged_mtime
            and may_wait
            and (bool(entries) or not position.waits)
        )
        is_log_complete = expected_mtimes == [
            entry.stamp_before for entry in entries
        ] and (current_mtime == logged_mtime or should_wait)
        if position.steps + 1 < full_scan_interval and (
            is_log_complete or self.is_trusted
        ):
            return (
                LogPosition(
                    position.offset + len(entries),
                    logged_mtime,
                    position.steps + 1,
                    should_wait,
                ),
                entries,
            )
        return LogPosition(position.offset + len(entries), current_mtime), None

    def markers(self, entries: Sequence[LogEntry]) -> DataFrame:
        """Return the distinct `object_path` values of the markers in these entries."""
        if not entries:
            return self._spark.createDataFrame([], "object_path string")
        table_paths = (f"{self._root}/{entry.table}" for entry in entries)
        return (
            self._spark.read.schema("object_path string")
            .parquet(*table_paths)
            .distinct()
        )

    def all_markers(self) -> DataFrame:
        entries = []
        offset = self.end()
        covered_offset = 0
        while offset > covered_offset:
            entries.append(self._entry(offset))
            offset = offset - 1
            covered_offset = max(covered_offset, entries[-1].covers)
        return self.markers(entries)

    def _entry(self, offset: int) -> LogEntry:
        return LogEntry(
            **json.loads(self._folder.read(_ENTRY_PATH_TEMPLATE.format(offset)))
        )
