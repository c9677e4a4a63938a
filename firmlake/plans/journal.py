"""Load journal: tracks the lake's registered archives and the progress of each load.

A load's archive manifest is written before any of its rows, and each step writes a marker file on
completion. This is all the state a later run needs to resume.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from firmlake.storage import files
from firmlake.storage.lake import Lake
from firmlake.storage.scratch import Snapshot

log = logging.getLogger(__name__)

_JOURNAL_DIR = "control/loads"
_LOAD_NAME_FORMAT = "%Y%m%dT%H%M%S%fZ"
_LISTED, _REISSUE = "listed", "reissue"
_ARCHIVE_COLUMNS = {
    "url": "string",
    "kind": "string",
    "ano_mes": "string",
    "lote": "string",
    "download_id": "bigint",
    "members": "array<struct<member string, n_bytes bigint, is_utf8 boolean>>",
}
_ARCHIVE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _ARCHIVE_COLUMNS.items()
)


@dataclass(frozen=True)
class Load:
    """A batch of archives ingested together. Its rows have ``data_carga`` set to ``time``."""

    lake: Lake
    time: datetime

    @property
    def folder(self) -> str:
        return self.lake.path(f"{_JOURNAL_DIR}/{self.time:{_LOAD_NAME_FORMAT}}")

    def archives(self) -> DataFrame:
        return _read_archives([self])

    def markers(self) -> set[str]:
        return set(files.list_dir(self.lake.spark, f"{self.folder}/markers"))

    def mark(self, step: str) -> None:
        files.touch(self.lake.spark, f"{self.folder}/markers/{step}")
        log.info("The load of %s has reached %s", self.time, step)


def list_loads(lake: Lake) -> list[Load]:
    """List the lake's loads, oldest first, skipping any whose manifest was not fully written."""
    folder_names = sorted(files.list_dir(lake.spark, lake.path(_JOURNAL_DIR)))
    load_times = (
        datetime.strptime(name, _LOAD_NAME_FORMAT).replace(tzinfo=UTC)
        for name in folder_names
    )
    loads = (Load(lake, load_time) for load_time in load_times)
    return [load for load in loads if _LISTED in load.markers()]


def get_reissue_times(lake: Lake) -> list[datetime]:
    """Return the timestamps of reissue loads, which supersede earlier loads."""
    return [load.time for load in list_loads(lake) if _REISSUE in load.markers()]


def register_load(lake: Lake, archives: DataFrame, reissue: bool = False) -> None:
    """Register a load for the ``archives`` whose URL is not in an earlier load, if there are any.

    With ``reissue``, a known URL is also included if its download ID is different.
    """
    new_archives = archives.select(*_ARCHIVE_COLUMNS).distinct()
    if previous_loads := list_loads(lake):
        join_key = ["url", "download_id"] if reissue else ["url"]
        new_archives = new_archives.join(
            _read_archives(previous_loads), join_key, "left_anti"
        )
    snapshot = Snapshot.counted(new_archives)
    with snapshot as manifest:
        if snapshot.count:
            load = Load(lake, datetime.now(UTC))
            manifest.write.parquet(f"{load.folder}/archives")
            if reissue:
                load.mark(_REISSUE)
            load.mark(_LISTED)


def _read_archives(loads: list[Load]) -> DataFrame:
    reader = loads[0].lake.spark.read.schema(_ARCHIVE_SCHEMA)
    return reader.parquet(*(f"{load.folder}/archives" for load in loads))
