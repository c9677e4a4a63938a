"""Staging directory next to a table that holds new data until it is fully written.

A single marker file tracks the commit state and lists the partitions to replace. State transitions
rename the marker, so an interruption at any point leaves it in exactly one state.
"""

import json
from collections.abc import Set
from dataclasses import dataclass

from pyspark.sql import SparkSession

from firmlake.storage import files

Partition = tuple[str, ...]

# States in order: staged data committed and visible to readers, old data deleted, swap complete.
WRITTEN = "_written"
CLEARED = "_cleared"
PUBLISHED = "_published"
_DRAFT = "_draft"


@dataclass(frozen=True)
class StagingArea:
    spark: SparkSession
    path: str

    def pending_step(self) -> str | None:
        """Return ``WRITTEN`` or ``CLEARED`` if a swap is pending, otherwise None."""
        return next((state for state in (WRITTEN, CLEARED) if self._has(state)), None)

    def commit(self, replaced_partitions: Set[Partition] | None) -> None:
        """Commit the staged data to replace the given partitions, or the whole table if None."""
        manifest = None if replaced_partitions is None else sorted(replaced_partitions)
        files.write_text(self.spark, f"{self.path}/{_DRAFT}", json.dumps(manifest))
        self.move_on(_DRAFT, WRITTEN)

    def replaced(self) -> Set[Partition] | None:
        manifest = json.loads(files.read_text(self.spark, f"{self.path}/{WRITTEN}"))
        return None if manifest is None else set(map(tuple, manifest))

    def move_on(self, state: str, next_state: str) -> None:
        files.rename(self.spark, f"{self.path}/{state}", f"{self.path}/{next_state}")

    def _has(self, state: str) -> bool:
        return files.exists(self.spark, f"{self.path}/{state}")
