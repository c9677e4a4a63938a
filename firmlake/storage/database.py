"""Export a table to a relational database over JDBC."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CONFIG_PREFIX = "spark.firmlake.jdbc."

# numPartitions caps the number of concurrent connections on a large cluster.
_WRITE_OPTIONS = {"truncate": True, "numPartitions": 16, "batchsize": 10_000}
READ_PARTITIONS = 4
_FETCH_SIZE = 10_000
_MAX_RELOADS = 3


@dataclass(frozen=True)
class DatabaseTable:
    """A relational table. ``options`` (user, password, etc.) are passed to Spark's JDBC source.

    The URL and options may contain credentials, so they are excluded from the repr.
    """

    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(
        cls, spark: SparkSession, default_name: str
    ) -> "DatabaseTable | None":
        """The table named by ``spark.firmlake.jdbc.url``, ``.dbtable``, ``.user`` and so on."""
        options = {
            name.removeprefix(CONFIG_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(CONFIG_PREFIX)
        }
        if "url" not in options:
            return None
        return cls(options.pop("url"), options.pop("dbtable", default_name), options)

    @classmethod
    def in_memory(cls, export_key: str) -> "DatabaseTable":
        """Return a process-local table in Spark's bundled Derby database, for trial runs.

        The same ``export_key`` maps to the same table, so repeated exports do not grow the heap.
        """
        name = f"export_{uuid.uuid5(uuid.NAMESPACE_URL, export_key).hex}"
        return cls("jdbc:derby:memory:firmlake;create=true", name)

    def replace_rows(self, df: DataFrame) -> None:
        """Create the table, or truncate and reload it to preserve its indexes and grants."""
        try:
            n_rows = self._refill_exactly(df)
        except Exception:
            log.exception("Export to %s failed", self.name)
            raise
        log.info("Exported %d rows to %s", n_rows, self.name)

    def read(
        self, spark: SparkSession, split_on: str, n_partitions: int = READ_PARTITIONS
    ) -> DataFrame:
        """Read the table in one scan of ``n_partitions`` tasks, using index-friendly key ranges.

        ``split_on`` is a column of numeric strings, split into even ranges by leading digits. Nulls
        go to the first range, and non-numeric values to the range that they sort into.
        """
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        key = dialect.quoteIdentifier(split_on)
        if self.url.startswith("jdbc:derby:"):
            # Spark stores strings in Derby as CLOB, which does not support comparisons.
            key = f"CAST({key} AS VARCHAR(32672))"
        bounds = [f"'{10**6 * n // n_partitions:06d}'" for n in range(1, n_partitions)]
        predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        if bounds:
            predicates += [
                f"{key} < {bounds[0]} OR {key} IS NULL",
                f"{key} >= {bounds[-1]}",
            ]
        options = {"fetchsize": str(_FETCH_SIZE), **self.options}
        return spark.read.jdbc(
            self.url, self.name, predicates=predicates or None, properties=options
        )

    def _refill_exactly(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``, retrying on a row count mismatch, and return the count.

        Each task commits its rows in one transaction. If an executor is lost just after committing,
        Spark retries the task and inserts duplicates, which the row count check detects.
        """
        expected_count = df.count()
        writer = df.write.format("jdbc").mode("overwrite").options(**_WRITE_OPTIONS)
        for _ in range(_MAX_RELOADS):
            writer.options(**self.options, url=self.url, dbtable=self.name).save()
            if (actual_count := self._row_count(df.sparkSession)) == expected_count:
                return actual_count
            log.warning(
                "%s holds %d rows instead of %d",
                self.name,
                actual_count,
                expected_count,
            )
        raise RuntimeError(f"{self.name} is still wrong after {_MAX_RELOADS} refills.")

    def _row_count(self, spark: SparkSession) -> int:
        query = f"SELECT COUNT(*) AS n FROM {self.name}"
        reader = spark.read.format("jdbc").options(
            **self.options, url=self.url, query=query
        )
        return int(reader.load().first()[0])
