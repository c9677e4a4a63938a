"""Helpers for materializing intermediate results and joining them back to their source rows."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.session import overriding
from firmlake.storage.scratch import materialize

# The key's type after materialization. If a newly computed key had stricter nullability, joining
# the two would add a cast, and the join could no longer share its shuffle with a groupBy on the key.
DOCUMENT_KEY = "struct<doc_id long, digest long>"

# A materialized table no longer needs its shuffle files. Cleaning them up limits a job's disk usage
# to that of its largest step instead of the sum of all steps.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Enable zstd compression and eager shuffle file cleanup for tables written in this block."""
    with overriding(spark, _MATERIALIZE_CONF):
        yield


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss."""
    with sparing_disk(df.sparkSession):
        return materialize(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def document_key() -> Column:
    """Return a document key that handles null and duplicate ids. It sorts by id, nulls first."""
    digest = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return F.struct("doc_id", digest).cast(DOCUMENT_KEY)


def key_by_document(documents: DataFrame) -> DataFrame:
    """Return (document, row): the key, and all columns in a struct to avoid name collisions."""
    return documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
