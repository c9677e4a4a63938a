"""Readers for headerless delimited text in files or a DataFrame of lines, parsed by position."""

import codecs
from collections.abc import Iterable
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake.functions import delimited
from firmlake.session import STRING_PARTITION_VALUES_CONF, overriding


def read_text_lines(
    spark: SparkSession, paths: Iterable[str | PathLike], encoding: str = "UTF-8"
) -> DataFrame:
    """Read ``paths`` in one scan, returning ``line`` and a string column per NAME=VALUE partition.

    Supports UTF-8, where invalid bytes become U+FFFD, and Latin-1. Raises ``ValueError`` if
    ``paths`` is empty, since that could be mistaken for an empty delivery.
    """
    paths = [str(path) for path in paths]
    if not paths:
        raise ValueError("There are no files to read.")
    decoders = {
        "utf-8": F.make_valid_utf8("value"),
        "iso8859-1": F.decode(F.col("value").cast("binary"), "ISO-8859-1"),
    }
    if (codec := codecs.lookup(encoding).name) not in decoders:
        raise ValueError(f"Files must be in UTF-8 or ISO-8859-1, not in {encoding}.")
    with overriding(spark, STRING_PARTITION_VALUES_CONF):
        raw_df = spark.read.text(paths)
    partition_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in raw_df.columns[1:]
    ]
    return raw_df.select(decoders[codec].alias("line"), *partition_cols)


def parse_delimited_lines(
    lines: DataFrame, schema: StructType, separator: str = delimited.SEPARATOR
) -> DataFrame:
    """Replace the ``line`` column with its parsed fields, named by position from ``schema``.

    Blank lines are skipped. Empty and missing fields become null, and extra fields are dropped.
    """
    line = F.col("line")
    passthrough_cols = [name for name in lines.columns if name != "line"]
    parsed_cols = [
        delimited.get_field_value(F.col("_fields"), index).alias(name)
        for index, name in enumerate(schema.names)
    ]
    return (
        lines.filter(~delimited.is_blank(line))
        .select(*passthrough_cols, delimited.fields(line, separator).alias("_fields"))
        .select(*passthrough_cols, *parsed_cols)
    )
