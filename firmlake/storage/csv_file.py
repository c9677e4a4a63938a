"""Export a table sample as a single CSV file for manual inspection."""

from pyspark.sql import DataFrame

from firmlake.storage import files, scratch

SAMPLE_ROWS = 500

# By default Spark trims values, truncates microseconds and escapes quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_sample(
    df: DataFrame, file_path: str, n_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Write up to ``n_rows`` arbitrary rows to ``file_path`` with a header and return them.

    An existing file at that path is overwritten.
    """
    spark = df.sparkSession
    sample_df = scratch.materialize(df.limit(n_rows))
    with scratch.temporary_folder(spark) as temp_dir:
        sample_df.coalesce(1).write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).csv(
            temp_dir
        )
        (part_file,) = (
            name for name in files.list_dir(spark, temp_dir) if name.startswith("part-")
        )
        files.copy_file(spark, f"{temp_dir}/{part_file}", file_path)
    return sample_df
