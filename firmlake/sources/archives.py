"""Readers for zip archives stored in a binary ``content`` column or as files at a ``location``.

Spark cannot decompress zip files, so Python does it one block at a time, keeping memory use
independent of the uncompressed size. The blocks are then rebalanced across the cluster and split
into lines in the JVM, so one large archive does not skew downstream tasks.
"""

import codecs
import io
import lzma
import re
import string
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An archive's bytes or its location; None for a failed download.
ArchiveSource = bytes | str | None

UTF8, LATIN1 = "UTF-8", "ISO-8859-1"

BLOCK_SIZE = 1 << 20
_BLOCKS_PER_BATCH = 16

_MEMBERS_TYPE = pa.list_(
    pa.struct(
        [("member", pa.string()), ("n_bytes", pa.int64()), ("is_utf8", pa.bool_())]
    )
)
_BLOCK_SCHEMA = pa.schema(
    [
        ("member", pa.string()),
        ("encoding", pa.string()),
        ("first_line_no", pa.int64()),
        ("text", pa.string()),
    ]
)

# Exceptions that the standard library raises for corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_archive_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Recursively list the zip files in ``paths``, returning their ``url`` and ``location``.

    Tasks open the files directly and stream their members, so there is no archive size limit.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.[zZ][iI][pP]"
    )
    return reader.load(paths).selectExpr(
        "path AS url", "_metadata.file_path AS location"
    )


def list_members(archives: DataFrame) -> DataFrame:
    """Add ``members``, an array of (member, n_bytes, is_utf8), and drop ``content``.

    ``members`` is null unless the zip is complete and every member decompresses with a valid
    checksum. Directory entries are skipped, and the last entry is kept for duplicate names.
    """

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = pa.array(
                list(map(_verify_members, _iter_sources(batch))), _MEMBERS_TYPE
            )
            yield batch.append_column("members", members).select(output_cols)

    schema = _extend_schema(
        archives.drop("content"), pa.schema([("members", _MEMBERS_TYPE)])
    )
    output_cols = schema.names
    return archives.mapInArrow(inspect_batches, schema)


def read_lines(
    archives: DataFrame,
    member_suffix: str = "",
    latin1_fallback: bool = False,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Explode each archive into one row of (member, encoding, line_no, line) per line of text.

    An archive with any corruption produces no rows. Members are decoded as UTF-8, replacing
    invalid bytes with U+FFFD; with ``latin1_fallback``, members containing invalid bytes are
    decoded as Latin-1 instead. Lines end at LF, CRLF or CR. Archives that already have
    ``members`` from :func:`list_members` are not verified again.
    """
    passthrough_df = archives.drop("content", "location", "members")
    passthrough_cols = passthrough_df.columns
    has_members = "members" in archives.columns

    def iter_blocks(
        source: ArchiveSource, verified_members: list[dict] | None
    ) -> Iterator[tuple[str, str, int, str]]:
        members = [
            tuple(entry.values()) for entry in verified_members or []
        ] or _verify_members(source)
        if not members:
            return
        with _open_source(source) as file, zipfile.ZipFile(file) as archive:
            for name, _, is_utf8 in members:
                if name.endswith(member_suffix):
                    encoding = LATIN1 if latin1_fallback and not is_utf8 else UTF8
                    for first_line_no, text in _iter_text_blocks(
                        archive, name, encoding, block_size
                    ):
                        yield name, encoding, first_line_no, text

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, blocks, buffered_chars = [], [], 0
            for row_index, source in enumerate(_iter_sources(batch)):
                verified_members = (
                    batch["members"][row_index].as_py() if has_members else None
                )
                for block in iter_blocks(source, verified_members):
                    row_indices.append(row_index)
                    blocks.append(block)
                    buffered_chars += len(block[-1])
                    if buffered_chars >= block_size * _BLOCKS_PER_BATCH:
                        yield _build_block_batch(
                            batch.select(passthrough_cols), row_indices, blocks
                        )
                        row_indices, blocks, buffered_chars = [], [], 0
            if blocks:
                yield _build_block_batch(
                    batch.select(passthrough_cols), row_indices, blocks
                )

    return (
        archives.mapInArrow(
            decompress_batches, _extend_schema(passthrough_df, _BLOCK_SCHEMA)
        )
        .hint("rebalance")
        .select("*", F.posexplode(F.split("text", "\n")).alias("offset", "line"))
        .select(
            *passthrough_cols,
            "member",
            "encoding",
            (F.col("first_line_no") + F.col("offset")).alias("line_no"),
            "line",
        )
    )


def _extend_schema(df: DataFrame, extra_fields: pa.Schema) -> StructType:
    return StructType([*df.schema, *from_arrow_schema(extra_fields)])


def _iter_sources(batch: pa.RecordBatch) -> Iterator[ArchiveSource]:
    column = batch["content" if "content" in batch.schema.names else "location"]
    return (source.as_py() for source in column)


def _open_source(source: bytes | str) -> BinaryIO:
    if isinstance(source, bytes):
        return io.BytesIO(source)
    # Unlike Hadoop, Arrow accepts only ASCII URIs and requires the s3 scheme for S3.
    uri = quote(re.sub("^s3[an]:", "s3:", source), safe=string.punctuation)
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def _build_block_batch(
    passthrough_batch: pa.RecordBatch, row_indices: list[int], blocks: list[tuple]
) -> pa.RecordBatch:
    columns = [column.take(row_indices) for column in passthrough_batch.columns]
    columns += [
        pa.array(values, field.type)
        for field, values in zip(_BLOCK_SCHEMA, zip(*blocks))
    ]
    return pa.record_batch(
        columns, names=passthrough_batch.schema.names + _BLOCK_SCHEMA.names
    )


def _verify_members(source: ArchiveSource) -> list[tuple[str, int, bool]] | None:
    if source is None:
        return None
    # Failing to open a file does not mean it is corrupt, so let that error propagate.
    file = _open_source(source)
    try:
        with file, zipfile.ZipFile(file) as archive:
            member_stats = {
                entry.filename: _inspect_member(archive, entry)
                for entry in archive.infolist()
            }
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
    return [
        (name, *stats) for name, stats in member_stats.items() if not name.endswith("/")
    ]


def _inspect_member(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> tuple[int, bool]:
    """Return a member's size and whether it is valid UTF-8. A full read verifies the checksum."""
    decoder = codecs.getincrementaldecoder(UTF8)()
    n_bytes, is_utf8 = 0, True
    with archive.open(entry) as member:
        while True:
            block = member.read(BLOCK_SIZE)
            n_bytes += len(block)
            if is_utf8:
                try:
                    decoder.decode(block, final=not block)
                except UnicodeDecodeError:
                    is_utf8 = False
            if not block:
                return n_bytes, is_utf8


def _iter_text_blocks(
    archive: zipfile.ZipFile, name: str, encoding: str, block_size: int
) -> Iterator[tuple[int, str]]:
    """Yield (first line number, text) for each block of complete, LF-separated lines."""
    line_no = 1
    with io.TextIOWrapper(archive.open(name), encoding, errors="replace") as member:
        while text := member.read(block_size) + member.readline():
            yield line_no, text.removesuffix("\n")
            line_no += text.count("\n")
