import logging
import random
import zipfile
from collections import Counter, defaultdict

import pytest

from firmlake.plans import acquisition
from firmlake.queries import bronze, listings
from firmlake.sources import archives
from firmlake.sources.inputs import Inputs
from tests.support import brute_force
from tests.support.odd_tables import zipped
from tests.support.tables import assert_same_rows, read_table


def test_archive_lines(spark, data_dir):
    expected = [
        (row["download_id"], name, line_no, line)
        for row in read_table(data_dir, "zip_downloads")
        for name, data in (brute_force.members(row["content"]) or {}).items()
        for line_no, line in enumerate(brute_force.decode_lines(data), 1)
    ]
    assert_same_rows(listings.archive_lines(spark, data_dir), expected)


@pytest.mark.parametrize("block_size", [1, 7, 4096])
def test_lines_are_preserved_across_block_boundaries(spark, block_size):
    # Synthetic text with every line ending and deliberately invalid UTF-8 bytes.
    fragments = [
        b"\n",
        b"\r",
        b"\r\n",
        b"a",
        "é😀 ".encode(),
        b"\xe2\x82",
        b"\xff",
        b"\0",
    ]
    data = b"".join(random.Random(3).choices(fragments, k=9000))
    downloads_df = spark.createDataFrame([(zipped([("m", data)]),)], "content binary")
    lines_df = archives.read_lines(downloads_df, block_size=block_size).select(
        "line_no", "line"
    )
    assert_same_rows(lines_df, enumerate(brute_force.decode_lines(data), 1))


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_corrupt_archives_do_not_fail_job_or_emit_corrupt_lines(spark, method):
    # Corrupt each byte of a synthetic archive in turn.
    valid_zip = zipped([("m", b"first\nsecond\n")], method)
    corrupt_rows = [
        (
            valid_zip[:offset]
            + bytes([valid_zip[offset] ^ flip_mask])
            + valid_zip[offset + 1 :],
        )
        for offset in range(len(valid_zip))
        for flip_mask in (0x01, 0x08, 0xFF)
    ]
    lines_df = archives.read_lines(
        spark.createDataFrame(corrupt_rows, "content binary")
    )
    assert_same_rows(
        lines_df.select("line_no", "line").distinct(), [(1, "first"), (2, "second")]
    )


def test_large_archive_is_split_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    text = "\n".join(map(str, range(50_000)))
    downloads_df = spark.createDataFrame([(zipped([("m", text)]),)], "content binary")
    lines_df = archives.read_lines(downloads_df, block_size=4096)
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_reads_archives_from_directory(spark, tmp_path):
    (tmp_path / "50% é").mkdir()
    (tmp_path / "50% é" / "Socios1.ZIP").write_bytes(zipped([("m", "a\nb")]))
    (tmp_path / "notes.txt").write_text("not an archive")
    archives_df = archives.read_archive_files(spark, str(tmp_path))
    assert archives_df.count() == 1 and "content" not in archives_df.columns
    assert_same_rows(archives.read_lines(archives_df).select("line"), [("a",), ("b",)])


def test_listed_members_are_not_revalidated(spark):
    # The second member is deliberately corrupted, so revalidating the archive would fail.
    content = zipped([("m", "a"), ("n", "sound")], zipfile.ZIP_STORED).replace(
        b"sound", b"wrong"
    )
    schema = "content binary, members array<struct<member string, n_bytes long, is_utf8 boolean>>"
    archives_df = spark.createDataFrame(
        [(content, [("m", 1, True)]), (content, None)], schema
    )
    assert_same_rows(archives.read_lines(archives_df).select("line"), [("a",)])


def test_archive_health_audit(spark, data_dir):
    def get_expected_health(content):
        members = brute_force.members(content)
        if content is None:
            return "lost", None, None, None
        if members is None:
            return "damaged", len(content), None, None
        encodings = set(map(brute_force.encoding_of, members.values()))
        status = (
            "empty" if not members else "ok" if encodings == {"UTF-8"} else "not_utf8"
        )
        return status, len(content), len(members), sum(map(len, members.values()))

    latest_by_url = brute_force.get_latest_downloads(data_dir)
    expected = [
        (
            row["download_id"],
            *get_expected_health(row["content"]),
            latest_by_url[row["url"]] == row,
        )
        for row in read_table(data_dir, "zip_downloads")
    ]
    assert_same_rows(listings.archive_health_audit(spark, data_dir), expected)


def test_bronze_latin1_ingest(spark, data_dir):
    expected = []
    for url, row in brute_force.get_latest_downloads(data_dir).items():
        for name, data in (brute_force.members(row["content"]) or {}).items():
            if name.endswith("EMPRECSV"):
                encoding = brute_force.encoding_of(data)
                records = brute_force.parse_records(
                    brute_force.decode_lines(data, encoding), 6
                )
                expected += [(url, encoding, *record) for record in records]
    assert_same_rows(bronze.bronze_latin1_ingest(spark, data_dir), expected)


def test_source_acquisition(spark, data_dir):
    expected = [
        (request["request_id"], kind, name, download["download_id"], len(data))
        for request, kind, download in brute_force.get_servable_downloads(data_dir)
        for name, data in brute_force.members(download["content"]).items()
    ]
    assert_same_rows(listings.source_acquisition(spark, data_dir), expected)


def test_each_rejected_request_is_reported_once_with_reason(
    spark, lake, odd_dir, caplog
):
    with caplog.at_level(logging.WARNING):
        acquisition.plan_and_report_requests(lake, *Inputs(spark, odd_dir).deliveries())
    rejected_rows = spark.read.parquet(
        lake.path(acquisition.REJECTED_REQUESTS_PATH)
    ).collect()

    served_ids = {
        request["request_id"]
        for request, _, _ in brute_force.get_servable_downloads(odd_dir)
    }
    status_by_id = {
        row["request_id"]: status
        for row, status, _ in brute_force.get_request_statuses(odd_dir)
    }
    assert served_ids and sorted(row.request_id for row in rejected_rows) == sorted(
        status_by_id.keys() - served_ids
    )
    for row in rejected_rows:
        if status_by_id[row.request_id] == "ok":
            assert row.refusal.endswith(("_not_downloaded", "_unreadable", "_empty"))
        else:
            assert row.refusal == status_by_id[row.request_id]
    assert "month_missing" in caplog.text


def test_reissued_archives(spark, data_dir):
    versions_by_url = defaultdict(list)
    for row in read_table(data_dir, "zip_downloads"):
        if (members := brute_force.members(row["content"])) is not None:
            line_counts = Counter(
                line
                for data in members.values()
                for line in brute_force.decode_lines(
                    data, brute_force.encoding_of(data)
                )
            )
            versions_by_url[row["url"]].append(
                (row["downloaded_at"], row["download_id"], line_counts)
            )
    expected = []
    for url, versions in versions_by_url.items():
        (_, first_id, old), (_, last_id, new) = min(versions), max(versions)
        if old != new:
            expected.append(
                (url, first_id, last_id, (new - old).total(), (old - new).total())
            )
    assert_same_rows(listings.reissued_archives(spark, data_dir), expected)
