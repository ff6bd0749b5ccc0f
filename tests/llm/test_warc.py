"""Tests for WARC round trips, compatibility with other tools, and header filter pushdown.

All pages and records, including the corrupt ones, are synthetic.
"""

import gzip
import io

import pytest
from pyspark.sql import datasource
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from caseflow.llm.warc.pages import archive_pages, read_pages
from caseflow.llm.warc.records import (
    MalformedArchiveError,
    encode_record,
    gzip_member,
    payload_digest,
    read_records,
)
from caseflow.llm.warc.source import WarcReader, WarcWriter, read_warc, write_warc
from tests.builders import create_dataframe
from tests.comparison import tuples
from tests.llm.corpora import get_query_plan, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n  line\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type:resource\r\nContent-Length: 12\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n",
]


def read_all_records(content: bytes) -> list[tuple[dict, bytes]]:
    return [
        (record.headers, record.read_block())
        for record in read_records(io.BytesIO(content))
    ]


@pytest.mark.parametrize(
    "store",
    [
        b"".join,
        lambda records: gzip.compress(b"".join(records)),
        lambda records: b"".join(map(gzip.compress, records)),
        lambda records: gzip_member(records[0], 1) + gzip.compress(records[1]),
        lambda records: b"".join(gzip_member(record, 9) for record in records),
    ],
)
def test_reads_records_in_all_compression_layouts(store):
    assert read_all_records(store(THIRD_PARTY_RECORDS)) == [
        (
            {"warc-type": "warcinfo", "x-note": "folded line", "content-length": "0"},
            b"",
        ),
        ({"warc-type": "resource", "content-length": "12"}, b"WARC/1.0\r\n\r\n"),
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        THIRD_PARTY_RECORDS[1][:-9],
        gzip_member(THIRD_PARTY_RECORDS[1], 1)[:-1],
    ],
)
def test_malformed_archive_raises(content):
    with pytest.raises(MalformedArchiveError):
        read_all_records(content)


def test_members_are_standard_gzip_and_digests_are_base32():
    assert gzip.decompress(
        b"".join(gzip_member(record, 3) for record in THIRD_PARTY_RECORDS)
    ) == b"".join(THIRD_PARTY_RECORDS)
    assert payload_digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    large_html = "<p>long</p>" * 500_000
    rows = [
        (1, "http://a/", warc_like_html),
        (7, "http://b/\r\nX: y", warc_like_html),
        (-3, None, warc_like_html),
        (None, "http://c/", warc_like_html),
    ]
    rows += [
        (4, "http://d/" + "e" * 2000, None),
        (5, "http://é/", ""),
        (6, "http://f/", large_html),
        rows[0],
    ]
    archive_pages(
        with_conflicting_columns(
            create_dataframe(spark, PAGES_SCHEMA, rows),
            "payload",
            "original",
            "content",
        ),
        str(tmp_path),
    )
    pages_df = read_pages(spark, str(tmp_path), html=F.col("payload").cast("string"))
    assert tuples(pages_df, "page_id", "url", "html", "record_type", "refers_to") == [
        (None, "http://c/", warc_like_html, "response", None),
        (-3, None, warc_like_html, "revisit", 7),
        (1, "http://a/", warc_like_html, "revisit", 7),
        (1, "http://a/", warc_like_html, "revisit", 7),
        (4, rows[4][1], "", "revisit", 5),
        (5, "http://é/", "", "response", None),
        (6, "http://f/", large_html, "response", None),
        (7, "http://b/%0D%0AX: y", warc_like_html, "response", None),
    ]
    assert all(
        digest == payload_digest(html.encode())
        for html, digest in tuples(pages_df, "html", "payload_digest")
    )
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(warc_like_html.encode())
            for path in tmp_path.iterdir()
        )
        == 2
    )


def test_archive_pages_handles_empty_input_and_respects_min_revisit_bytes(
    spark, tmp_path
):
    location = str(tmp_path / "two words")
    archive_pages(create_dataframe(spark, PAGES_SCHEMA, []), location)
    assert tuples(read_pages(spark, location)) == []
    rows = [(1, "u", "a"), (2, "u", "a"), (3, "u", "é"), (4, "u", "é")]
    archive_pages(
        create_dataframe(spark, PAGES_SCHEMA, rows), location, min_revisit_bytes=2
    )
    assert tuples(read_pages(spark, location), "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]


def test_filter_pushdown_matches_spark_and_does_not_leak_between_queries(
    spark, tmp_path, capsys
):
    rows = [
        (record_type, uri, b"x")
        for record_type in ("request", "response")
        for uri in (None, "http://a/1", "https://b/2")
    ]
    records_df = create_dataframe(
        spark, "record_type string, target_uri string, payload binary", rows
    )
    write_warc(records_df.coalesce(1), str(tmp_path), compressionLevel=0)
    conditions = [
        "record_type = 'response' AND target_uri LIKE 'https%'",
        "target_uri NOT IN ('http://a/1', 'x')",
        "target_uri IS NULL AND record_type < 'res'",
        "record_type = 'request' AND length(payload) = 1",
    ]
    results = [
        read_warc(spark, str(tmp_path), records_df.columns, condition)
        for condition in conditions
    ]
    assert list(map(tuples, results)) == [
        tuples(records_df.filter(condition)) for condition in conditions
    ]
    assert [" Filter " in get_query_plan(result, capsys) for result in results] == [
        False,
        False,
        False,
        True,
    ]

    stored_df = read_warc(spark, str(tmp_path), records_df.columns)
    union_df = stored_df.filter("record_type = 'request'").union(
        stored_df.filter("record_type = 'response'")
    )
    assert tuples(union_df) == tuples(stored_df) == tuples(records_df)


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_member = bytearray(
        gzip_member(encode_record({"WARC-Type": "request"}, bytes(range(256)) * 50), 1)
    )
    corrupt_member[-6] ^= 1
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member + gzip_member(THIRD_PARTY_RECORDS[1], 1)
    )

    def count_records(schema_ddl: str, *filters) -> int:
        reader = WarcReader(str(tmp_path), StructType.fromDDL(schema_ddl), 10**6, 1)
        assert reader.pushFilters(list(filters)) == []
        return sum(
            len(batch)
            for partition in reader.partitions()
            for batch in reader.read(partition)
        )

    assert (
        count_records(
            "payload binary", datasource.EqualTo(("record_type",), "resource")
        )
        == 1
    )
    assert count_records("record_type string") == 2
    with pytest.raises(MalformedArchiveError, match="a.warc.gz"):
        count_records("payload binary")


def test_partitions_are_balanced_and_include_only_committed_files(spark, tmp_path):
    batches = (
        create_dataframe(spark, "payload binary", [(b"x" * 1000,)] * 12)
        .toArrow()
        .to_batches()
    )
    writer = WarcWriter(str(tmp_path), level=0, file_bytes=2000)
    uncommitted_attempt = writer.write(iter(batches))
    retry = writer.write(iter(batches))
    writer.commit([retry])
    partitions = WarcReader(
        str(tmp_path), StructType.fromDDL("file string"), 5000, 1
    ).partitions()
    assert [len(partition.value) for partition in partitions] == [2, 2, 2]
    writer.abort([uncommitted_attempt, None])
    assert len(list(tmp_path.iterdir())) == 6


def read_ids_by_partition(directory, partition_bytes: int) -> list[list[int]]:
    schema = StructType().add("record_id", StringType()).add("payload", BinaryType())
    reader = WarcReader(str(directory), schema, partition_bytes, 1)
    return [
        [
            int(record_id)
            for batch in reader.read(partition)
            for record_id in batch["record_id"].to_pylist()
        ]
        for partition in reader.partitions()
    ]


@pytest.fixture
def nesting_records(random) -> list[bytes]:
    """Return records with IDs 0 to 59, some containing a nested plain or compressed archive as their payload."""
    inner_records = [
        encode_record({"WARC-Record-ID": "-1"}, random.randbytes(3000))
        for _ in range(50)
    ]
    payloads = [random.randbytes(random.randrange(20_000)) for _ in range(60)]
    payloads[10], payloads[30] = b"".join(inner_records), b"".join(
        map(gzip.compress, inner_records)
    )
    payloads[59] = b"".join(map(gzip.compress, inner_records[:9]))
    return [
        encode_record({"WARC-Record-ID": str(record_id)}, payload)
        for record_id, payload in enumerate(payloads)
    ]


@pytest.mark.parametrize("partition_bytes", [7_001, 100_000])
@pytest.mark.parametrize(
    "store, is_split",
    [
        (lambda records: b"".join(gzip_member(record, 3) for record in records), True),
        (
            lambda records: b"".join(gzip.compress(record, 0) for record in records),
            True,
        ),
        (lambda records: gzip.compress(b"".join(records), 0), False),
        (b"".join, False),
    ],
)
def test_each_record_is_read_exactly_once_across_splits(
    tmp_path, nesting_records, store, is_split, partition_bytes
):
    (tmp_path / "large.warc.gz").write_bytes(store(nesting_records))
    (tmp_path / "empty.warc.gz").touch()
    partitions = list(filter(None, read_ids_by_partition(tmp_path, partition_bytes)))
    assert sorted(record_id for ids in partitions for record_id in ids) == list(
        range(60)
    )
    assert len(partitions) >= 5 if is_split else len(partitions) == 1


def test_corruption_at_split_boundary_raises(tmp_path, nesting_records):
    content = bytearray(b"".join(map(gzip.compress, nesting_records)))
    content[len(content) // 2 + 100] ^= 1
    (tmp_path / "large.warc.gz").write_bytes(content)
    with pytest.raises(MalformedArchiveError, match="large.warc.gz"):
        read_ids_by_partition(tmp_path, len(content) // 2)
