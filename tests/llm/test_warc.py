import base64
import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.samples import LONG_TEXT, make_pages_df, generate_text
from tillhouse.llm import queries, warc
from tillhouse.llm.corpus import read_pages
from tillhouse.runtime import default_settings

# Synthetic pages. The third payload mimics a WARC record boundary.
ROWS = [
    (1, "http://a.example/x?y#z", "<p>same é</p>"),
    (9, "http://b.example", "<p>same é</p>"),
    (
        3,
        "http://c.example/\r\nWARC-Type: x y",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (4, None, None),
    (5, "", ""),
    (6, "http://d.example", LONG_TEXT),
    (6, "http://d.example", LONG_TEXT),
    (None, "http://e.example", "<p>same é</p>"),
]


def digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(record_type: str, record_id: str, *concurrent_to: str) -> bytes:
    concurrent_headers = "".join(
        f"WARC-Concurrent-To: <{other_id}>\r\n" for other_id in concurrent_to
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <{record_id}>\r\n{concurrent_headers}Content-Length: {len(record_id)}"
    return f"{header}\r\n\r\n{record_id}\r\n\r\n".encode()


def test_edge_case_pages_round_trip(spark, tmp_path):
    archive_dir = str(tmp_path / "archives [1]")
    warc.write_archives(
        make_pages_df(spark, ROWS, clashing=True),
        archive_dir,
        captured_at=datetime(2024, 5, 6, tzinfo=UTC),
    )
    records_df = warc.read_records(spark, archive_dir)

    revisit_targets = {1: 9, None: 9, 4: 5}
    record_types = {
        page_id: (
            ("revisit", revisit_targets[page_id])
            if page_id in revisit_targets
            else ("response", None)
        )
        for page_id, _, _ in ROWS
    }
    expected = {
        (page_id, *digest(html), *record_types[page_id]) for page_id, _, html in ROWS
    }
    assert_same_rows(
        collect_sorted_rows(queries.capture_report(records_df).drop("url")),
        list(expected),
    )

    responses = records_df.where("type = 'response'").collect()
    assert {bytes(row.payload).decode() for row in responses} == {
        html or "" for _, _, html in ROWS
    }
    assert all(
        row.payload_digest == f"sha1:{digest(row.payload.decode())[1]}"
        for row in responses
    )
    assert {"about:blank", "http://c.example/%0D%0AWARC-Type:%20x%20y"} < {
        row.target_uri for row in responses
    }
    assert {row.date for row in responses} == {"2024-05-06T00:00:00Z"}


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    warc.write_archives(
        make_pages_df(spark, ROWS[:5]), str(tmp_path / "archives"), min_revisit_bytes=1
    )
    revisits = (
        warc.read_records(spark, str(tmp_path / "archives"))
        .where("type = 'revisit'")
        .collect()
    )
    assert [(row.target_uri, row.payload) for row in revisits] == [(ROWS[0][1], b"")]


def test_assembles_captures_across_files_and_in_both_link_directions(spark, tmp_path):
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "q1", "r1"),
        make_warc_record("metadata", "m2", "r1", "r2"),
    ]
    gzip_records = [
        make_warc_record("response", "r1"),
        make_warc_record("response", "r2", "q2"),
        make_warc_record("response", "r3"),
    ]
    plain_records += [
        make_warc_record("request", "q2"),
        make_warc_record("metadata", "m1", "r1"),
        make_warc_record("request", "lost", "nothing"),
        gzip_records[0],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))

    captures_df = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    actual = captures_df.select(
        "capture_id", "response.payload", "request.record_id", "metadata.record_id"
    ).collect()
    expected = [
        ("<r1>", b"r1", "<q1>", ["<m1>", "<m2>"]),
        ("<r2>", b"r2", "<q2>", ["<m2>"]),
        ("<r3>", b"r3", None, []),
    ]
    assert sorted(map(tuple, actual)) == expected


def test_truncated_file_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(make_warc_record("response", "response")[:-8])
    with pytest.raises(PythonException, match="cut.warc is no sound"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_truncated_gzip_file_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(make_warc_record("response", LONG_TEXT))[:-900]
    )
    with pytest.raises(Py4JJavaError, match="cut.warc.gz"):
        warc.read_records(spark, str(tmp_path)).collect()


def split_gzip_members(content: bytes) -> list[bytes]:
    members = []
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(content))
        assert decompressor.eof
        content = decompressor.unused_data
    return members


def test_archives_are_size_limited_and_gzipped_per_record_and_revisits_match_brute_force(
    spark, tmp_path
):
    rng = random.Random(0)
    bodies = [
        None,
        "",
        *(generate_text(n, rng.choice([3, 80, 900])) for n in range(60)),
    ]
    rows = [
        (page_id, f"http://{page_id}.example", rng.choice(bodies))
        for page_id in rng.sample(range(1000), 150)
    ]
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        make_pages_df(spark, rows), str(archive_dir), max_file_bytes=8000
    )

    files = list(archive_dir.glob("*.warc.gz"))
    assert len(files) > 10 and max(file.stat().st_size for file in files) <= 8000
    members = [
        member for file in files for member in split_gzip_members(file.read_bytes())
    ]
    assert len(members) == 3 * len(rows)
    for header, _, block in (member.partition(b"\r\n\r\n") for member in members):
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and block[int(header.rpartition(b" ")[2]) :] == b"\r\n\r\n"
        )

    def get_expected_record_type(page_id: int, html: str | None) -> tuple:
        canonical_id = max(
            other_id for other_id, _, body in rows if (body or "") == (html or "")
        )
        return (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )

    expected = [
        (page_id, *digest(html), *get_expected_record_type(page_id, html), url)
        for page_id, url, html in rows
    ]
    assert_same_rows(
        collect_sorted_rows(
            queries.capture_report(warc.read_records(spark, str(archive_dir)))
        ),
        expected,
    )


def test_preserves_binary_payloads_across_input_splits(spark, tmp_path):
    # Synthetic payloads that mix random non-UTF-8 bytes with fragments resembling record boundaries.
    rng = random.Random(1)
    fragments = [
        b"\r\n",
        b"\n",
        b"\nWARC/",
        b"\nWARC",
        b"\0",
        *(rng.randbytes(40) for _ in range(5)),
    ]
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(40)
    ]
    header_template = b"WARC/1.1\r\nWARC-Record-ID: %d\r\nContent-Length: %d\r\n\r\n"
    content = b"".join(
        header_template % (n, len(payload)) + payload + b"\r\n\r\n"
        for n, payload in enumerate(payloads)
    )
    file_contents = {
        "plain.warc": content,
        "zipped.warc.gz": gzip.compress(content),
        "unnamed": gzip.compress(content, 0),
    }
    for name, data in file_contents.items():
        (tmp_path / name).write_bytes(data)

    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": 1999}):
        rows = warc.read_records(spark, str(tmp_path)).collect()
    actual = [
        (row.file.rpartition("/")[2], int(row.record_id), bytes(row.payload))
        for row in rows
    ]
    assert sorted(actual) == sorted(
        (name, n, payload)
        for name in file_contents
        for n, payload in enumerate(payloads)
    )


def test_empty_input_produces_empty_report(spark, tmp_path):
    warc.write_archives(make_pages_df(spark, []), str(tmp_path / "archives"))
    assert (
        queries.capture_report(
            warc.read_records(spark, str(tmp_path / "archives"))
        ).count()
        == 0
    )


def test_archived_pages_returns_every_page(spark, shop):
    rows = read_pages(spark, shop).collect()
    expected = [
        (row.page_id, *digest(row.html), "response", None, row.url) for row in rows
    ]
    assert_same_rows(collect_sorted_rows(queries.archived_pages(spark, shop)), expected)
