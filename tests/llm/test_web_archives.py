import base64
import gzip
import hashlib
import io
import json
import zipfile
import zlib

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.llm.samples import (
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from veilmart.llm import queries, warc
from veilmart.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from veilmart.llm.zip_directory import BrokenArchiveError, inflate, read_directory

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic test rows, including a URL and a page body that mimic WARC and ZIP syntax.
ROWS = [
    (1, "https://a.example/1", "<p>same</p>"),
    (7, "https://b.example/ü ?x=1", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (None, "https://c.example/", "<p>same</p>"),
    (4, "", None),
    (-5, "https://a.example/\r\nWARC-Type: revisit", ""),
    (8, "!meta x", "\r\n\r\nWARC/1.1\r\nPK\x05\x06 😀\r\n\r\n"),
    (9, "https://a.example/long", generate_text("page", 200_000)),
    (10, "https://a.example/twice", "<p>twice</p>"),
    (10, "https://a.example/twice", "<p>twice</p>"),
]
REFERS_TO = {1: 7, 3: 7, None: 7, -5: 4}


def make_range_reader(content):
    return lambda size, offset: content[offset : offset + size]


def write_third_party_package(path, warc_compression=zipfile.ZIP_STORED):
    """Write a WACZ package as another tool might, with a plain WARC and a two-member gzip index."""
    records = [
        b"WARC/1.0\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
        for body in (b"first", b"second")
    ]
    byte_ranges = [
        ("0", str(len(records[0]))),
        (str(len(records[0])), str(len(records[1]))),
    ]
    entries = [
        {"offset": offset, "length": size, "filename": "x.warc"}
        for offset, size in byte_ranges
    ]
    lines = [
        gzip.compress(f"example)/ 2024 {json.dumps(entry)}\n".encode())
        for entry in entries
    ]
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("indexes/index.cdx.gz", b"".join(lines))
        package.writestr("archive/x.warc", b"".join(records), warc_compression)


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_from_central_directory(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = {"a": b"stored" * 50, "ü/b": b"deflated" * 400_000, "empty": b""}
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = (
            b"PK\x05\x06 in a comment that is long enough to pass for a record"
        )
        for name, data in members.items():
            compression = zipfile.ZIP_DEFLATED if "b" in name else zipfile.ZIP_STORED
            package.writestr(name, data, compression)
    content = buffer.getvalue()
    assert (b"PK\x06\x06" in content) == zip64

    read_at = make_range_reader(content)
    directory = read_directory(read_at, len(content))
    assert {
        name: b"".join(member.chunks(read_at)) for name, member in directory.items()
    } == members
    for size in (0, 5, len(content) // 2, len(content) - 1):
        with pytest.raises(BrokenArchiveError):
            read_directory(make_range_reader(content[:size]), size)


def test_corrupted_member_fails_checksum():
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.writestr("index", b"first line\nsecond line\n")
    # Corrupt the member by blanking a line, which a line-based reader would silently skip.
    content = buffer.getvalue().replace(b"second line", b" " * 11)
    member = read_directory(make_range_reader(content), len(content))["index"]
    with pytest.raises(BrokenArchiveError, match="checksum"):
        list(member.chunks(make_range_reader(content)))


def test_inflate_accepts_only_complete_streams():
    for size in (0, 2**20 - 1, 2**20, 2**20 + 1, 2**21):
        for window_bits in (warc.GZIP_WBITS, -zlib.MAX_WBITS):
            stream = zlib.compress(b"x" * size, wbits=window_bits)
            assert b"".join(inflate([stream], window_bits)) == b"x" * size
    # Deliberately truncated or corrupted streams.
    stream = gzip.compress(b"line\n" * 100)
    for invalid_stream in [
        *(stream[:size] for size in range(len(stream))),
        stream[::-1],
    ]:
        with pytest.raises(BrokenArchiveError):
            list(inflate([invalid_stream], warc.GZIP_WBITS))


def test_rejects_directory_with_missing_packages(spark, tmp_path):
    write_packages(
        spark.createDataFrame(ROWS[:7], PAGES_SCHEMA),
        str(tmp_path / "a"),
        package_bytes=1,
    )
    missing_package = min((tmp_path / "a").glob("*.wacz"))
    missing_package.unlink()
    with pytest.raises(BrokenArchiveError, match=missing_package.name):
        read_index(spark, str(tmp_path / "a"))

    (tmp_path / "stopped" / "_manifest").mkdir(parents=True)
    write_third_party_package(tmp_path / "stopped" / "first.wacz")
    with pytest.raises(BrokenArchiveError, match="did not finish"):
        read_index(spark, str(tmp_path / "stopped"))


def test_all_pages_round_trip_through_packages(spark, tmp_path, small_keys_are_hot):
    output_dir = tmp_path / "web 100% archives"
    pages = with_conflicting_columns(spark.createDataFrame(ROWS, PAGES_SCHEMA))
    write_packages(pages, str(output_dir), package_bytes=500)
    index = read_index(spark, str(output_dir))
    records = resolve_revisits(read_records(index))
    expected = [
        (page_id, (html or "").encode(), REFERS_TO.get(page_id))
        for page_id, _, html in ROWS
    ]
    assert collect_sorted_rows(records, "page_id", "payload", "refers_to") == sort_rows(
        expected
    )
    assert collect_sorted_rows(
        read_records(index.filter("url LIKE '%/long'")), "page_id"
    ) == [(9,)]

    warc_bytes = b""
    for path in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            warc_bytes += gzip.decompress(package.read("archive/data.warc.gz"))
    assert warc_bytes.count(b"WARC-Record-ID: <urn:uuid:") == len(ROWS)
    assert warc_bytes.count(b"<p>same</p>") == 1
    with pytest.raises(AnalysisException, match="already exists"):
        write_packages(pages, str(output_dir))


def test_archived_pages_reports_full_payload_size_and_digest_for_revisits(
    spark, dataset
):
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if page_id in REFERS_TO else "response"
        expected.append(
            (page_id, len(payload), digest, record_type, REFERS_TO.get(page_id))
        )
    dataset_dir = dataset(pages=spark.createDataFrame(ROWS, PAGES_SCHEMA))
    assert collect_sorted_rows(
        queries.archived_pages(spark, dataset_dir), "*"
    ) == sort_rows(expected)


def test_small_payloads_can_be_exempt_from_revisits(spark, tmp_path):
    pages = spark.createDataFrame(ROWS[:7], PAGES_SCHEMA)
    write_packages(pages, str(tmp_path / "a"), revisit_from_bytes=1)
    assert (
        read_index(spark, str(tmp_path / "a")).filter("mime = 'warc/revisit'").count()
        == 4
    )


def test_reads_third_party_package(spark, tmp_path):
    write_third_party_package(tmp_path / "other.wacz")
    records = read_records(read_index(spark, str(tmp_path)))
    assert collect_sorted_rows(records, "payload", "page_id") == [
        (b"first", None),
        (b"second", None),
    ]


def test_non_seekable_warc_error_names_package_and_member(spark, tmp_path):
    write_third_party_package(tmp_path / "squeezed.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(PythonException, match="squeezed.wacz: archive/x.warc"):
        read_index(spark, str(tmp_path)).collect()


# Deliberately corrupted records.
@pytest.mark.parametrize(
    "record",
    [
        gzip.compress(b"WARC/1.1\r\nContent-Length: 1\r\n\r\nx")[:-9],
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort",
        b"WARC/1.1\r\nContent-Length: 1\r\nWARC-Payload-Digest: sha1:"
        + b"A" * 32
        + b"\r\n\r\nx",
    ],
    ids=["cut gzip", "cut block", "changed payload"],
)
def test_rejects_corrupted_record(record):
    with pytest.raises(BrokenArchiveError):
        warc.parse_record(record)
