"""Tests that WARC records round-trip and that normalisation changes only the compression."""

import gzip
import zlib
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException

from statefold.llm import warc
from statefold.llm.queries import ARCHIVE_PAGES_SQL, archive_pages
from tests.compare import assert_same, to_records, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, run_sql, store, with_clashing_columns
from tests.samples import frame

PAGE_SCHEMA = "page_id long, url string, html string"


def make_resource_record(record_id: str, block: bytes) -> bytes:
    headers = f"WARC-Type: resource\r\nwarc-record-id:\r\n <{record_id}>\r\ncontent-length: {len(block)}"
    return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"


RECORDS = [
    make_resource_record("empty", b""),
    make_resource_record("nested", make_resource_record("inner", b"\r\n\r\n")),
    make_resource_record("large", Random(0).randbytes(3_000_000)),
    make_resource_record("last", b"end"),
]


def write_source_folder(tmp_path: Path, content: bytes) -> str:
    source_dir = tmp_path / "crawl 100%"
    source_dir.mkdir()
    (source_dir / "one.warc.gz").write_bytes(content)
    return str(source_dir)


def test_generated_pages_round_trip(spark, corpus_dir):
    assert_same(
        archive_pages(spark, corpus_dir),
        run_sql(ARCHIVE_PAGES_SQL, corpus_dir, "pages"),
    )


def test_edge_case_pages_and_revisits_round_trip(any_spark, tmp_path):
    html_bodies = [
        *EDGE_CASE_TEXTS,
        "é" * 500,
        "x" * 999,
        "\r\n\r\nWARC/1.1\r\n" * 99,
        "long " * 500_000,
    ] * 3
    urls = [None, "", "http://example.com/\r\nWARC-Type: revisit\r\n\r\n"]
    rows = [(n - 5, urls[n % 3], html) for n, html in enumerate(html_bodies)]
    rows += [
        rows[-1],
        rows[0],
        (None, None, "é" * 500),
        *[(None, None, "y" * 1000)] * 2,
    ]
    data_dir = store(
        tmp_path, pages=with_clashing_columns(frame(any_spark, rows, PAGE_SCHEMA))
    )
    expected = run_sql(ARCHIVE_PAGES_SQL, data_dir, "pages")
    assert expected["record_type"].to_pylist().count("revisit") == 7
    assert_same(archive_pages(any_spark, data_dir), expected)


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        archive_pages(
            spark, store(tmp_path, pages=frame(spark, [], PAGE_SCHEMA))
        ).count()
        == 0
    )


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    source, target = (
        write_source_folder(tmp_path, gzip.compress(b"".join(RECORDS))),
        tmp_path / "new #1",
    )
    for _ in range(2):
        assert warc.normalise_archives(spark, source, str(target)) == len(RECORDS)
    assert {path.name for path in target.iterdir()} == {
        "one.warc.gz",
        "one.warc.gz.index.jsonl",
    }

    archive = (target / "one.warc.gz").read_bytes()
    index_df = warc.read_index(spark, str(target))
    byte_ranges = sorted(to_tuples(index_df.select("offset", "length")))
    assert [
        zlib.decompress(archive[offset : offset + length], wbits=31)
        for offset, length in byte_ranges
    ] == RECORDS
    assert gzip.decompress(archive) == b"".join(RECORDS)
    [record] = to_records(warc.read_records(index_df.where("record_id = '<nested>'")))
    assert record["payload"] == make_resource_record("inner", b"\r\n\r\n")


def test_archives_with_same_filename_do_not_collide(spark, tmp_path):
    relative_paths = [
        "a.gz",
        "a.warc.gz",
        "day=1/a.warc.gz",
        "day=2/a.warc.gz",
        "old/50% done/a.warc.gz",
    ]
    source = tmp_path / "crawl"
    target = tmp_path / "crawl seekable"
    for path in relative_paths:
        (source / path).parent.mkdir(parents=True, exist_ok=True)
        (source / path).write_bytes(
            gzip.compress(make_resource_record(path, path.encode()))
        )

    assert warc.normalise_archives(spark, str(source), str(target)) == len(
        relative_paths
    )
    records_df = warc.read_records(warc.read_index(spark, str(target)))
    assert (
        sorted(row["payload"].decode() for row in to_records(records_df))
        == relative_paths
    )
    assert all((target / path).is_file() for path in relative_paths)


@pytest.mark.parametrize("target", ["", "/", "/new", "/.."])
def test_rejects_overlapping_source_and_target(spark, tmp_path, target):
    content = gzip.compress(RECORDS[0] + RECORDS[1])
    source = write_source_folder(tmp_path, content)
    with pytest.raises(ValueError, match="must lie apart"):
        warc.normalise_archives(spark, source, source + target)
    assert [path.read_bytes() for path in Path(source).iterdir()] == [content]


# These test archives are intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(RECORDS[1])[:-12],
        gzip.compress(RECORDS[1][:-6]),
        gzip.compress(b"a\ntext"),
    ],
    ids=["cut stream", "cut record", "no archive"],
)
def test_corrupt_archive_raises_without_partial_output(spark, tmp_path, content):
    with pytest.raises(PythonException, match="one.warc.gz is damaged"):
        warc.normalise_archives(
            spark, write_source_folder(tmp_path, content), str(tmp_path / "new")
        )
    assert not list((tmp_path / "new").iterdir())
