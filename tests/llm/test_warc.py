"""Test that WARC archives are valid, deterministic and round-trip pages. Pages and corruption are synthetic."""

import gzip
import hashlib
import random
import re
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from dailylake.llm.warc import read_warc, resolve_revisits, write_warc
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

SMALL_SIZE_LIMITS = {"file_bytes": 6000, "shard_bytes": 40_000}


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def read_warc_bytes(folder):
    return {path.name: path.read_bytes() for path in Path(folder).glob("*.warc.gz")}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "é" * 500,
        "x" * 999,
        "\r\n\r\nWARC/1.1\r\n" * 99,
    ] * 2 + [random_text(rng, 200) for _ in range(80)]
    base_rows = [
        (3 * i - 7, f"https://example.org/{i}", text) for i, text in enumerate(texts)
    ]
    return [
        *base_rows,
        base_rows[11],
        base_rows[-1],
        (None, None, "a" * 3001),
        (9999, "https://example.org/a b\r\nX: é", ""),
    ]


def test_pages_round_trip_as_response_or_revisit_records(spark, tmp_path, rows):
    folder = str(tmp_path / "with space")
    write_warc(pages(spark, rows), folder, **SMALL_SIZE_LIMITS)
    expected, expected_responses = [], []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in rows
            if other_id is not None and (other_html or "") == (html or "")
        )
        is_revisit = len(payload) >= 1000 and page_id not in (None, canonical_id)
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
        expected_responses += [] if is_revisit else [(page_id, payload)]
    records_df = read_warc(spark, folder)
    resolved_df = resolve_revisits(records_df)
    assert_same_rows(
        resolved_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        expected,
    )
    assert_same_rows(
        records_df.where("payload IS NOT NULL").select("page_id", "payload"),
        expected_responses,
    )
    assert resolved_df.select("record_id").distinct().count() == len(rows)
    assert (
        resolved_df.where("page_id = 9999").first().url
        == "https://example.org/a%20b%0D%0AX:%20%C3%A9"
    )


def test_files_are_deterministic_sorted_rolled_over_and_listed_in_manifest(
    spark, tmp_path, rows
):
    manifest = sorted(
        write_warc(
            pages(spark, rows), str(tmp_path / "a"), **SMALL_SIZE_LIMITS
        ).collect()
    )
    write_warc(
        pages(spark, rows[::-1]).repartition(7),
        str(tmp_path / "b"),
        **SMALL_SIZE_LIMITS,
    )
    files = read_warc_bytes(tmp_path / "a")
    assert files == read_warc_bytes(tmp_path / "b")
    assert not list(tmp_path.rglob("*.open"))
    assert {e.file: (e.bytes, e.sha256) for e in manifest} == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert len({name[:11] for name in files}) > 3 and any(
        name.endswith("00001.warc.gz") for name in files
    )
    assert all(
        entry.bytes <= SMALL_SIZE_LIMITS["file_bytes"] or entry.records == 1
        for entry in manifest
    )
    assert all(
        prev.last_page_id <= curr.first_page_id
        for prev, curr in zip(manifest, manifest[1:])
    )

    remaining = files[manifest[0].file]
    record_types = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
        record_types += re.findall(rb"WARC-Type: (\w+)", header)
        remaining = decompressor.unused_data
    assert (record_types[0], len(record_types)) == (
        b"warcinfo",
        1 + manifest[0].records,
    )


def test_rejects_uncommitted_reads_overwrites_and_digest_mismatches(spark, tmp_path):
    page_df = pages(spark, [(1, "https://example.org/", "hello")])
    folder = str(tmp_path)
    (tmp_path / "pages-00000-00000.warc.gz").write_bytes(b"left by a stopped run")
    with pytest.raises(FileNotFoundError):
        read_warc(spark, folder)
    write_warc(page_df, folder)
    assert_same_rows(read_warc(spark, folder).select("payload"), [(b"hello",)])
    with pytest.raises(FileExistsError):
        write_warc(page_df, folder)

    [(name, data)] = read_warc_bytes(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"hello", b"jello"))
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_warc(spark, folder).collect()
