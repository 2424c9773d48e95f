"""Test ingest output across multiple runs, including crash recovery. Malformed files are synthetic."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from dailylake.jobs import routing
from dailylake.jobs.ingest import ingest
from dailylake.sources.archive import Archive
from dailylake.sources.columns import ColumnCatalog
from dailylake.sources.files import to_safe_folder_name
from dailylake.sources.quarantine import Quarantine
from dailylake.sources.run_log import INITIAL_WATERMARK
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    list_parquet_files,
    day,
    inbox,
    stopping,
    stopping_inside_commit,
    make_upload,
)

CHANNELS_HEADER = "channel_id,channel_type\n"


def run(zone, uploads, run_day):
    return dict(
        ingest(inbox(zone.spark, uploads), zone, day(run_day))
        .select("file_id", "status")
        .collect()
    )


def table(zone, name, *columns):
    return ColumnCatalog(zone).load()[name].read(zone).select(*columns)


def test_ingest_lands_archives_and_updates_watermark_idempotently(zone):
    uploads = [
        make_upload(1, "channels.csv", CHANNELS_HEADER + "1,DIRECT\nx,DIRECT\n"),
        make_upload(2, "channels.csv", "channel_id\n2\n", hour=1),
        make_upload(3, "channels.csv", CHANNELS_HEADER + "3,SOCIAL\n", arrived=2),
    ]
    assert run(zone, uploads, 1) == {1: "landed", 2: "failed"}
    [parquet_file] = list_parquet_files(zone.table_path("channels"))
    assert parquet_file.parent.name == "ingest_date=2021-09-01"
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "GZIP"
    assert zone.run_log.mark("ingest") == day(1)

    assert run(zone, uploads, 1) == {1: "skipped", 2: "failed"}
    assert list_parquet_files(zone.table_path("channels")) == {parquet_file}
    assert_same_rows(
        Archive(zone).files().select(*uploads[0]), [tuple(uploads[0].values())]
    )
    assert_same_rows(
        Quarantine(zone).read().select("file_id", "record_no", "record_text"),
        [(1, 2, "x,DIRECT")],
    )


def test_later_file_overwrites_only_rows_with_same_inbox_and_ingest_date(zone):
    initial_uploads = [
        make_upload(1, "channels.csv", CHANNELS_HEADER + "1,A\n"),
        make_upload(2, "channels.csv", CHANNELS_HEADER + "2,A\n", inbox_id=2),
        make_upload(3, "channels.csv", CHANNELS_HEADER + "3,A\n", arrived=2),
        make_upload(4, "channels.csv", CHANNELS_HEADER + "4,A\n", arrived=3),
    ]
    run(zone, initial_uploads, 3)
    existing_files = list_parquet_files(
        Path(zone.table_path("channels"), "ingest_date=2021-09-03")
    )
    later_uploads = [
        make_upload(
            5, "channels.csv", "channel_type,region,channel_id\nB,south,1\n", hour=9
        ),
        make_upload(6, "channels.csv", CHANNELS_HEADER, arrived=2, hour=9),
        make_upload(
            7, "channels.csv", CHANNELS_HEADER + "7,B\n", arrived=3, inbox_id=2
        ),
    ]
    assert set(run(zone, later_uploads, 3).values()) == {"landed"}
    assert_same_rows(
        table(zone, "channels", "channel_id", "channel_type", "region"),
        [(1, "B", "south"), (2, "A", None), (4, "A", None), (7, "B", None)],
    )
    assert existing_files < list_parquet_files(zone.table_path("channels"))


def test_type_widening_reingests_from_archive(zone):
    run(zone, [make_upload(1, "zones.csv", "code,rate\n007,1\n")], 1)
    assert table(zone, "zones", "code", "rate").dtypes == [
        ("code", "bigint"),
        ("rate", "bigint"),
    ]
    run(zone, [make_upload(2, "zones.csv", "rate,code\n1.5,A1\n", arrived=2)], 2)
    assert_same_rows(table(zone, "zones", "code", "rate"), [("007", 1.0), ("A1", 1.5)])


def test_crash_before_ledger_write_does_not_lose_or_duplicate_rows(zone):
    uploads = [
        make_upload(1, "channels.csv", CHANNELS_HEADER + "1,A\n1,A\nbad\n"),
        make_upload(2, "zones.csv", "code\n7\n"),
    ]
    for _ in range(2):
        with stopping(Archive, "record"), pytest.raises(SimulatedCrash):
            run(zone, uploads, 1)
    assert zone.run_log.mark("ingest") == INITIAL_WATERMARK
    assert run(zone, uploads, 1) == {1: "landed", 2: "landed"}
    assert_same_rows(table(zone, "channels", "channel_id"), [(1,), (1,)])
    assert_same_rows(table(zone, "zones", "code"), [(7,)])
    assert Quarantine(zone).read().count() == 1


def test_long_wide_and_malformed_files_lose_no_records(zone):
    columns = [f"c{i}" for i in range(250)]
    uploads = [
        make_upload(
            1,
            "channels.csv",
            CHANNELS_HEADER
            + "".join(f'{"?" if i == 700 else i},"A\nB"\n' for i in range(1, 1001)),
        ),
        make_upload(2, "wide.csv", f"{','.join(columns)}\n{','.join(columns)}\n1,2\n"),
        make_upload(3, "sloppy.csv", 'size,size,\n12" pizza,1,x\n"open,2,y\n'),
    ]
    run(zone, uploads, 1)
    valid_rows = [(i, "A\nB") for i in range(1, 1001) if i != 700]
    assert_same_rows(table(zone, "channels", "channel_id", "channel_type"), valid_rows)
    assert_same_rows(table(zone, "wide", *columns), [tuple(columns)])
    assert_same_rows(
        table(zone, "sloppy", "size", "size_2", "unnamed"),
        [('12" pizza', 1, "x"), ('"open', 2, "y")],
    )
    assert_same_rows(
        Quarantine(zone).read().select("file_id", "record_no"), [(1, 700), (2, 2)]
    )


@pytest.mark.parametrize("name", ["..", ".", "_x", "a/b", "a*[b]", "s3:x", "é" * 300])
def test_table_folder_names_are_sanitized_and_not_hidden(name):
    folder = to_safe_folder_name(name)
    assert folder[0] not in "._" and len(folder) < 255 and folder.isascii()
    assert not set(folder) & set("/*[]{}?:\\")


def test_inferred_types_do_not_depend_on_number_of_runs(zone):
    run(
        zone,
        [
            make_upload(1, "zones.csv", "code\nA1\n"),
            make_upload(3, "zones.csv", "code\n8\n", inbox_id=2),
        ],
        1,
    )
    run(zone, [make_upload(2, "zones.csv", "code\n7\n", hour=9)], 1)
    assert_same_rows(table(zone, "zones", "code"), [(7,), (8,)])


def test_tables_with_same_schema_are_batched_into_one_write(zone, monkeypatch):
    append_spy = Mock(wraps=routing.appending)
    monkeypatch.setattr(routing, "appending", append_spy)
    run(
        zone,
        [
            make_upload(n, f"_site {n}.csv", f"table_0\n{n}\n", arrived=1 + n % 2)
            for n in range(40)
        ],
        2,
    )
    assert append_spy.call_count == 1
    assert_same_rows(table(zone, "_site 7", "table_0", "ingest_date"), [(7, day(2))])
    assert len(list_parquet_files(zone.path("tables"))) == 40


def test_rerun_recovers_all_rows_after_crash_during_overwrite_commit(zone):
    run(
        zone,
        [
            make_upload(n, "channels.csv", f"{CHANNELS_HEADER}{n},A\n", inbox_id=n)
            for n in (1, 2)
        ],
        1,
    )
    correction = [make_upload(3, "channels.csv", CHANNELS_HEADER + "1,B\n", hour=9)]
    with stopping_inside_commit(), pytest.raises(SimulatedCrash):
        run(zone, correction, 1)
    assert table(zone, "channels", "channel_id").isEmpty()
    run(zone, correction, 1)
    assert_same_rows(
        table(zone, "channels", "channel_id", "channel_type"), [(1, "B"), (2, "A")]
    )
