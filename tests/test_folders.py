"""Test on-disk inboxes: consistent results across part sizes, and the drain job. Malformed files are synthetic."""

import random
from collections import Counter
from datetime import date

import pytest

from dailylake.jobs import drain
from dailylake.jobs.ingest import ingest
from dailylake.plans import file_audits
from dailylake.plans.code_pages import with_guessed_code_pages
from dailylake.sources import csv_files, large_files
from dailylake.sources.archive import Archive
from dailylake.sources.columns import ColumnCatalog
from dailylake.sources.inbox import (
    read_file_contents,
    manifest,
    read_inbox,
    read_inboxes,
    filter_table_files,
)
from dailylake.sources.landing import LandingZone
from dailylake.sources.quarantine import Quarantine
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    day,
    get_final_plan,
    write_inbox_file,
    collect_rows,
    settings,
    stopping,
)
from tests.test_csv_files import random_file

CHANNELS_HEADER = "channel_id,channel_type\n"
ROWS = "".join(f"{i},BALCÃO\n" for i in range(30))

SPLIT, WHOLE = 23, 2**24

EDGE_CASE_FILES = [
    (CHANNELS_HEADER + ROWS).encode("utf-8-sig") + b"\xff",
    (CHANNELS_HEADER + ROWS).encode() + b"31,\xc3\n",
    (CHANNELS_HEADER + ROWS).encode("latin-1"),
    ("\n\r\n" * 30 + CHANNELS_HEADER + ROWS + "1,ਊĀ😀\n" * 9).encode("utf-16"),
    (
        'channel_id,"a long,\nlong name\nof a column",channel_type\n'
        + ROWS.replace(",", ",,")
    ).encode(),
    (CHANNELS_HEADER + '1,12" pizza\n' + '2,"two\nlines"\n' * 6 + "?,bad\n").encode(),
    (CHANNELS_HEADER + '1,"' + 'a ""line""\n' * 500 + '"\n' + ROWS).encode(),
    (CHANNELS_HEADER + '1,"never closed\n' + ROWS + '2,""\n' + ROWS).encode(),
    b"\n" * 100,
    b"",
]


def ingest_and_collect_outputs(spark, inbox_root, zone_root, part_bytes):
    files_df = read_inboxes(spark, str(inbox_root), part_bytes)
    zone = LandingZone(spark, str(zone_root))
    outcomes_df = ingest(files_df, zone, date.max)
    tables = [
        schema.read(zone) for _, schema in sorted(ColumnCatalog(zone).load().items())
    ]
    audits = [
        audit(files_df)
        for audit in (manifest, file_audits.encodings, file_audits.headers)
    ]
    return zone, [
        collect_rows(df)
        for df in (outcomes_df, *tables, Quarantine(zone).read(), *audits)
    ]


def test_split_and_whole_file_ingestion_produce_same_output(spark, tmp_path):
    rng = random.Random(6)
    input_files = [("channels.csv", content) for content in EDGE_CASE_FILES]
    input_files += [("deliveries.csv", random_file(rng)) for _ in range(80)]
    for inbox_id, (name, content) in enumerate(input_files):
        write_inbox_file(tmp_path / f"in/{inbox_id}/{name}", content)
    _, whole_outputs = ingest_and_collect_outputs(
        spark, tmp_path / "in", tmp_path / "whole", WHOLE
    )
    zone, split_outputs = ingest_and_collect_outputs(
        spark, tmp_path / "in", tmp_path / "split", SPLIT
    )
    assert len(whole_outputs[0]) == len(input_files)
    for actual, expected in zip(split_outputs, whole_outputs, strict=True):
        assert expected
        assert_same_rows(actual, expected)

    parts = sorted(
        collect_rows(Archive(zone).files().select("inbox_id", "part", "file_bytes"))
    )
    assert len(parts) > 5 * len(input_files)
    for inbox_id in {part[0] for part in parts}:
        assert (
            b"".join(
                content
                for part_inbox_id, _, content in parts
                if part_inbox_id == inbox_id
            )
            == input_files[inbox_id][1]
        )


def test_malformed_quoting_yields_same_records_at_any_part_size(spark, tmp_path):
    rng = random.Random(7)
    for i in range(400):
        text = "".join(
            rng.choices(
                ['"', '""', ",", ',"', "\n", "\r", "\r\n", "ab", "é"],
                k=rng.randrange(60),
            )
        )
        write_inbox_file(
            tmp_path / f"{i}.csv",
            text.encode(rng.choice(["utf-8", "latin-1", "utf-16"])),
        )

    def read_records(part_bytes):
        blocks_df = csv_files.split_into_blocks(
            csv_files.decode_files(
                filter_table_files(
                    read_inbox(spark, str(tmp_path), part_bytes=part_bytes)
                )
            )
        )
        rows = sorted(
            collect_rows(
                blocks_df.select(
                    "file_id", "part", "first_record_no", "header", "records"
                )
            )
        )
        return [
            (file_id, header, record)
            for file_id, _, _, header, block in rows
            for record in block
        ]

    assert read_records(5) == read_records(16) == read_records(WHOLE)


def test_records_per_task_stay_bounded_as_file_size_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_files, "_TASK_BYTES", 2**16)

    def get_max_records_per_task(num_records):
        records = [f"{i},BALCÃO" for i in range(10**6, 10**6 + num_records)]
        write_inbox_file(
            tmp_path / f"{num_records}/channels.csv",
            (CHANNELS_HEADER + "\n".join(records)).encode(),
        )
        files_df = filter_table_files(
            read_inbox(spark, str(tmp_path / str(num_records)), part_bytes=2**14)
        )
        rows = collect_rows(
            csv_files.read_validated_blocks(files_df).selectExpr(
                "spark_partition_id()", "records"
            )
        )
        assert sorted(record for _, block in rows for record in block) == records
        return max(
            Counter(
                partition_id for partition_id, block in rows for _ in block
            ).values()
        )

    shuffle_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
    }
    with settings(spark, shuffle_conf):
        assert get_max_records_per_task(200_000) < 2 * get_max_records_per_task(40_000)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_blocks_are_repartitioned_with_exactly_one_shuffle(spark, tmp_path, adaptive):
    write_inbox_file(tmp_path / "channels.csv", (CHANNELS_HEADER + ROWS).encode())
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        plan = get_final_plan(
            csv_files.read_validated_blocks(
                filter_table_files(read_inbox(spark, str(tmp_path)))
            )
        )
    assert plan.count("Exchange hashpartitioning(file_id") == 1


def test_code_page_detection_supports_split_files(zone, tmp_path):
    write_inbox_file(
        tmp_path / "in/channels.csv",
        (CHANNELS_HEADER + "1,免费送货上门\n" * 20).encode("gbk"),
    )
    files_df = read_inbox(zone.spark, str(tmp_path / "in"), part_bytes=SPLIT)
    assert read_file_contents(files_df).count() > 5
    outcomes_df = ingest(files_df, zone, date.max, code_pages=with_guessed_code_pages)
    assert_same_rows(outcomes_df.select("encoding", "good_rows"), [("GBK", 20)])
    assert_same_rows(
        zone.read("channels").select("channel_type").distinct(), [("免费送货上门",)]
    )


def test_rerun_does_not_open_already_ingested_files(zone, tmp_path):
    write_inbox_file(tmp_path / "in/channels.csv", (CHANNELS_HEADER + ROWS).encode())
    files_df = read_inbox(zone.spark, str(tmp_path / "in"))
    ingest(files_df, zone, date.max)
    (tmp_path / "in/channels.csv").unlink()
    assert_same_rows(ingest(files_df, zone, date.max).select("status"), [("skipped",)])


def test_drain_archives_ingested_files_with_special_names_and_recovers_from_crash(
    zone, tmp_path
):
    def run_drain(run_day):
        outcomes_df = drain.drain(
            read_inboxes(zone.spark, str(tmp_path / "in")),
            zone,
            str(tmp_path / "archive"),
            day(run_day),
        )
        return outcomes_df.select(
            "file_path", "status", "good_rows", "archive_path", "archived_bytes"
        )

    retained_files = {"empty.csv": b"", "notes.txt": b"x\n", "old/a.csv": b"x\n"}
    for name, content in {
        "_a.csv": b"x\n1\n",
        ".b c+%.csv": b"x\n\xe9\n",
        **retained_files,
    }.items():
        write_inbox_file(tmp_path / "in/7" / name, content)
    with stopping(drain, "store"), pytest.raises(SimulatedCrash):
        run_drain(5)
    failed_row = ("empty.csv", "failed", None, None, None)
    assert_same_rows(
        run_drain(5),
        [
            failed_row,
            *((n, "landed", 1, f"2021/09/05/{n}", 4) for n in ("_a.csv", ".b c+%.csv")),
        ],
    )
    assert {
        str(path.relative_to(tmp_path / "in/7"))
        for path in (tmp_path / "in").rglob("*.*")
    } == set(retained_files)
    assert (tmp_path / "archive/7/2021/09/05/.b c+%.csv").read_bytes() == b"x\n\xe9\n"

    write_inbox_file(tmp_path / "in/7/_a.csv", b"x\n22\n", arrived=2)
    assert_same_rows(
        run_drain(5), [failed_row, ("_a.csv", "landed", 1, "2021/09/05/_a.csv.2", 5)]
    )
    assert_same_rows(
        ColumnCatalog(zone).load()["_a"].read(zone).select("x", "ingest_date"),
        [(22, day(5))],
    )
