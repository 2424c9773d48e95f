"""Drain inbox folders: ingest their files, then move each consumed file to a dated archive."""

from collections.abc import Iterator
from datetime import date
from functools import partial
from itertools import count

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.moments import day_folder
from dailylake.jobs.ingest import CodePageDetector, ingest
from dailylake.runtime import get_default_parallelism, get_hadoop_fs_and_path, store
from dailylake.sources.archive import Archive
from dailylake.sources.files import qualify_path
from dailylake.sources.folders import matches_listing, open_folder
from dailylake.sources.landing import LandingZone

_OUTCOME = (
    "file_id",
    "ingest_date",
    "status",
    "encoding",
    "doubtful",
    "good_rows",
    "bad_rows",
)


def drain(
    listing: DataFrame,
    zone: LandingZone,
    archive_root: str,
    run_date: date,
    code_pages: CodePageDetector | None = None,
) -> DataFrame:
    """Ingest every table file in a `listing` from `read_inboxes` under `run_date`, regardless of arrival date.

    Once its rows are written, a file is moved unchanged to `<archive_root>/<inbox id>/YYYY/MM/DD/`,
    which must be on the same file system as the inboxes. Nothing is deleted or overwritten: a second
    file with the same name and date gets a numeric suffix. Failed files, non-table files and
    subfolders are left in place. A file already ingested by an interrupted run is only moved.

    Returns the outcomes of `ingest` with each moved file's `archive_path` and `archived_bytes`.
    """
    spark = zone.spark
    sample_row = listing.select("folder").first()
    if (
        sample_row
        and get_hadoop_fs_and_path(spark, sample_row.folder)[0].getUri()
        != get_hadoop_fs_and_path(spark, archive_root)[0].getUri()
    ):
        raise ValueError("the archive must lie in the same file system as the inboxes")
    outcomes = ingest(
        listing.withColumn("ingest_date", F.lit(run_date)),
        zone,
        run_date,
        code_pages=code_pages,
    )
    ledger_entries = (
        Archive(zone)
        .ledger()
        .where("status <> 'withdrawn'")
        .dropDuplicates(["file_id"])
    )
    previous_outcomes = ledger_entries.join(
        outcomes.where("status = 'skipped'"), "file_id", "semi"
    )
    all_outcomes = (
        outcomes.where("status <> 'skipped'")
        .select(*_OUTCOME)
        .union(previous_outcomes.select(*_OUTCOME))
    )
    files = listing.join(all_outcomes, "file_id").withColumn(
        "day_folder", day_folder("ingest_date")
    )
    schema = files.selectExpr(
        "*", "string(NULL) AS archive_path", "bigint(NULL) AS archived_bytes"
    ).schema
    move_fn = partial(_move_files, archive_root=qualify_path(spark, archive_root))
    move_results = files.repartition(get_default_parallelism(spark)).mapInArrow(
        move_fn, schema
    )
    return store(
        move_results.select(
            "inbox_id", "file_path", *_OUTCOME, "archive_path", "archived_bytes"
        ),
        "drained",
    )


def _move_files(
    batches: Iterator[pa.RecordBatch], archive_root: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        move_results = [
            (
                (None, None)
                if file["status"] == "failed"
                else _move_file(file, archive_root)
            )
            for file in batch.to_pylist()
        ]
        paths = pa.array([path for path, _ in move_results], pa.string())
        sizes = pa.array([size for _, size in move_results], pa.int64())
        yield batch.append_column("archive_path", paths).append_column(
            "archived_bytes", sizes
        )


def _move_file(file: dict, archive_root: str) -> tuple[str | None, int | None]:
    """Archive one file, unless a previous task attempt already moved it or its sender overwrote it after listing."""
    fs, inbox_dir = open_folder(file["folder"])
    source_path = f"{inbox_dir}/{file['file_path']}"
    archive_dir = f"{open_folder(archive_root)[1]}/{file['inbox_id']}"
    last_archived = None, None
    for version in count(1):
        relative_path = f"{file['day_folder']}/{file['file_path']}" + (
            f".{version}" if version > 1 else ""
        )
        if (
            target_info := fs.get_file_info(f"{archive_dir}/{relative_path}")
        ).type == FileType.NotFound:
            break
        last_archived = relative_path, target_info.size
    source_info = fs.get_file_info(source_path)
    if not matches_listing(source_info, file):
        return last_archived if source_info.type == FileType.NotFound else (None, None)
    fs.create_dir(f"{archive_dir}/{file['day_folder']}")
    fs.move(source_path, f"{archive_dir}/{relative_path}")
    return relative_path, fs.get_file_info(f"{archive_dir}/{relative_path}").size
