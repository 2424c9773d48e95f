"""A deterministic, sharded WARC writer and its matching reader.

Pages are range-partitioned by id into shards of equal byte size. One task writes each shard in id
order, rolling over to a new file when the compressed size would exceed a limit. Headers, record ids
and digests are derived from the content, so the output is byte-identical on any cluster.

Each file is written to a temporary path and renamed on completion. Task retries are idempotent
because they write the same bytes to the same name. The archive becomes visible once Spark commits
its manifest, and readers ignore files that the manifest does not list.
"""

import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dailylake.llm import warc_records
from dailylake.llm.blocks import MEGABYTE, prepare_workers
from dailylake.llm.selection import bucket_index
from dailylake.operators.ordering import with_running_total
from dailylake.operators.skew import with_group_totals
from dailylake.runtime import (
    get_shuffle_partitions,
    releasing_intermediates,
    store,
    estimate_task_count,
    tidy,
)
from dailylake.sources.files import exists, qualify_path
from dailylake.sources.folders import open_folder, iter_rows

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

# By default, each of n shards holds n times this many bytes, so shard count and size both scale
# with the square root of the input: 300 MB gives 34 shards, and 100 TB gives 20,000 of 5 GB each.
_SHARD_UNIT = MEGABYTE // 4

_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:dailylake:warc")


def write_warc(
    pages: DataFrame,
    folder: str,
    date: datetime = datetime(1970, 1, 1),
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1000 * MEGABYTE,
    shard_bytes: int | None = None,
    level: int = 4,
) -> DataFrame:
    """Archive `pages` (`page_id`, `url`, `html`), captured at `date` (UTC), and return the manifest.

    Each row becomes one record whose payload is the UTF-8 HTML, or empty if null. Identical payloads
    of at least `min_revisit_bytes` are deduplicated: the page with the largest id is a response and
    the others are revisits. Duplicate rows each get a record of the same type, and a row with a null
    id is a response. A missing URL becomes `about:blank`. Empty input produces an empty manifest.
    Raises `FileExistsError` if `folder` holds a committed archive; an uncommitted one is completed.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileExistsError(f"{folder} holds an archive already")
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads = payloads.selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    with releasing_intermediates(spark):
        page_index = store(
            payloads.selectExpr("page_id", "content", "length(payload) AS size"),
            "pages",
        )
        shard_bounds = _compute_shard_bounds(page_index, shard_bytes)
        # Sort each revisit marker just before its page instead of joining, so payloads are shuffled only once.
        sharded = (
            payloads.unionByName(
                _find_revisits(page_index, min_revisit_bytes), allowMissingColumns=True
            )
            .withColumn("shard", F.expr(bucket_index("page_id", shard_bounds)))
            .repartitionById(max(len(shard_bounds), 1), "shard")
            .sortWithinPartitions(
                "page_id", "content", F.col("original").asc_nulls_last(), "url"
            )
        )
        warc_date = f"{date:%Y-%m-%dT%H:%M:%SZ}"
        write_fn = partial(
            _write_shard,
            folder=folder,
            date=warc_date,
            file_bytes=file_bytes,
            level=level,
        )
        sharded.mapInArrow(write_fn, from_arrow_schema(MANIFEST_SCHEMA)).write.mode(
            "append"
        ).json(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed archive, with one row per file."""
    if not exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return (
        spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA))
        .json(f"{folder}/manifest")
        .distinct()
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's page records as `RECORD_SCHEMA`. Revisits have no payload; corrupt files raise an error."""
    prepare_workers(spark)
    files = read_manifest(spark, folder).select("file", "records")
    files = files.repartition(
        max(min(files.count(), 8 * get_shuffle_partitions(spark)), 1)
    )
    return files.mapInArrow(
        partial(_read_files, folder=qualify_path(spark, folder)),
        from_arrow_schema(RECORD_SCHEMA),
    )


@tidy
def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace `payload` in `RECORD_SCHEMA` rows with its length, `payload_bytes`, and add `refers_to`.

    A revisit gets the payload length and page id of the response it references, or null if that is missing.
    """
    metadata = records.withColumn(
        "payload_bytes", F.expr("bigint(length(payload))")
    ).drop("payload")
    with_origin = store(metadata, "records").selectExpr(
        "*", "coalesce(refers_to_record, record_id, '') AS origin"
    )
    response_aggs = {
        f"origin_{name}": ("max", f"if(record_id = origin, {name}, NULL)")
        for name in ("page_id", "payload_bytes")
    }
    resolved = with_group_totals(
        with_origin, ["origin"], "record_id", **response_aggs
    ).withColumns(
        {
            "payload_bytes": F.expr("coalesce(payload_bytes, origin_payload_bytes)"),
            "refers_to": F.expr("if(record_type = 'revisit', origin_page_id, NULL)"),
        }
    )
    return resolved.select(*metadata.columns, "refers_to")


def _compute_shard_bounds(page_index: DataFrame, shard_bytes: int | None) -> list[int]:
    """Return each shard's last page id. Exact running totals, unlike sampling, keep the bounds deterministic."""
    header_bytes = 512
    sizes = (
        page_index.dropna(subset="page_id")
        .groupBy("page_id")
        .agg(F.expr(f"sum(size + {header_bytes}) AS size"))
    )
    num_partitions = estimate_task_count(page_index.sparkSession, page_index.count())
    cumulative = with_running_total(
        sizes.selectExpr("*", "0 AS archive"),
        ["archive"],
        "page_id",
        "size",
        slices=num_partitions,
    )
    shard_size = shard_bytes or f"ceil(sqrt(total * {_SHARD_UNIT}D))"
    shards = cumulative.groupBy(F.expr(f"(running - size) DIV {shard_size}"))
    return sorted(
        row.last for row in shards.agg(F.expr("max(page_id) AS last")).collect()
    )


def _find_revisits(page_index: DataFrame, min_revisit_bytes: int) -> DataFrame:
    candidates = page_index.where(F.col("size") >= min_revisit_bytes)
    with_original = with_group_totals(
        candidates, ["content"], "page_id", original=("max", "page_id")
    )
    return with_original.where("page_id < original").select(
        "page_id", "content", "original"
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(_NAMESPACE, ' '.join(map(str, key_parts))).urn}>"


def _encode_pages(
    rows: Iterable[dict], date: str, level: int
) -> Iterator[tuple[dict, bytes]]:
    """Yield each page row with its compressed WARC record."""
    for (page_id, content_hash), group in groupby(
        rows, itemgetter("page_id", "content")
    ):
        original_id, duplicate_counter = None, count()
        for row in group:
            if row["original"] is not None:
                original_id = row["original"]
                continue
            is_response = original_id is None
            fields = {
                "WARC-Type": "response" if is_response else "revisit",
                "WARC-Record-ID": _record_id(
                    page_id, content_hash.hex(), next(duplicate_counter)
                ),
                "WARC-Date": date,
                "WARC-Target-URI": quote(row["url"] or "about:blank", safe=punctuation),
                "WARC-Profile": (
                    None if is_response else warc_records.IDENTICAL_PAYLOAD_PROFILE
                ),
                "WARC-Refers-To": (
                    None
                    if is_response
                    else _record_id(original_id, content_hash.hex(), 0)
                ),
                "WARC-Payload-Digest": warc_records.labelled_digest(row["payload"]),
                "Page-ID": page_id,
                "Content-Type": "application/http; msgtype=response",
            }
            block = warc_records.build_http_header(len(row["payload"])) + (
                row["payload"] if is_response else b""
            )
            yield row, warc_records.encode_record(fields, block, level)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write a shard and yield its manifest entries. Only a file with a single page record can exceed `file_bytes`."""
    fs, root = open_folder(folder)
    encoded_pages = _encode_pages(iter_rows(batches), date, level)
    page, record = next(encoded_pages, (None, b""))
    for file_index in count():
        if page is None:
            return
        name = f"pages-{page['shard']:05d}-{file_index:05d}.warc.gz"
        warcinfo_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(name, page["content"].hex()),
            "WARC-Date": date,
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        warcinfo = warc_records.encode_record(
            warcinfo_fields,
            b"software: dailylake\r\nformat: WARC File Format 1.1\r\n",
            level,
        )
        entry = {
            "file": name,
            "records": 0,
            "bytes": len(warcinfo),
            "first_page_id": page["page_id"],
        }
        checksum = hashlib.sha256(warcinfo)
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=MEGABYTE
        ) as file:
            file.write(warcinfo)
            while page is not None and (
                not entry["records"] or entry["bytes"] + len(record) <= file_bytes
            ):
                file.write(record)
                checksum.update(record)
                entry["records"] += 1
                entry["bytes"] += len(record)
                entry["last_page_id"] = page["page_id"]
                page, record = next(encoded_pages, (None, b""))
        fs.move(temp_path, f"{root}/{name}")
        yield pa.RecordBatch.from_pylist(
            [{**entry, "sha256": checksum.hexdigest()}], MANIFEST_SCHEMA
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = open_folder(folder)
    for entry in iter_rows(batches):
        rows, buffered_bytes, record_count = [], 0, 0
        with fs.open_input_stream(
            f"{root}/{entry['file']}", compression="gzip", buffer_size=MEGABYTE
        ) as file:
            for fields, block in warc_records.records(
                io.BufferedReader(file, MEGABYTE)
            ):
                if fields["warc-type"] != "warcinfo":
                    rows.append(_record_to_row(entry["file"], fields, block))
                    buffered_bytes, record_count = (
                        buffered_bytes + len(block) + 1024,
                        record_count + 1,
                    )
                if buffered_bytes > 4 * MEGABYTE:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if record_count != entry["records"]:
            raise ValueError(
                f"{entry['file']} holds {record_count} records, but the manifest lists {entry['records']}"
            )
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(file_name: str, fields: dict[str, str], block: bytes) -> dict:
    payload = (
        None
        if fields["warc-type"] == "revisit"
        else warc_records.extract_payload(fields, block)
    )
    digest = warc_records.digest_as_hex(fields.get("warc-payload-digest"))
    if payload is not None and digest not in (None, hashlib.sha1(payload).hexdigest()):
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    return {
        "file": file_name,
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
    }
