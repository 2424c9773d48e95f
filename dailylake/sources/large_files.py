"""Read CSV files of any size and encoding as *parts*: raw byte ranges aligned to record boundaries.

Large files are split across tasks. A quoted field may contain line breaks, so record boundaries
cannot be determined from a range of lines alone. Each range is therefore scanned speculatively for
both initial states: at a record boundary and inside a quoted field. Chaining the scan results
resolves the actual state (Ge et al., "Speculative distributed CSV data parsing for big data
analytics", SIGMOD 2019).

The byte-order mark (BOM), encoding, validity and header are determined once per file, and quoting
follows `functions.csv`, so parsing the parts gives the same result as parsing the whole file. Only a
single record has to fit in memory.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dailylake.functions.csv import QUOTED_FIELD_PATTERN, RECORD_PATTERN
from dailylake.functions.encodings import BYTE_ORDER_MARKS, FALLBACK_ENCODING
from dailylake.runtime import get_default_parallelism, materialize, distribute_package
from dailylake.sources.folders import matches_listing, open_folder

# `lead` is the prefix (BOM and header) that makes a part a standalone CSV file. `file_encoding` and
# `decodes` are file-level values; they are null for unsplit files, where the part's bytes determine them.
_PARTS = pa.schema(
    {
        "file_id": pa.int64(),
        "part": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "lead": pa.binary(),
        "file_encoding": pa.string(),
        "decodes": pa.bool_(),
    }
)

# `ends_open` applies if the range starts at a record boundary. If it starts inside quotes and `closes`
# them, `resumed_ends_open` applies instead, and its first complete record starts at `resumed_at`.
_SCANS = pa.schema(
    {
        "file_id": pa.int64(),
        "folder": pa.string(),
        "file_path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "fits": pa.bool_(),
        "ends_open": pa.bool_(),
        "closes": pa.bool_(),
        "resumed_at": pa.int64(),
        "resumed_ends_open": pa.bool_(),
    }
)

_CLOSED = rf'(?<![^,\n]){QUOTED_FIELD_PATTERN}|(?<=[^,\n])"'
_UNTIL_OPEN_QUOTE = re.compile(rf'(?:[^"]++|{_CLOSED})*+')
_REST_OF_RECORD = re.compile(rf'(?:[^"\n]++|{_CLOSED})*+\n')
_REST_OF_QUOTED = re.compile(QUOTED_FIELD_PATTERN.removeprefix('"'))

_PEEK_BYTES = 1 << 16
_BATCH_BYTES = 1 << 22
_TASK_BYTES = 1 << 27


def read_parts(files_df: DataFrame) -> DataFrame:
    """Return one row per part of each file in `files_df`, with the part's content in `file_bytes`.

    Each part is roughly `part_bytes` long. Parts are numbered from 0 and together cover the whole file.
    """
    spark = files_df.sparkSession
    distribute_package(spark)
    total_bytes, has_large_files = files_df.selectExpr(
        "sum(size_bytes)", "any(size_bytes > part_bytes)"
    ).first()
    num_partitions = max(
        get_default_parallelism(spark), (total_bytes or 0) // _TASK_BYTES
    )
    parts_df = files_df.where("size_bytes <= part_bytes").selectExpr(
        "*", "0L AS part", "0L AS start", "size_bytes AS end", "X'' AS lead"
    )
    parts_df = parts_df.selectExpr(
        "*", "string(NULL) AS file_encoding", "boolean(NULL) AS decodes"
    )
    if has_large_files:
        large_files_df = files_df.where("size_bytes > part_bytes")
        ranges_df = large_files_df.selectExpr(
            "*", "explode(sequence(0, size_bytes - 1, part_bytes)) AS start"
        )
        scans_df = ranges_df.repartition(num_partitions).mapInArrow(
            _scan_batches, from_arrow_schema(_SCANS)
        )
        planned_df = materialize(
            scans_df.groupBy("file_id").applyInArrow(
                _plan_parts, from_arrow_schema(_PARTS)
            )
        )
        parts_df = parts_df.unionByName(large_files_df.join(planned_df, "file_id"))
    schema = parts_df.withColumn("file_bytes", F.lit(None).cast("binary")).schema
    return (
        parts_df.repartition(num_partitions)
        .mapInArrow(_load_parts, schema)
        .drop("start", "end")
    )


class _EncodedFile:
    """A BOM-aware file reader. `text` preserves the byte width of every code unit, even for invalid input."""

    def __init__(self, handle: pa.NativeFile):
        self.handle = handle
        prefix = self.read(0, 3)
        boms = {
            encoding: bytes.fromhex(bom_hex)
            for encoding, bom_hex in BYTE_ORDER_MARKS.items()
        }
        self.marked = next(
            (encoding for encoding, bom in boms.items() if prefix.startswith(bom)), None
        )
        self.mark = boms.get(self.marked, b"")
        self.codec = self.marked if len(self.mark) == 2 else FALLBACK_ENCODING

    def read(self, start: int, end: int) -> bytes:
        return self.handle.read_at(end - start, start)

    def text(self, data: bytes) -> str:
        return data[: len(data) - len(data) % len(self.bytes_of("\n"))].decode(
            self.codec, "surrogatepass"
        )

    def bytes_of(self, text: str) -> bytes:
        return text.encode(self.codec, "surrogatepass")

    def line_start(self, offset: int, size: int) -> int:
        """Return the byte offset of the next line after `offset`, or of the first line if `offset` is 0."""
        if not offset:
            return len(self.mark)
        offset -= offset % len(self.bytes_of("\n"))
        for start in range(offset, size, _PEEK_BYTES):
            line, line_end, _ = self.text(
                self.read(start, min(start + _PEEK_BYTES, size))
            ).partition("\n")
            if line_end:
                return start + len(self.bytes_of(line + line_end))
        return size

    def fits(self, data: bytes) -> bool:
        try:
            data.decode(self.marked or "UTF-8")
        except UnicodeDecodeError:
            return False
        return True


def _open_file(row: dict) -> pa.NativeFile:
    filesystem, folder = open_folder(row["folder"])
    return filesystem.open_input_file(f"{folder}/{row['file_path']}")


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(_scan_range, batch.to_pylist())), _SCANS
        )


def _scan_range(row: dict) -> dict:
    with _open_file(row) as handle:
        file = _EncodedFile(handle)
        start, end = (
            file.line_start(row["start"] + offset, row["size_bytes"])
            for offset in (0, row["part_bytes"])
        )
        data = file.read(start, end)
    text = file.text(data)

    def ends_in_quotes(position: int) -> bool:
        return _UNTIL_OPEN_QUOTE.match(text, position).end() < len(text)

    quote_match = _REST_OF_QUOTED.match(text)
    record_match = quote_match and _REST_OF_RECORD.match(text, quote_match.end())
    return row | {
        "start": start,
        "end": end,
        "fits": file.fits(data),
        "ends_open": ends_in_quotes(0),
        "closes": bool(quote_match),
        "resumed_at": record_match
        and start + len(file.bytes_of(text[: record_match.end()])),
        "resumed_ends_open": not quote_match or ends_in_quotes(quote_match.end()),
    }


def _plan_parts(scans: pa.Table) -> pa.Table:
    """Compute the parts of one file from the scan results of all its byte ranges."""
    ranges = scans.sort_by([("start", "ascending"), ("end", "ascending")]).to_pylist()
    last_closing_start = max(
        (scan["start"] for scan in ranges if scan["closes"]), default=-1
    )
    boundaries, in_quotes = {ranges[-1]["end"]}, False
    for scan in ranges:
        # An unterminated quote is treated as literal text.
        if in_quotes and scan["start"] <= last_closing_start:
            boundary = scan["resumed_at"]
            in_quotes = scan["resumed_ends_open"]
        else:
            boundary = scan["start"]
            in_quotes = scan["ends_open"]
        boundaries.add(boundary)
    spans = list(pairwise(sorted(boundaries - {None}))) or [
        (ranges[0]["start"], ranges[0]["end"])
    ]
    is_decodable = all(scan["fits"] for scan in ranges)
    parts = []
    header = ""
    with _open_file(ranges[0]) as handle:
        file = _EncodedFile(handle)
        file_metadata = {
            "file_id": ranges[0]["file_id"],
            "file_encoding": file.marked
            or ("UTF-8" if is_decodable else FALLBACK_ENCODING),
            "decodes": is_decodable or not file.marked,
        }
        for part, (start, end) in enumerate(spans):
            prefix = file.mark + file.bytes_of(header + "\r\n") if part else b""
            parts.append(
                file_metadata
                | {
                    "part": part,
                    "start": start if part else 0,
                    "end": end,
                    "lead": prefix,
                }
            )
            if not header and (
                record_match := re.search(
                    RECORD_PATTERN, file.text(file.read(start, end))
                )
            ):
                header = record_match[0]
    return pa.Table.from_pylist(parts, _PARTS)


def _load_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for end, row in enumerate(batch.to_pylist(), 1):
            buffer.append(_read_verified_part(row))
            buffered_bytes += len(buffer[-1])
            if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                yield batch[end - len(buffer) : end].append_column(
                    "file_bytes", pa.array(buffer, pa.binary())
                )
                buffer, buffered_bytes = [], 0


def _read_verified_part(part: dict) -> bytes:
    filesystem, folder = open_folder(part["folder"])
    path = f"{folder}/{part['file_path']}"
    with filesystem.open_input_file(path) as handle:
        data = handle.read_at(part["end"] - part["start"], part["start"])
    if not matches_listing(filesystem.get_file_info(path), part):
        raise OSError(f"{path} has changed since it was listed; run the job again")
    return data
