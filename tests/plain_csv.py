"""Reference implementation of the inbox rules using Python's `csv` module, for comparison with the Spark jobs."""

import codecs
import csv
import io
import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

import pyarrow.parquet as pq

from dailylake.schemas import DECLARED_SCHEMAS, required_columns

NULL_VALUES = {
    "",
    "#N/A N/A",
    *"NA N/A n/a <NA> #NA #N/A NULL null NaN nan -NaN -nan".split(),
}
NULL_VALUES |= {"1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}

_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "UTF-8",
    codecs.BOM_UTF16_LE: "UTF-16LE",
    codecs.BOM_UTF16_BE: "UTF-16BE",
}


def fits(field: str, data_type: str) -> bool:
    if data_type in ("int", "bigint"):
        limit = 2**31 if data_type == "int" else 2**63
        return (
            bool(re.fullmatch(r" *[+-]?[0-9]+ *", field))
            and -limit <= int(field) < limit
        )
    if data_type == "double":
        match = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", field
        )
        return bool(match) and math.isfinite(float(field))
    return data_type == "string" or field.lower() in ("true", "false")


def parse_field(field: str, data_type: str):
    if field in NULL_VALUES:
        return None
    converters = {
        "int": int,
        "bigint": int,
        "double": float,
        "boolean": lambda f: f.lower() == "true",
    }
    return converters.get(data_type, str)(field)


def infer_type(fields: Iterable[str]) -> str:
    values = [field for field in fields if field not in NULL_VALUES]
    candidate_types = (
        ("bigint", "double", "boolean", "string") if values else ("double",)
    )
    return next(
        data_type
        for data_type in candidate_types
        if all(fits(value, data_type) for value in values)
    )


@dataclass(frozen=True)
class TableFile:
    file_id: int
    inbox_id: int
    file_path: str
    modified_at: datetime
    file_bytes: bytes

    @property
    def table(self) -> str:
        return self.file_path[:-4]

    @property
    def day(self) -> date:
        return self.modified_at.date()

    @property
    def slot(self) -> tuple:
        return self.inbox_id, self.table, self.day

    @property
    def arrival(self) -> tuple:
        return self.modified_at, self.file_id

    @cached_property
    def mark(self) -> bytes:
        return next(
            (bom for bom in _BOM_ENCODINGS if self.file_bytes.startswith(bom)), b""
        )

    @cached_property
    def encoding(self) -> str:
        is_utf_8 = self.file_bytes.decode(errors="ignore").encode() == self.file_bytes
        return _BOM_ENCODINGS.get(self.mark, "UTF-8" if is_utf_8 else "ISO-8859-1")

    @cached_property
    def text(self) -> str | None:
        try:
            return self.file_bytes[len(self.mark) :].decode(self.encoding)
        except UnicodeDecodeError:
            return None

    @cached_property
    def lines(self) -> list[list[str]]:
        return [
            row for row in csv.reader(io.StringIO(self.text or "", newline="")) if row
        ]

    @property
    def header(self) -> list[str]:
        return self.lines[0] if self.lines else []

    @property
    def missing_columns(self) -> list[str]:
        return sorted(set(required_columns(self.table)) - set(self.header))

    @property
    def valid(self) -> bool:
        return bool(self.header) and not self.missing_columns

    @cached_property
    def complete(self) -> list[dict[str, str]]:
        return [
            dict(zip(self.header, row))
            for row in self.lines[1:]
            if len(row) == len(self.header)
        ]

    @cached_property
    def good(self) -> list[dict[str, str]]:
        return [
            dict(zip(self.header, row))
            for row in self.lines[1:]
            if not self._problem(row)
        ]

    @cached_property
    def bad(self) -> list[tuple]:
        errors = enumerate(map(self._problem, self.lines[1:]), 1)
        return [(record_no, *error) for record_no, error in errors if error]

    @cached_property
    def inferred(self) -> dict[str, str]:
        return {
            name: infer_type(record[name] for record in self.complete)
            for name in self.header
        }

    def declared_values(self, record: dict[str, str]) -> tuple:
        return tuple(
            parse_field(record.get(name, ""), data_type)
            for name, data_type in DECLARED_SCHEMAS[self.table].items()
        )

    def _problem(self, row: list[str]) -> tuple | None:
        if len(row) != len(self.header):
            return (
                "too_few_fields" if len(row) < len(self.header) else "too_many_fields",
                None,
                None,
            )
        for name, field in zip(self.header, row):
            if field not in NULL_VALUES and not fits(
                field, DECLARED_SCHEMAS.get(self.table, {}).get(name, "string")
            ):
                return "bad_number", name, field
        return None


def read_table_files(data_dir: str) -> list[TableFile]:
    """Return a snapshot's table files, sorted by modification time and file ID."""
    uploads = pq.read_table(f"{data_dir}/inbox_files.parquet").to_pylist()
    files = [
        TableFile(**upload)
        for upload in uploads
        if re.fullmatch(r"[^/]+\.csv", upload["file_path"])
    ]
    return sorted(files, key=lambda file: file.arrival)


def landed_files(files: list[TableFile]) -> list[TableFile]:
    return list({file.slot: file for file in files if file.valid}.values())
