"""Compare Spark CSV parsing with the plain Python reference on random files, some of them corrupted."""

import csv
import io
import random

import pytest

from dailylake.plans import file_audits
from dailylake.schemas import DECLARED_SCHEMAS
from dailylake.sources import csv_files
from dailylake.sources.inbox import filter_table_files
from tests import plain_csv
from tests.helpers import assert_same_rows, inbox, make_upload

CSV_FRAGMENTS = [
    *'0179+-.eE ,"\\\n\t#xé😀\x00\x85\u2028\ufeff',
    "\r\n",
    "NA",
    "true",
    "9223372036854775807",
    "1e999",
    "NaN",
]
NUMBERS = [
    "7",
    "-0",
    "+012",
    " 3 ",
    "2147483647",
    "-9223372036854775808",
    *sorted(plain_csv.NULL_VALUES),
]
BOM_BY_ENCODING = {
    "utf-8": "",
    "utf-8-sig": "",
    "latin-1": "",
    "utf-16-le": "\ufeff",
    "utf-16-be": "\ufeff",
}


def random_file(rng: random.Random) -> bytes:
    def random_field() -> str:
        return (
            rng.choice(NUMBERS)
            if rng.random() < 0.7
            else "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(4)))
        )

    header = rng.sample(
        [*DECLARED_SCHEMAS["deliveries"], 'say "hi",\nplease'], k=rng.choice([5, 6, 6])
    )
    buffer = io.StringIO(newline="")
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerow(header)
    for _ in range(rng.randrange(30)):
        writer.writerow(
            [random_field() for _ in range(rng.choice([len(header)] * 9 + [0, 1, 7]))]
        )
    encoding = rng.choice(list(BOM_BY_ENCODING))
    content = (BOM_BY_ENCODING[encoding] + buffer.getvalue()).encode(
        encoding, errors="replace"
    )
    return content + rng.choice([b""] * 9 + [b"\xed\xa0\x80", b"\xd8\xd8", b"\xc3"])


@pytest.fixture(scope="module")
def uploads():
    rng = random.Random(5)
    return [
        make_upload(file_id, "deliveries.csv", random_file(rng))
        for file_id in range(1000)
    ]


@pytest.fixture(scope="module")
def files(uploads):
    return [plain_csv.TableFile(**upload) for upload in uploads]


def test_parsed_and_rejected_records_match_reference(spark, uploads, files):
    validated_df = csv_files.read_validated_blocks(
        filter_table_files(inbox(spark, uploads))
    )
    valid_files = [file for file in files if file.valid]
    assert_same_rows(
        csv_files.parse_records(
            validated_df, DECLARED_SCHEMAS["deliveries"], ["file_id"]
        ),
        [
            (file.file_id, *file.declared_values(record))
            for file in valid_files
            for record in file.good
        ],
    )
    assert_same_rows(
        csv_files.bad_records(validated_df).select(
            "file_id", "record_no", "reason", "bad_column", "bad_value"
        ),
        [(file.file_id, *error) for file in valid_files for error in file.bad],
    )


def test_decoded_text_and_inferred_types_match_reference(spark, uploads, files):
    decoded_df = csv_files.with_text(inbox(spark, uploads)).select(
        "file_id", "encoding", "text"
    )
    assert_same_rows(
        decoded_df, [(file.file_id, file.encoding, file.text) for file in files]
    )
    assert_same_rows(
        file_audits.infer_file_schemas(inbox(spark, uploads)).select(
            "file_id", "column_name", "data_type"
        ),
        [(file.file_id, *column) for file in files for column in file.inferred.items()],
    )
