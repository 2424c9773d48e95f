"""Build a snapshot with edge-case rows and files. All added data, including corrupt data, is synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_AMOUNTS = [
    0.125,
    1.015,
    0.545,
    2.675,
    0.005,
    -0.005,
    -0.0,
    0.0,
    19.999999,
    7.5,
    12.3,
    123456.78,
]
_MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
_TIMESTAMP_TEMPLATES = [
    "{:%Y-%m-%d}",
    " {:%Y-%m-%d}T23:59:59.999999 ",
    "{:%m/%d/%Y} 12:00:00 AM",
    "{:%m/%d/%Y} 1:02:03 PM",
    "{:%m/%d/%Y} 7:00:00",
    "{:%Y-%m-%d} 24:00:00",
    "{:%m/%d/%Y} 0:30:00 AM",
    "{:%Y-%m-%d}\n",
    "2/29/2021",
    "2021-03-14 02:30:00",
    "0001-01-01",
    "",
]
_IDS = [None, 0, -1, 2**63 - 1, -(2**63), *range(1, 25)]

_PAYMENTS_HEADER = (
    "payment_order_id,payment_amount,payment_fee,payment_method,payment_status"
)
_DELIVERIES_HEADER = "delivery_order_id,delivery_status,delivery_distance_meters"
_ORDERS_HEADER = (
    "order_created_year,order_created_month,order_created_day,order_moment_created,channel_id,"
    "delivery_order_id,payment_order_id,order_status,order_amount,order_delivery_fee,"
    "order_delivery_cost,order_note"
)

# Each entry is (path, modification day in November 2021, modification hour, content).
_FILES = [
    (
        "orders.csv",
        13,
        1,
        f'{_ORDERS_HEADER}\n2021,11,12,11/12/2021,1,1,1,FINISHED,1.005,0,1e0,"a\r\n""b"",\\"\n',
    ),
    (
        "orders.csv",
        14,
        1,
        f"\r\n\n{_ORDERS_HEADER}\r\n\r\n2021,11,2147483648,x,1,1,1,FINISHED,1,1,1,\r\n \r\n",
    ),
    (
        "orders.csv",
        14,
        2,
        f"{_ORDERS_HEADER}\n +2021 ,011,13,2021-11-13,1,2,2,FINISHED, .5 ,5.,-1E-2,😀 NA",
    ),
    ("orders.csv", 14, 3, _ORDERS_HEADER.replace(",", ";")),
    (
        "orders.csv",
        15,
        1,
        f'{_ORDERS_HEADER}\n2021,11,13,2021-11-13,1,3,3,FINISHED,1,1,1,"{"x,""y" * 20000}"',
    ),
    (
        "deliveries.csv",
        13,
        1,
        f"{_DELIVERIES_HEADER}\n1,DELIVERED,1.5\n1.0,DELIVERED,1\n2,DELIVERED,1d\n2,,Infinity",
    ),
    (
        "deliveries.csv",
        13,
        1,
        f'{_DELIVERIES_HEADER}\n"1",DELIVERED,"NULL"\n2,DELIVERED,7\n٣,x,1\n1,x,0x10\n1,x,\t1\n,,\n""',
    ),
    (
        "deliveries.csv",
        14,
        1,
        f"\ufeff{_DELIVERIES_HEADER}\n3,DELIVERED,2 \n9223372036854775808,😀,1\n".encode(
            "utf-16-be"
        ),
    ),
    (
        "deliveries.csv",
        15,
        1,
        f"\ufeff{_DELIVERIES_HEADER}\n".encode("utf-16-le") + b"\x00\xd8\x41\x00",
    ),
    (
        "deliveries.csv",
        15,
        2,
        f"\ufeff{_DELIVERIES_HEADER}\n".encode("utf-16-le") + b"1",
    ),
    ("deliveries.csv", 16, 1, f"\ufeff{_DELIVERIES_HEADER}\n".encode() + b"1,\xe9,1"),
    ("deliveries.csv", 17, 1, _DELIVERIES_HEADER),
    (
        "payments.csv",
        13,
        1,
        f"{_PAYMENTS_HEADER},Note,note,inbox_id,a.b `c`\n1,1,0,CASH,PAID,A,b,07,'${{x}}'\n",
    ),
    (
        "payments.csv",
        14,
        1,
        f"{_PAYMENTS_HEADER},Note,note,inbox_id,a.b `c`\n1,1,0,CASH,PAID,A,b,07,'${{x}}'\n",
    ),
    (
        "payments.csv",
        15,
        1,
        f"Payment_Fee,{_PAYMENTS_HEADER},${{env:HOME}}\nNA,2,2,0,CRÉDITO,PAID,\x85\n".encode(
            "latin-1"
        ),
    ),
    (
        "channels.csv",
        13,
        1,
        "channel_type,channel_id\nDIRECT,1\nSOCIAL,1\n,2\nDIRECT,\n",
    ),
    ("channels.csv", 14, 1, "channel_type,channel_id\nKIOSK,1\n"),
    ("channels.csv", 15, 1, "channel_type,channel_id\nSOCIAL,1\n"),
    (
        "zones.csv",
        13,
        1,
        "code,open,rate,later,ingest_date\n007,true,1,,x\n8,FALSE,2,NA,y\n",
    ),
    (
        "zones.csv",
        14,
        1,
        "code,open,rate,later,Code\nA7,True,2.5,2021-01-01,9223372036854775808\n1,2\n",
    ),
    ("zones.csv", 15, 1, "code,unused\n"),
    ("_hidden [1]*:%41.csv", 13, 1, 'only\n1\n\n""\n true\n'),
    ("...csv", 13, 1, "a\n1"),
    ("blank.csv", 13, 1, "\n\r\n"),
    ("blank.csv", 14, 1, b"\xff\xfe"),
    (".csv", 13, 1, "a\n1"),
]


def write_edge_case_snapshot(source_dir: Path, target_dir: Path) -> None:
    """Copy the snapshot in `source_dir` to `target_dir`, appending edge-case rows to every table."""
    for name, rows in _generate_edge_case_rows(random.Random(7)).items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(rows, source_table.schema)
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            target_dir / f"{name}.parquet",
        )


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[dict]]:
    def random_amount() -> float | None:
        return rng.choice(_AMOUNTS + _MISSING_VALUES)

    def random_ingest_date() -> date:
        return date(2021, 11, 12) - timedelta(days=rng.randrange(24))

    def random_status(success_status: str) -> str | None:
        return rng.choice(
            [success_status] * 8 + [success_status.lower(), "CANCELED", None]
        )

    def make_order() -> dict:
        created_date = date(2021, 7, rng.randrange(1, 29))
        return {
            "order_id": rng.choice(_IDS + list(range(25, 150))),
            "store_id": rng.choice(_IDS[:6]),
            "channel_id": rng.choice(_IDS[:10]),
            "delivery_order_id": rng.choice(_IDS),
            "payment_order_id": rng.choice(_IDS),
            "order_status": random_status("FINISHED"),
            "order_amount": random_amount(),
            "order_delivery_fee": random_amount(),
            "order_delivery_cost": random_amount(),
            "order_moment_created": rng.choice(
                _TIMESTAMP_TEMPLATES[:5] * 4 + _TIMESTAMP_TEMPLATES
            ).format(created_date),
            "order_created_day": rng.choice([created_date.day] * 9 + [None, -3, 0]),
            "order_created_month": created_date.month,
            "order_created_year": created_date.year,
            "order_note": rng.choice([None, "", "😀", "\uffff"]),
            "ingest_date": random_ingest_date(),
        }

    def make_delivery() -> dict:
        return {
            "delivery_id": rng.choice(_IDS),
            "delivery_order_id": rng.choice(_IDS),
            "delivery_status": random_status("DELIVERED"),
            "delivery_distance_meters": rng.choice(
                [random_amount(), 999.999, 1000.0, 0.1, 0.2]
            ),
            "ingest_date": random_ingest_date(),
        }

    def make_payment() -> dict:
        return {
            "payment_id": rng.choice(_IDS),
            "payment_order_id": rng.choice(_IDS),
            "payment_amount": random_amount(),
            "payment_fee": random_amount(),
            "payment_method": rng.choice(["CASH", "CASH", "CASH ", "", None]),
            "payment_status": random_status("PAID"),
            "ingest_date": random_ingest_date(),
        }

    def make_channel() -> dict:
        return {
            "channel_id": rng.choice(_IDS[:9]),
            "channel_name": rng.choice([None, "Loja", "loja"]),
            "channel_type": rng.choice(["DIRECT", "DIRECT", "BALCÃO", "", None]),
            "ingest_date": rng.choice(
                [random_ingest_date(), date(2021, 7, 10), date(2021, 7, 20)]
            ),
        }

    def generate_with_duplicates(make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return (
            rows
            + rows[::9]
            + [{**row, "ingest_date": random_ingest_date()} for row in rows[::7]]
        )

    files = [
        {
            "file_id": -file_number,
            "inbox_id": -1,
            "file_path": path,
            "modified_at": datetime(2021, 11, day, hour),
            "file_bytes": content.encode() if isinstance(content, str) else content,
        }
        for file_number, (path, day, hour, content) in enumerate(_FILES, 1)
    ]
    archived_files = [
        {
            **file,
            "size_bytes": len(file["file_bytes"]) + size_delta,
            "archived_on": date(2021, 11, 14),
        }
        for file, size_delta in [
            (files[3], 0),
            (files[3], 0),
            (files[5], 0),
            (files[7], 1),
        ]
    ]
    runs = [
        {"job_name": name, "run_date": date(2021, 8, 1)}
        for name in ("payment_report", "", "relatório/1")
    ]
    return {
        "landed_orders": generate_with_duplicates(make_order, 250),
        "landed_deliveries": generate_with_duplicates(make_delivery, 40),
        "landed_payments": generate_with_duplicates(make_payment, 60),
        "landed_channels": generate_with_duplicates(make_channel, 40),
        "job_runs": runs,
        "inbox_files": files,
        "archived_files": archived_files,
    }
