"""Helpers for building input tables from test-defined rows."""

import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from storetide.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def moment(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def to_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using a Spark DDL schema string."""
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(fields)
        }
    )


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all input tables as Parquet. Tables with no rows supplied are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read an input table as tuples, with columns in schema order."""
    columns = [field.split()[0] for field in SCHEMAS[table_name].split(",")]
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=columns)
    return [tuple(row.values()) for row in table.to_pylist()]


def scan(
    store, mac, first_seen: str, minutes: float = 10, power=-60, delay_hours: float = 0
):
    """Build a ``scans`` row that lasts ``minutes`` and arrives ``delay_hours`` after it ends."""
    last_seen = moment(first_seen) + datetime.timedelta(minutes=minutes)
    received_at = last_seen + datetime.timedelta(hours=delay_hours)
    return store, mac, f" {moment(first_seen)}", f" {last_seen}", power, received_at


def visit(
    store,
    mac,
    first_seen: str,
    minutes: float = 10,
    power=-60,
    file_name: str = "a.csv",
):
    """Build a ``visit_history`` row in the date partition matching ``first_seen``."""
    dt = moment(first_seen).date()
    timestamps = scan(store, mac, first_seen, minutes)[2:4]
    return store, dt, mac, *timestamps, power, f"visits/{store}/dt={dt}/{file_name}"
