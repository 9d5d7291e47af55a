"""Helpers for building small input tables from Python rows."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tassel.runtime import create_local_df
from tassel.schema import RECORD_TYPES, to_ddl
from tassel.sources.tables import TABLE_TYPES

START = datetime(2025, 1, 1)
HEADER = ";".join(RECORD_TYPES)
ARROW_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def create_table_df(spark, name: str, rows: list[dict]):
    """Create a DataFrame with the schema of table ``name``, filling missing fields with null."""
    types = TABLE_TYPES[name]
    return create_local_df(
        spark, [[row.get(column) for column in types] for row in rows], to_ddl(types)
    )


def write_rows(path: Path, name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        (column, ARROW_TYPES[dtype]) for column, dtype in TABLE_TYPES[name].items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, parts: int = 1, **tables: list[dict]) -> str:
    """Write every declared table as a directory of Parquet files; omitted tables are empty."""
    for name in TABLE_TYPES:
        for part in range(parts):
            rows = tables.get(name, [])[part::parts]
            write_rows(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet", name, rows
            )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def line_text(**fields) -> str:
    """Format a semicolon-delimited line in schema order, leaving omitted fields empty."""
    return ";".join(
        "" if fields.get(name) is None else str(fields[name]) for name in RECORD_TYPES
    )


def make_student_lines(
    lines: list[str], file_id: int = 1, school_id: int | None = 1
) -> list[dict]:
    """Build the ``student_lines`` rows for one file, whose first line is the header."""
    file_metadata = {
        "file_id": file_id,
        "school_id": school_id,
        "received_at": hours_after_start(file_id),
    }
    return [
        file_metadata | {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def make_change_record(
    change_id: int, student_id: int, at: float, op: str = "upsert", **values
) -> dict:
    timestamps = {
        "changed_at": hours_after_start(at),
        "received_at": hours_after_start(change_id),
    }
    return (
        {"change_id": change_id, "student_id": student_id, "op": op}
        | timestamps
        | values
    )
