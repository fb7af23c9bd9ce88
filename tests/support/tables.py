"""Helpers for writing small input tables from dicts. Omitted fields default to null."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chalkline.sources.schemas import TABLES, table_schema


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(table_schema(table))), temp_path
    )
    temp_path.replace(path)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every table to `folder` and return its path. Unspecified tables are written empty."""
    assert rows_by_table.keys() <= TABLES.keys()
    for table in TABLES:
        write_rows(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_submission_message(
    message_id: int, topic: str, submission_id: str, sent_at: str = "2024-06-01"
) -> dict:
    body = json.dumps({"_id": submission_id})
    return {
        "message_id": message_id,
        "topic": topic,
        "sent_at": utc(sent_at),
        "body": body,
    }


def make_answer(
    qid: str | None, value: object, response_type: str = "radio", **fields: object
) -> dict:
    """Build an answer whose defaults pass the required-field checks. `fields` overrides them."""
    labels = fields.pop("labels", ["shown"])
    return {
        "qid": qid,
        "value": json.dumps(value),
        "response_type": response_type,
        "remarks": "",
        "file_name": [],
        "payload": {"question": [f"text of {qid}"], "labels": labels},
        **fields,
    }
