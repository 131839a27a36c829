"""Builders for test input data. Times are given in seconds after `START`."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilltrace.sources.protocol import FLOWS
from tilltrace.sources.tables import MESSAGES_SCHEMA, RECORDS_SCHEMA, SAMPLES_SCHEMA

START = datetime(2024, 1, 3, 23)

_SERVER_BY_ACTION = {
    action: server for server, actions in FLOWS.values() for action in actions
}
_request_ids = count(1_000)


def timestamp_at(seconds: float) -> datetime:
    """Return the naive UTC timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def frame(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing keys become null and naive timestamps are treated as UTC."""
    struct = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def make_record(
    action: str, seconds: float, user_id: int = 1, request_id: int = 1, **fields: object
) -> dict:
    """Build a log record with no `seq` assigned yet."""
    envelope = {
        "ts": timestamp_at(seconds),
        "action": action,
        "log_level": "Info",
        "server_name": _SERVER_BY_ACTION.get(action),
    }
    return envelope | {"user_id": user_id, "request_id": request_id} | fields


def request(
    flow: str,
    seconds: float,
    user_id: int = 1,
    status: str | None = "Valid",
    **arguments: object,
) -> list:
    """Build the records of one complete request, all with the same timestamp."""
    request_id = next(_request_ids)
    first, *middle, last = (
        make_record(action, seconds, user_id, request_id) for action in FLOWS[flow][1]
    )
    return [first | arguments, *middle, last | {"status": status}]


def records(spark: SparkSession, *record_groups: dict | list[dict]) -> DataFrame:
    """Create a DataFrame from records and requests, assigning `seq` in argument order."""
    rows = [
        row
        for group in record_groups
        for row in (group if isinstance(group, list) else [group])
    ]
    return frame(
        spark, RECORDS_SCHEMA, (row | {"seq": seq} for seq, row in enumerate(rows))
    )


def message(
    action: str,
    seconds: float = 0,
    data: object = (),
    wrapped: bool = False,
    **common: object,
) -> str:
    """Build a raw JSON message; `common` overrides fields of its `commonData`."""
    timestamp = (
        timestamp_at(seconds)
        .replace(tzinfo=timezone.utc)
        .isoformat()
        .replace("+00:00", "Z")
    )
    fields = {
        "logLevel": "Info",
        "serverName": _SERVER_BY_ACTION.get(action),
        "time": timestamp,
        "userId": 1,
        "requestId": 1,
    }
    fields |= common
    if wrapped:
        fields |= {key: {key: fields[key]} for key in ("userId", "requestId")}
    return json.dumps({"action": action, "commonData": fields, "data": data})


def make_messages_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a DataFrame of raw messages, using argument order as arrival order."""
    return frame(
        spark,
        MESSAGES_SCHEMA,
        ((seq, timestamp_at(seq), text) for seq, text in enumerate(texts)),
    )


def series(
    metric: str, values: Iterable[tuple[float, float | None]], **labels: str
) -> list[tuple]:
    """Build the sample rows of one time series from (seconds, value) pairs."""
    return [
        (metric, list(labels.items()), timestamp_at(seconds), value)
        for seconds, value in values
    ]


def samples(spark: SparkSession, *series_rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of samples from the given time series."""
    return frame(spark, SAMPLES_SCHEMA, (row for rows in series_rows for row in rows))
