"""Generate small random input tables with frequent edge cases. All data is synthetic."""

from __future__ import annotations

import json
from datetime import timedelta
from random import Random

from pyspark.sql import SparkSession

from tests.builders import START, frame, message, make_record, records, samples, series
from tilltrace.sources.protocol import FLOWS, build_standard_flow_steps
from tilltrace.sources.result_tables import TABLE_COLUMNS
from tilltrace.sources.tables import FEED_SCHEMA, MESSAGES_SCHEMA, PANELS_SCHEMA

_OFFSET = "kafka_consumergroup_group_offset"
_LATEST = "kafka_partition_latest_offset"
_COLOURS = ["green", "orange", "red"]
PANELS = [
    (
        "plain",
        "a",
        "zookeeper_avgrequestlatency",
        [],
        0,
        "",
        [],
        "none",
        "by",
        [],
        0,
        [5, 9],
        _COLOURS,
    ),
    (
        "rate",
        "a",
        "jvm_memory_bytes_used",
        [("topic", "!=", "")],
        5,
        "",
        [],
        "sum",
        "without",
        ["area"],
        0,
        [],
        [],
    ),
    (
        "ranking",
        "b",
        "kafka_consumergroup_group_lag",
        [],
        0,
        "",
        [],
        "top",
        "by",
        ["job"],
        2,
        [],
        [],
    ),
    (
        "lookup",
        "b",
        _OFFSET,
        [("job", "=", "consumer")],
        0,
        _LATEST,
        ["topic"],
        "avg",
        "by",
        ["group"],
        0,
        [],
        [],
    ),
]

_PAYLOAD_KEYS = {
    "status": "status",
    "action": "cart_action",
    "productId": "product_id",
    "orderId": "order_id",
    "actionType": "order_action",
}
_FLOW_WEIGHTS = {
    "login": 5,
    "logout": 2,
    "product": 3,
    "catalog": 1,
    "cart_action": 7,
    "cart_list": 2,
}
_FLOW_WEIGHTS |= {"order": 4, "payment": 4}


def _generate_payload(rng: Random, action: str) -> dict:
    def pick_product_id() -> int | None:
        return rng.choice([1, 1, 2, 3, 4, 10, None])

    def pick_order_id() -> int | None:
        return rng.choice([1, 1, 1, 2, 3, 4, 5, 6, None])

    fields = {
        "CatalogProductReq": {"product_id": pick_product_id()},
        "CardActionReq": {
            "product_id": pick_product_id(),
            "cart_action": rng.choice(["Add"] * 5 + ["Remove"] * 3 + [None]),
        },
        "CardListRedisRep": {
            "cart": [{"product_id": 1, "quantity": rng.choice([0, 1, 2, None])}]
        },
        "OrderActionReq": {
            "order_id": pick_order_id(),
            "order_action": rng.choice(
                ["Reserve", "Reserve", "Paid", "Paid", "Refund", None]
            ),
        },
        "PaymentReq": {
            "order_id": pick_order_id(),
            "provider": rng.choice(["Visa"] * 6 + ["Btc", None]),
            "amount": rng.choice([5, 70, None]),
        },
        "PaymentCredentialsReq": {
            "address": rng.choice([f"address-{rng.randrange(60)}", "", None])
        },
    }.get(action, {})
    if action.startswith("Catalog") and action.endswith("Rep"):
        fields["products"] = [
            {
                "product_id": pick_product_id(),
                "description": rng.choice(["mug", "чашка\n", None]),
                "price": rng.choice([10, 10, 10, 12, None]),
            }
            for _ in range(rng.randrange(4))
        ]
    if action.endswith("Rep"):
        failure_weight = 7 if action in ("LoginRep", "PaymentCredentialsRep") else 1
        fields["status"] = rng.choice(
            ["Valid"] * 8 + ["Invalid"] * failure_weight + ["valid", None]
        )
    return fields


def _generate_log_rows(rng: Random) -> list[dict]:
    """Generate two hours of logs around midnight, with coarse timestamps so ties and deadline boundaries are common."""
    arrivals = []
    for request_index in range(700):
        flow = rng.choices(list(_FLOW_WEIGHTS), list(_FLOW_WEIGHTS.values()))[0]
        user_id = rng.choice([77] * 6 + [1, 2, 3, 4])
        request_id = request_index if rng.random() < 0.85 else rng.randrange(3)
        event_seconds = rng.randrange(8) * 900 + rng.choice(
            [0, 0, 0, 30, 30.000001, 300]
        )
        arrival_seconds = event_seconds + rng.random() * 60
        for step, action in enumerate(FLOWS[flow][1]):
            row = make_record(
                action,
                event_seconds + rng.choice([0] * 12 + [-1, 31]),
                user_id,
                request_id,
            )
            row |= _generate_payload(rng, action)
            row |= rng.choice(
                [{}] * 40 + [{"server_name": None}, {"action": action.lower()}]
            )
            for _ in range(rng.choice([1] * 18 + [0, 2])):
                arrivals.append(
                    (
                        arrival_seconds + step * 0.001 + rng.choice([0] * 15 + [3000]),
                        row,
                    )
                )
    return [row for _, row in sorted(arrivals, key=lambda pair: pair[0])]


def _generate_raw_messages(rng: Random, rows: list[dict]) -> list[tuple]:
    message_rows = []
    for seq, row in enumerate(rows):
        text = message(
            row["action"],
            (row["ts"] - START).total_seconds(),
            {key: row.get(name) for key, name in _PAYLOAD_KEYS.items()},
            wrapped=rng.random() < 0.3,
            userId=row["user_id"],
            requestId=row["request_id"],
            serverName=row["server_name"],
        )
        delay = timedelta(seconds=rng.choice([0, 0, 1, 61, 600, 601, -601]))
        message_rows.append(
            (
                seq * 3,
                row["ts"] + delay,
                rng.choice([text] * 30 + [text[:40], "", None, "7"]),
            )
        )
    return message_rows


def _generate_feed(rng: Random) -> list[tuple]:
    feed_rows = []
    for offset in range(200):
        time = rng.choice(
            ["2022-12-31T23:59:59", "2023-01-01T00:00:00", "2023-02-30T00:00:00"]
        )
        payload = {
            "user_id": rng.choice([1, 2, "3"]),
            "request_id": 5,
            "time": time,
            "log": "x",
            "spent": -4,
        }
        row = (
            offset // 2 * 2,
            rng.choice([*TABLE_COLUMNS, "other"]),
            json.dumps(payload),
        )
        if all(row[:2] != existing[:2] for existing in feed_rows):
            feed_rows += [row] * rng.choice([1, 1, 1, 2])
    return feed_rows


def _generate_alert_series(rng: Random) -> list[list[tuple]]:
    def sample_values(start: int, end: int) -> list[tuple]:
        choices = [
            4.0,
            5.0,
            6.0,
            7.0,
            9.0,
            10.0,
            10.0,
            25.0,
            300.0,
            None,
            float("nan"),
            float("inf"),
        ]
        return [
            (rng.randrange(start, end, 20), rng.choice(choices))
            for _ in range((end - start) // 25)
        ]

    return [
        series(
            "zookeeper_maxrequestlatency", sample_values(0, 7200), instance="a", rack=""
        ),
        series("zookeeper_maxrequestlatency", sample_values(0, 1200), instance="a"),
        series(
            "zookeeper_avgrequestlatency",
            sample_values(0, 600) + sample_values(5400, 6000),
            instance="b",
            job="zookeeper",
        ),
        series(
            "zookeeper_outstandingrequests",
            sample_values(0, 900) + sample_values(1800, 2400),
            job="zookeeper",
            instance="b",
        ),
    ]


def _generate_dashboard_series(rng: Random) -> list[list[tuple]]:
    """Generate series with shuffled, empty and null labels, and mostly constant values that occasionally drop."""
    metrics = [
        f"kafka_consumergroup_group_{name}"
        for name in ("offset", "lag", "lag_seconds", "max_lag_seconds")
    ]
    metrics += [
        "kafka_partition_latest_offset",
        "kafka_bytes_consumed_total",
        "kafka_records_consumed_total",
    ]
    metrics += [
        "jvm_memory_bytes_used",
        "jvm_gc_collection_seconds_sum",
        "zookeeper_numaliveconnections",
    ]
    all_series = []
    for index in range(12):
        labels = [
            ("job", ("consumer", "zookeeper")[index % 2]),
            ("instance", f"node {index // 4}"),
        ]
        labels += [
            (name, rng.choice(["a", "a", "Ä", "", None]))
            for name in ("namespace", "group", "topic")
        ]
        labels += [(name, rng.choice(["a", "b"])) for name in ("area", "gc")]
        for metric in metrics:
            values = [
                (rng.randrange(0, 600, 10), rng.choice([60.0] * 16 + [0.0, 75.5, None]))
                for _ in range(40)
            ]
            all_series.append(
                series(metric, values, **dict(rng.sample(labels, len(labels))))
            )
    return all_series


def write_messy_shop(spark: SparkSession, folder: str, seed: int = 7) -> None:
    """Generate the input tables and write them to `folder` as Parquet."""
    rng = Random(seed)
    rows = _generate_log_rows(rng)
    tables = {
        "flow_steps": build_standard_flow_steps(spark),
        "dashboard_panels": frame(spark, PANELS_SCHEMA, PANELS),
        "log_records": records(spark, rows),
        "log_messages": frame(
            spark, MESSAGES_SCHEMA, _generate_raw_messages(rng, rows)
        ),
        "table_feed": frame(spark, FEED_SCHEMA, _generate_feed(rng)),
        "metric_samples": samples(
            spark, *_generate_alert_series(rng), *_generate_dashboard_series(rng)
        ),
    }
    for name, df in tables.items():
        df.repartition(2).write.parquet(f"{folder}/{name}.parquet")
