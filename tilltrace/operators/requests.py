"""Group log records into requests by user, request id and flow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrace.functions.records import INVALID, VALID, failed, in_flow, succeeded

# Request ids are reused after a service restart, so the id alone is not a unique key.
REQUEST_KEY = ("request_id", "user_id", "flow")
ARGUMENTS = (
    "product_id",
    "cart_action",
    "order_id",
    "order_action",
    "provider",
    "amount",
)

# The product flow ends early when the lookup at this step fails.
PRODUCT_LOOKUP_STEP = 2


def with_flow(
    records: DataFrame, flow_steps: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the `flow` and `step` of each record's action; `how="left"` keeps unknown actions.

    `flow_steps` has one row per action type and does not grow with the logs, so it is broadcast.
    """
    return records.join(
        F.broadcast(flow_steps.select("action", "flow", "step")), "action", how
    )


def collect_actions(flow_steps: DataFrame) -> list[str]:
    """Collect the actions in `flow_steps`. Unlike a join, a filter on these can be pushed down to the scan."""
    return sorted(row.action for row in flow_steps.select("action").collect())


def select_operations(records: DataFrame, flow_steps: DataFrame) -> DataFrame:
    """Select the records that start a request and add their flow."""
    return with_flow(records, flow_steps.filter(F.col("step") == 0))


def assemble_requests(records: DataFrame, flow_steps: DataFrame) -> DataFrame:
    """Return one row per request, with the timestamp and arguments of its first record and the status of its replies.

    `status` is Invalid if any record's is, otherwise Valid if any is, otherwise null. Each argument is
    aggregated separately, so Spark can prune those a report does not use from the scan and the shuffle.
    """
    sort_key = F.struct("step", "ts", "seq")
    status = F.when(F.bool_or(failed()), INVALID).when(F.bool_or(succeeded()), VALID)
    arguments = [name for name in ARGUMENTS if name in records.columns]
    return (
        with_flow(records, flow_steps)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.min(sort_key).alias("first"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_records"),
            status.alias("status"),
            *(F.min_by(name, sort_key).alias(name) for name in arguments),
        )
        .select(
            "user_id",
            "request_id",
            "flow",
            "first.ts",
            "first.seq",
            "end_ts",
            "n_records",
            "status",
            *arguments,
        )
    )


def check_request_order(records: DataFrame, flow_steps: DataFrame) -> DataFrame:
    """Assign each request the first matching verdict: unknown_action, duplicate, out_of_order, incomplete or ok.

    Each request is pivoted by protocol step, so its shuffle size is fixed however many records share its
    key. Order matters only when there are no duplicates, in which case each step has at most one record.
    """
    steps = sorted(row.step for row in flow_steps.select("step").distinct().collect())
    is_step = {step: F.col("step") == step for step in steps}
    per_request = (
        with_flow(records, flow_steps, "left")
        .fillna({"flow": "unknown"})
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count("*").alias("n_records"),
            F.count("step").alias("n_listed"),
            F.bool_or(
                in_flow("product") & (F.col("step") == PRODUCT_LOOKUP_STEP) & failed()
            ).alias("short"),
            *(
                F.min(F.when(is_step[step], F.col("ts"))).alias(f"ts_{step}")
                for step in steps
            ),
            *(
                F.min(F.when(is_step[step], F.col("seq"))).alias(f"seq_{step}")
                for step in steps
            ),
        )
    )
    expected_steps = flow_steps.groupBy("flow").agg(
        F.collect_set("step").alias("steps")
    )

    n_steps_seen = F.lit(0)
    out_of_order = F.lit(False)
    incomplete = F.lit(False)
    previous_keys = []
    for step in steps:
        seen = F.col(f"seq_{step}").isNotNull()
        sort_key = F.when(
            seen,
            F.struct(
                F.col(f"ts_{step}").alias("ts"), F.col(f"seq_{step}").alias("seq")
            ),
        )
        is_optional = F.col("short") & F.lit(step > PRODUCT_LOOKUP_STEP)
        n_steps_seen += seen.cast("int")
        incomplete |= F.array_contains("steps", step) & ~seen & ~is_optional
        for previous_key in previous_keys:
            out_of_order |= sort_key < previous_key
        previous_keys.append(sort_key)

    verdict = (
        F.when(F.col("n_listed") < F.col("n_records"), "unknown_action")
        .when(n_steps_seen < F.col("n_records"), "duplicate")
        .when(out_of_order, "out_of_order")
        .when(incomplete, "incomplete")
        .otherwise("ok")
    )
    return per_request.join(F.broadcast(expected_steps), "flow", "left").select(
        "user_id", "request_id", "flow", "n_records", verdict.alias("verdict")
    )
