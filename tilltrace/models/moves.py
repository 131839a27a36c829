"""Markov models of user transitions between consecutive operations."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilltrace.analytics.traffic import SESSION_GAP
from tilltrace.functions.times import shift_time, utc_date
from tilltrace.operators.timeline import Following, Timeline


def _with_next_operation(operations: DataFrame) -> DataFrame:
    """Add `next_flow` and `next_ts` from the same user's next operation."""
    timeline = Timeline.of(
        operations.select("user_id", "ts", "seq", "flow"), ["user_id"]
    )
    return timeline.add(next_flow=Following("flow"), next_ts=Following("ts")).rows


def compute_goal_probabilities(
    operations: DataFrame, goal: str = "payment", session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each flow's transition count, exit count and probability of reaching `goal` before the session ends.

    Spark aggregates the logs to one count per flow pair, so the collected matrix is bounded by the protocol's flows.
    """
    target = F.when(
        F.col("next_ts") <= shift_time("ts", session_gap), F.col("next_flow")
    ).alias("target")
    transitions = (
        _with_next_operation(operations).groupBy("flow", target).count().collect()
    )

    flows = sorted({transition.flow for transition in transitions})
    targets = [*flows, None]
    counts = np.zeros((len(flows), len(targets)), dtype=np.int64)
    for flow, target_flow, n_transitions in transitions:
        counts[flows.index(flow), targets.index(target_flow)] = n_transitions
    transition_matrix = counts[:, :-1] / counts.sum(axis=1, keepdims=True)
    result_columns = {
        "flow": pa.array(flows, pa.string()),
        "n_moves": counts.sum(axis=1),
        "n_exits": counts[:, -1],
        "probability": _solve_hitting_probabilities(
            transition_matrix, np.array([flow == goal for flow in flows], dtype=bool)
        ),
    }
    return operations.sparkSession.createDataFrame(pa.table(result_columns))


def _solve_hitting_probabilities(
    transition_matrix: np.ndarray, is_goal: np.ndarray
) -> np.ndarray:
    """Solve `p = transition_matrix @ p` with `p = 1` at the goal and exactly 0 where the goal is unreachable."""
    can_reach_goal = is_goal
    for _ in is_goal:
        can_reach_goal = can_reach_goal | (
            transition_matrix[:, can_reach_goal] > 0
        ).any(axis=1)
    is_intermediate = can_reach_goal & ~is_goal
    submatrix = transition_matrix[np.ix_(is_intermediate, is_intermediate)]
    direct_to_goal = transition_matrix[np.ix_(is_intermediate, is_goal)].sum(axis=1)
    result = is_goal.astype(float)
    result[is_intermediate] = np.linalg.solve(
        np.eye(len(submatrix)) - submatrix, direct_to_goal
    )
    return result


def count_daily_transitions(operations: DataFrame) -> DataFrame:
    """Count same-day transitions from `flow` to `next_flow` per user and day."""
    same_day = _with_next_operation(operations).filter(
        utc_date("ts") == utc_date("next_ts")
    )
    return same_day.groupBy(
        "user_id", utc_date("ts").alias("log_date"), "flow", "next_flow"
    ).agg(F.count("*").alias("n_moves"))


def fit_transition_probabilities(
    transitions: DataFrame, flow_steps: DataFrame
) -> DataFrame:
    """Estimate the transition probability (`chance`) for every pair of protocol flows, with add-one smoothing."""
    flows = flow_steps.agg(F.collect_set("flow").alias("flows"))
    pseudocounts = flows.select(F.explode("flows").alias("flow"), "flows").select(
        "flow", F.explode("flows").alias("next_flow"), F.lit(1).alias("n_moves")
    )
    counts = (
        transitions.select(*pseudocounts.columns)
        .unionByName(pseudocounts)
        .groupBy("flow", "next_flow")
        .agg(F.sum("n_moves").alias("n"))
    )
    probability = F.col("n") / F.sum("n").over(Window.partitionBy("flow"))
    return counts.select("flow", "next_flow", probability.alias("chance"))


def score_daily_surprisal(
    transitions: DataFrame, probabilities: DataFrame
) -> DataFrame:
    """Return the mean and maximum transition surprisal per user and day.

    `probabilities` has only one row per pair of flows, so it is broadcast.
    """
    surprisal = -F.log("chance")
    return (
        transitions.join(F.broadcast(probabilities), ["flow", "next_flow"])
        .groupBy("user_id", "log_date")
        .agg(
            F.sum("n_moves").alias("n_moves"),
            (F.sum(surprisal * F.col("n_moves")) / F.sum("n_moves")).alias("surprise"),
            F.max(surprisal).alias("max_surprise"),
        )
    )
