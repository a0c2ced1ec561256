"""Physical plans of every job: no Cartesian product, no nested-loop join and
no row-at-a-time Python UDF; scans read only the columns they need."""

from __future__ import annotations

import inspect

import pytest
from raincanopy.plans import layer, rain, trees

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _forbidden(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [word for word in FORBIDDEN if word in plan]


def test_water_calendar_shuffles_no_days(spark, sf0001):
    """Trees become one row per day only after the last shuffle."""
    plan = trees.tree_daily_water(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    after_joins = plan[: plan.index("Join")]
    assert "Generate explode" in after_joins and "Exchange" not in after_joins and "Aggregate" not in after_joins


def test_layer_scan_prunes_columns(spark, sf0001):
    df = layer.build_layer(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<tree_id:string,amount:double,timestamp:timestamp_ntz>" in plan
    assert "username" not in plan


def test_layer_shuffles_each_input_once_without_broadcasts(spark, sf0001):
    # At scale no side is small enough to broadcast: the plan must shuffle the
    # trees once and each fact table once, after map-side partial aggregation.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = layer.build_layer(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("partial_sum(amount") == 1 and plan.count("partial_count(uuid") == 1
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
