"""Session helpers: run time, stream paths, fresh work folders."""

from __future__ import annotations

import datetime as dt
import os

from raincanopy.config import DEFAULT_AS_OF
from raincanopy.plans import trees
from raincanopy.session import new_run_dir, run_time, stage, stream_path, table_path


def test_run_time_default_and_override(spark, sf0001):
    assert run_time(spark) == DEFAULT_AS_OF
    spark.conf.set("raincanopy.asOf", "2025-06-01 00:01")
    try:
        assert run_time(spark) == dt.datetime(2025, 6, 1, 0, 1)
        ages = {r.id: r.age for r in trees.tree_age(spark, sf0001).collect()}
    finally:
        spark.conf.unset("raincanopy.asOf")
    default = {r.id: r.age for r in trees.tree_age(spark, sf0001).collect()}
    assert all(ages[k] == v + 1 for k, v in default.items() if v is not None)


def test_stream_path_for_files_and_folders(sf0001, scratch):
    assert stream_path(sf0001, "street_trees") == f"{sf0001}/{{street_trees.parquet}}"
    os.makedirs(f"{scratch}/events.parquet")
    assert stream_path(scratch, "events") == table_path(scratch, "events")


def test_run_folders_are_fresh(spark):
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and stage(spark.range(3), f"{a}/table").count() == 3
