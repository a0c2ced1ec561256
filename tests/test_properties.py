"""Properties: projections invert, the bucket size never changes a spatial
join, dense series have a fixed length and sum to their total, and dry
cells can be given zeros."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from raincanopy.operators import readings as R
from raincanopy.operators import trees as T

AS_OF = dt.datetime(2024, 1, 31, 0, 1)


@pytest.mark.parametrize("bucket", [0.003, 0.02, 0.5])
def test_bucket_size_never_changes_the_join(spark, sf001, bucket, monkeypatch):
    trees = spark.read.parquet(f"{sf001}/street_trees.parquet")
    cells = spark.read.parquet(f"{sf001}/grid_cells.parquet")
    base = {tuple(r) for r in T.trees_covered_by_cells(trees, cells).collect()}
    near = {tuple(r) for r in T.trees_near_cells(trees, cells).collect()}
    monkeypatch.setattr(T, "CELL_BUCKET_DEG", bucket)
    assert {tuple(r) for r in T.trees_covered_by_cells(trees, cells).collect()} == base
    assert {tuple(r) for r in T.trees_near_cells(trees, cells).collect()} == near


slot_time = st.builds(
    lambda k, minute: dt.datetime(2023, 12, 31, 0, 50) + dt.timedelta(hours=k) + dt.timedelta(minutes=minute),
    st.integers(0, 24 * 33), st.sampled_from([0, 0, 0, 10]),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(-1, 50)), slot_time), min_size=1, max_size=40))
def test_dense_series_length_and_sum(spark, rows):
    # Made-up readings for the test: repeated keys, NULL, 0 and -1 values,
    # off-slot minutes and times outside the window.
    data = [(i + 1, g, v, ts) for i, (g, v, ts) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, geom_id bigint, value int, measured_at timestamp_ntz")
    out = {r.geom_id: r for r in R.cell_series(df, AS_OF, 30).collect()}
    start = dt.datetime(2024, 1, 1, 0, 50)
    cut = AS_OF - dt.timedelta(days=30)
    expected = {}
    for rid, g, v, ts in data:
        if ts <= cut:
            continue
        series = expected.setdefault(g, {})
        k = (ts - start).total_seconds() / 3600
        if k == int(k) and 0 <= k < 720:
            if int(k) not in series or rid > series[int(k)][0]:
                series[int(k)] = (rid, v or 0)
    assert set(out) == set(expected)
    for g, slots in expected.items():
        dense = [0] * 720
        for k, (_, v) in slots.items():
            dense[k] = v
        assert list(out[g].radolan_days) == dense
        assert out[g].radolan_sum == sum(dense)


def test_dry_cells_give_zeros_when_asked(spark, sf001):
    trees = spark.read.parquet(f"{sf001}/street_trees.parquet")
    cells = spark.read.parquet(f"{sf001}/grid_cells.parquet")
    readings = spark.read.parquet(f"{sf001}/rain_readings.parquet")
    one_cell = readings.where(F.col("geom_id") == readings.agg(F.min("geom_id")).scalar())
    series = R.cell_series(one_cell, AS_OF, 30)
    kept = {r.id: r.radolan_sum for r in T.update_tree_rain(trees, cells, series).collect()}
    zeroed = {r.id: (r.radolan_sum, r._source) for r in T.update_tree_rain(trees, cells, series, include_dry_cells=True).collect()}
    covered = {r.tree_id for r in T.trees_covered_by_cells(trees, cells).collect()}
    stored = {r.id: r.radolan_sum for r in trees.collect()}
    lucky = {r.tree_id for r in T.trees_covered_by_cells(trees, cells).where(
        F.col("cell_id") == readings.agg(F.min("geom_id")).scalar()).collect()}
    for tid in covered - lucky:
        assert zeroed[tid] == (0, "covered")
        assert kept[tid] == stored[tid]


def test_series_slots_ignore_clock_changes(spark):
    # Made-up readings on every slot of a window that spans the spring clock change.
    as_of = dt.datetime(2024, 4, 10, 0, 1)
    start = dt.datetime(2024, 3, 11, 0, 50)
    rows = [(k + 1, 7, (k % 9) + 1, start + dt.timedelta(hours=k)) for k in range(720)]
    df = spark.createDataFrame(rows, "id bigint, geom_id bigint, value int, measured_at timestamp_ntz")
    expected = [(k % 9) + 1 for k in range(720)]
    for zone in ("UTC", "Europe/Berlin", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = R.cell_series(df, as_of, 30).collect()[0]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert list(got.radolan_days) == expected
        assert got.radolan_sum == sum(expected)
