"""Double submissions around hour boundaries and the quality check, on hand-built rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from raincanopy.operators.waterings import duplicate_waterings
from raincanopy.plans.trees import watering_quality_check

SCHEMA = "id bigint, tree_id string, uuid string, username string, amount double, timestamp timestamp_ntz, included_in_map_layer boolean"


def _brute(rows, gap=10.0):
    groups = {}
    for r in rows:
        if r[1] is None or r[2] is None or r[4] is None:
            continue
        groups.setdefault((r[1], r[2], r[4]), []).append(r)
    out = set()
    for members in groups.values():
        members.sort(key=lambda r: (r[5], r[0]))
        for prev, cur in zip(members, members[1:]):
            seconds = (cur[5] - prev[5]).total_seconds()
            if seconds <= gap:
                out.add((cur[0], prev[0], seconds))
    return out


def test_hour_boundaries(spark):
    # Made-up submissions for the test around 11:00.
    h = dt.datetime(2024, 1, 10, 11, 0)
    s = dt.timedelta(seconds=1)
    rows = [
        (1, "t", "u", None, 5.0, h - 3 * s, None),
        (2, "t", "u", None, 5.0, h + 2 * s, None),
        (3, "t", "u", None, 5.0, h + 2 * s, None),
        (4, "t", "v", None, 5.0, h - 10 * s, None),
        (5, "t", "v", None, 5.0, h, None),
        (6, "t", "w", None, 5.0, h - 11 * s, None),
        (7, "t", "w", None, 5.0, h, None),
        (8, "t", None, None, 5.0, h, None),
        (9, "t", None, None, 5.0, h, None),
        (10, "t", "u", None, None, h, None),
        (11, "t", "u", None, 7.0, h + 3599 * s, None),
        (12, "t", "u", None, 7.0, h + 3601 * s, None),
    ]
    got = {tuple(r) for r in duplicate_waterings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _brute(rows)
    assert (5, 4, 10.0) in got and (7, 6, 11.0) not in got


stamp = st.builds(lambda k: dt.datetime(2024, 1, 10, 10, 59, 30) + dt.timedelta(seconds=k), st.integers(0, 90))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["u", "v", None]), st.sampled_from([1.0, 2.0]), stamp), max_size=30))
def test_matches_brute_force(spark, raw):
    rows = [(i + 1, t, u, None, a, ts, None) for i, (t, u, a, ts) in enumerate(raw)]
    if not rows:
        return
    got = {tuple(r) for r in duplicate_waterings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _brute(rows)


def test_session_time_zone_does_not_matter(spark):
    # Made-up submissions on the night Berlin clocks jump forward.
    base = dt.datetime(2024, 3, 31, 1, 59, 55)
    rows = [(i + 1, "t", "u", None, 1.0, base + dt.timedelta(seconds=4 * i), None) for i in range(6)]
    df = spark.createDataFrame(rows, SCHEMA)
    utc = {tuple(r) for r in duplicate_waterings(df).collect()}
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        berlin = {tuple(r) for r in duplicate_waterings(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == berlin == _brute(rows)


def test_busy_trees_are_checked_in_parts(spark, scratch, monkeypatch):
    """Rows of one tree, known or not, don't all pass one task; the made-up tables have two busy trees."""
    monkeypatch.setattr("raincanopy.operators.waterings.WATERINGS_PER_PART", 20)
    day = dt.datetime(2024, 1, 5)
    rows = [(i, ("known", "gone")[i % 2], "u", "n", (5.0, None, -1.0, 2000.0)[i // 2 % 4], day, False) for i in range(800)]
    rows += [(800, "known", "u", "n", 5.0, dt.datetime(2030, 1, 1), False), (801, "seldom", "u", "n", 5.0, day, False)]
    columns = "id bigint, tree_id string, uuid string, username string, amount double, timestamp timestamp_ntz, included_in_map_layer boolean"
    spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{scratch}/tree_waterings.parquet")
    spark.createDataFrame([("known",), ("known",)], "id string").write.parquet(f"{scratch}/street_trees.parquet")
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = watering_quality_check(spark, scratch).select("id", "reason", F.input_file_name().alias("file")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    kinds = {None: "null_amount", -1.0: "nonpositive_amount", 2000.0: "excessive_amount"}
    expected = {i: "unknown_tree" if tree != "known" else kinds[amount] for i, tree, _, _, amount, _, _ in rows if tree != "known" or amount in kinds}
    assert {r.id: r.reason for r in found} == expected | {800: "future"} and len(found) == len(expected) + 1
    for tree in (0, 1):
        assert len({r.file for r in found if r.id < 800 and r.id % 2 == tree}) > 4
