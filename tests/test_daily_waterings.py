"""Daily watering totals from a stream, whatever the batches, their order and repeats; all rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import duckdb
import pytest
from raincanopy.streaming.waterings import daily_waterings_state, start_daily_waterings

SCHEMA = "id bigint, tree_id string, uuid string, amount double, timestamp timestamp_ntz"


def _expected(rows):
    """Totals by tree and day without rows that follow a like one within ten seconds."""
    like, totals = {}, defaultdict(list)
    for number, tree, user, amount, at in sorted(rows, key=lambda row: (row[4], row[0])):
        before = like.get((tree, user, amount)) if user is not None and amount is not None else None
        like[tree, user, amount] = at
        if before is None or at - before > dt.timedelta(seconds=10):
            totals[tree, at.date()].append((amount or 0.0, at))
    return {(*key, len(found), sum(x for x, _ in found), max(at for _, at in found)) for key, found in totals.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_repeats(spark, scratch, seed):
    pick, midnight = random.Random(seed), dt.datetime(2024, 1, 10)
    rows = [
        (n, pick.choice("ab"), pick.choice(["u", "u", None]), pick.choice([5.0, 5.0, None, -1.0]), midnight + dt.timedelta(seconds=pick.randint(-40, 40)))
        for n in range(60)
    ]
    pick.shuffle(rows)
    batches = [rows[:20], rows[20:35], rows[35:] + rows[5:15]]
    for stamp, batch in enumerate(batches, 1):
        folder = f"{scratch}/source/{stamp}"
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            os.utime(f"{folder}/{name}", (stamp, stamp))
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/source/*")
        start_daily_waterings(stream, f"{scratch}/totals", f"{scratch}/checkpoint").awaitTermination()
        if stamp != 2:
            seen = {row for part in batches[:stamp] for row in part}
            assert {tuple(row) for row in daily_waterings_state(spark, f"{scratch}/totals").collect()} == _expected(seen)


def test_rows_that_come_again_are_not_stored_again(spark, scratch):
    """A late repeat changes nothing, so it costs no second copy and no new count."""
    noon = dt.datetime(2024, 1, 10, 12)
    rows = [(n, "ab"[n % 2], "u", float(n), noon + dt.timedelta(hours=n)) for n in range(20)]
    for stamp, batch in enumerate([rows + rows[:3], rows[5:15]], 1):
        folder = f"{scratch}/source/{stamp}"
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.parquet(folder)
        stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/source/*")
        start_daily_waterings(stream, f"{scratch}/totals", f"{scratch}/checkpoint").awaitTermination()
        assert {tuple(row) for row in daily_waterings_state(spark, f"{scratch}/totals").collect()} == _expected(rows)
        assert spark.read.schema(SCHEMA).parquet(f"{scratch}/totals/waterings").count() == 23
    assert not os.path.exists(f"{scratch}/totals/batches/batch_id=1")
