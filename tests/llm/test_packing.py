"""Bucket ends against all possible choices, and batches that lose no token."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from raincanopy.llm.packing import bucket_ends, pack


def _padded(lengths, counts, ends):
    return sum(count * min(end for end in ends if end >= length) for length, count in zip(lengths, counts, strict=True))


@pytest.mark.parametrize("buckets", [1, 2, 3, 5, 20])
def test_ends_need_the_least_padding(buckets):
    pick = random.Random(buckets)
    for _ in range(20):
        lengths = sorted(pick.sample(range(1, 60), pick.randint(1, 8)))
        counts = [pick.randint(1, 9) for _ in lengths]
        choices = [(*some, lengths[-1]) for size in range(min(buckets, len(lengths))) for some in itertools.combinations(lengths[:-1], size)]
        ends = bucket_ends(np.array(lengths), np.array(counts), buckets)
        assert len(ends) <= buckets and ends[-1] == lengths[-1]
        assert _padded(lengths, counts, ends) == min(_padded(lengths, counts, choice) for choice in choices)


def test_every_token_is_in_one_batch(spark, monkeypatch):
    monkeypatch.setattr("raincanopy.llm.packing.SHARE_ROWS", 40)
    pick = random.Random(8)
    rows = [(number, pick.choice((1, 5, 30, 64, 65, 700))) for number in range(300)] + [(7, 5), (7, 5), (None, 9), (500, 0), (501, None)]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens int").selectExpr("*", "'x' as part", "'x' as padded_to")
    packed = pack(docs, max_tokens=64, batch_tokens=256, buckets=4).collect()
    assert sum(row.n_tokens for row in packed) == sum(count or 0 for _, count in rows)
    parts = defaultdict(list)
    for row in packed:
        parts[row.doc_id].append(row)
    for number, count in rows[:300]:
        if number != 7:
            own = sorted(parts[number], key=lambda row: row.part)
            assert [row.first_token for row in own] == list(range(0, count, 64)) and sum(row.n_tokens for row in own) == count
    batches = defaultdict(list)
    for row in packed:
        assert (row.batch_id is None) == (row.n_tokens == 0)
        if row.batch_id:
            assert row.n_tokens <= row.padded_to
            batches[row.batch_id].append(row.padded_to)
    assert all(sum(padded) <= 256 and len(set(padded)) == 1 for padded in batches.values())
    assert {row.doc_id for row in packed if row.batch_id is None} == {500, 501}
    assert len({row.padded_to for row in packed} - {None}) <= 4
    assert pack(docs.limit(0)).count() == 0
