"""Sketches against the exact overlap of word shingles."""

import random

import pytest
from pyspark.sql import functions as F

from raincanopy.llm.sketches import LEAST, SCALE, containment, likeness, merge_sketches, sketch, sketch_text


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[max(0, at - 4) : at + 1]) for at in range(len(words))}


def _pairs():
    pick = random.Random(4)
    word = lambda: f"w{pick.randrange(10**6)}"
    pairs = [(None, None), ("", "a"), ("A b  c", "a\nb c"), ("one", "two"), ("one two three four five six", "one two three nine"), ("", "")]
    for size in (30, 400, 3000, 20_000):
        for kept in (0.0, 0.2, 0.5, 0.9, 1.0):
            own = [word() for _ in range(size)]
            pairs.append((" ".join(own), " ".join([*own[: int(size * kept)], *(word() for _ in range(size // 3))])))
    return pairs


def test_estimates_are_near_the_truth(spark):
    pairs = _pairs()
    frame = spark.createDataFrame([(n, *pair) for n, pair in enumerate(pairs)], "n long, a string, b string")
    frame = frame.select("n", sketch("a").alias("a"), sketch("b").alias("b"))
    rows = frame.select("n", likeness(F.col("a"), F.col("b")), containment(F.col("a"), F.col("b")), F.size("a")).collect()
    for number, like, inside, size in rows:
        a, b = map(_shingles, pairs[number])
        exact = len(a | b) < LEAST
        assert like == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=1e-9 if exact else 0.25)
        assert inside == pytest.approx(len(a & b) / len(a) if a else 1.0, abs=1e-9 if exact else 0.3)
        assert size >= min(len(a), LEAST) and size <= LEAST + 1.5 * len(a) / SCALE


def test_merged_sketches_are_those_of_all_shingles(spark):
    """A sketch of two texts' shingles is made from two sketches; the text of both, far apart, shows what it must be."""
    pick = random.Random(9)
    one, other = (" ".join(f"{side}{pick.randrange(10**6)}" for _ in range(900)) for side in "ab")
    row = (
        spark.createDataFrame([(one, other)], "a string, b string")
        .select(merge_sketches(sketch("a"), sketch("b")).alias("merged"), sketch(F.concat_ws(" ", "a", "b")).alias("joined"))
        .first()
    )
    # Only the shingles across the seam, and the openings of the second text, can differ.
    assert len(set(row.merged) ^ set(row.joined)) <= 8
    assert row.merged == sorted(set(row.merged))


def test_equal_texts_have_equal_fingerprints(spark):
    text = "rain on the leaves " * 50
    rows = spark.createDataFrame([(text,), (text,), (None,)], "t string").select(sketch_text(sketch("t")).alias("f")).collect()
    assert rows[0].f == rows[1].f != "" and rows[2].f == ""
