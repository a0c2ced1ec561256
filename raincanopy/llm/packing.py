"""Token batches with little padding, from optimal length buckets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincanopy.session import new_run_dir, stage

#: Longest sequence, tokens of a batch with its padding, and number of buckets.
MAX_TOKENS = 2048
BATCH_TOKENS = 1 << 16
BUCKETS = 12
#: Sequences that one task numbers; larger buckets are split into shares.
SHARE_ROWS = 50_000


def bucket_ends(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` buckets that together need the least padding.

    ``lengths`` are distinct and ascending, ``counts`` says how many sequences
    have each.  Dynamic programming over the histogram: the best split of the
    first ``j`` lengths into ``k`` buckets is the best split of the first
    ``i`` into ``k - 1``, plus one bucket that pads all others to length ``j``.
    """
    size = len(lengths)
    if not size:
        return []
    before = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    best = before[1:] * lengths  # one bucket
    starts = [np.zeros(size, np.int64)]
    for _ in range(min(buckets, size) - 1):
        fewer, best, start = np.concatenate([[0.0], best]), best.copy(), starts[-1].copy()
        for last in range(1, size):
            ways = fewer[1 : last + 1] + (before[last + 1] - before[1 : last + 1]) * lengths[last]
            start[last] = ways.argmin() + 1
            best[last] = ways[start[last] - 1]
        starts.append(start)
    ends, last = [], size - 1
    for start in reversed(starts):
        ends.append(int(lengths[last]))
        last = int(start[last]) - 1
        if last < 0:
            break
    return ends[::-1]


def pack(
    docs: DataFrame,
    tokens_col: str = "n_tokens",
    id_col: str = "doc_id",
    max_tokens: int = MAX_TOKENS,
    batch_tokens: int = BATCH_TOKENS,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Assign every token of every document to a batch of similar lengths.

    Documents longer than ``max_tokens`` are cut into sequences of that
    length and a rest.  The histogram of all sequence lengths (at most
    ``max_tokens`` rows, counted by Spark over the whole table) decides the
    bucket ends that need the least padding.  Inside a bucket every batch
    holds as many sequences as fit ``batch_tokens`` when padded to the
    bucket's end; only the last batch of each share of a bucket can be smaller.

    Returns one row per sequence: ``doc_id``, ``part`` and ``first_token``
    (both from 0), ``n_tokens``, ``padded_to`` and ``batch_id`` (a string).
    Repeated ids keep a row each.  A document with no tokens (or a null count)
    has nothing to train on; it keeps one row with 0 tokens and no batch.
    """
    if batch_tokens < max_tokens:
        raise ValueError("a batch must hold the longest sequence")
    total = F.greatest(F.coalesce(F.col(tokens_col), F.lit(0)), F.lit(0)).cast("long")
    parts = F.greatest(F.ceil(F.col("total") / max_tokens), F.lit(1)).cast("int")
    sequences = (
        docs.select(F.col(id_col).alias("doc_id"), total.alias("total"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("first_token", F.col("part").cast("long") * max_tokens)
        .withColumn("n_tokens", F.least(F.col("total") - F.col("first_token"), F.lit(max_tokens)))
        .drop("total")
    )
    sequences = stage(sequences, f"{new_run_dir(docs.sparkSession, 'packing')}/sequences")
    histogram = sequences.groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    lengths, counts = histogram["n_tokens"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    ends = [0, *bucket_ends(lengths[lengths > 0], counts[lengths > 0], buckets)]
    padded_to, shares = F.lit(None).cast("long"), F.lit(1)
    for below, end in reversed(list(zip([-1, *ends], ends))):
        held = int(counts[(lengths <= end) & (lengths > below)].sum())
        padded_to = F.when(F.col("n_tokens") <= end, end).otherwise(padded_to)
        shares = F.when(F.col("n_tokens") <= end, -(-held // SHARE_ROWS)).otherwise(shares)
    laid = sequences.withColumn("padded_to", padded_to).withColumn(
        "share", F.pmod(F.xxhash64("doc_id", "part"), F.greatest(shares, F.lit(1)))
    )
    order = Window.partitionBy("padded_to", "share").orderBy(F.xxhash64("part", "doc_id"), "doc_id", "part")
    batch = F.floor((F.row_number().over(order) - 1) / F.floor(F.lit(batch_tokens) / F.col("padded_to")))
    return laid.withColumn("batch_id", F.concat_ws("-", "padded_to", "share", batch)).select(
        "doc_id", "part", "first_token", "n_tokens", F.nullif("padded_to", F.lit(0)).alias("padded_to"), F.when(F.col("n_tokens") > 0, F.col("batch_id")).alias("batch_id")
    )
