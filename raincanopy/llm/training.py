"""Bounded samples of labelled texts for the classifiers, and their calibration."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[pa.Array, np.ndarray]:
    """Texts with their 0/1 labels: at most ``per_class`` rows of each label, picked by a hash of the id.

    An id that stands in several rows gives one of their texts, the one with
    the smallest hash.  The choice is the same on every run.  Null ids and labels are left out; an
    id with several labels counts with the largest.  A null text is empty.
    """
    ranked = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy(F.col(id_col).alias("_labelled"))
        .agg(F.max(label_col).cast("int").alias("_label"))
        .withColumn("_order", F.xxhash64("_labelled"))
    )
    picked = [ranked.where(F.col("_label") == value).orderBy("_order", "_labelled").limit(per_class) for value in (0, 1)]
    # The sample of labels has at most twice per_class rows of three numbers.
    rows = (
        docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
        .join(F.broadcast(picked[0].unionByName(picked[1])), F.col("_id") == F.col("_labelled"))
        .groupBy("_labelled", "_order", "_label")
        .agg(F.min_by("_text", F.xxhash64("_text")).alias("_text"))
        .orderBy("_order", "_text")
        .select("_text", "_label")
        .toArrow()
    )
    return rows["_text"].cast(pa.large_string()).combine_chunks(), rows["_label"].to_numpy().astype(np.int64)


def logistic_fit(features: np.ndarray, labels: np.ndarray, prior: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression (the last one is the intercept) by Newton steps.

    ``pull`` is the strength with which the weights are held near ``prior``;
    the intercept is free but for a trace that keeps it finite.
    """
    x = np.column_stack([features, np.ones(len(features))])
    hold = np.full(x.shape[1], pull)
    hold[-1] = 1e-3
    weights = prior.astype(float).copy()
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - labels) + hold * (weights - prior)
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag(hold)
        step = np.linalg.solve(bend, slope)
        weights -= step * min(1.0, 4 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights
