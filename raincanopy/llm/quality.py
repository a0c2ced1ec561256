"""Text quality by a support vector machine over naive Bayes features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincanopy.llm import wordhash
from raincanopy.llm.training import labelled_sample, logistic_fit

#: At most so many labelled documents of each class are used to fit the model.
TRAINING_ROWS = 6000
#: Size of the hashed feature table, and the longest n-gram of word shapes.
FEATURE_BITS = 18
NGRAM = 3

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[0x61:0x7B] = _SHAPE[0x80:] = ord("a")
_SHAPE[0x41:0x5B] = ord("b")
_SHAPE[0x30:0x3A] = ord("0")
_REPEATED = np.uint64(0xA24BAED4963EE407)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: pairs of the text's number and a place in the feature table.

    Features are words and n-grams of word shapes.  A shape shortens runs of
    small letters, capitals and digits to one sign each, keeps punctuation,
    and notes whether the word repeats the one before it.
    """
    data, offsets = wordhash.data_and_offsets(texts)
    written = wordhash.words_of(data, offsets, wordhash.NOT_SPACE)
    own, text = written.hashes(), written.text
    shape = _SHAPE[data]
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = shape[1:] != shape[:-1]
    new[offsets] = True
    kept = np.concatenate([[0], np.cumsum(new[:-1])])
    shapes = wordhash.words_of(shape[new[:-1]], kept[offsets], wordhash.NOT_SPACE).hashes()
    again = np.flatnonzero((own[1:] == own[:-1]) & (text[1:] == text[:-1])) + 1
    shapes[again] ^= _REPEATED
    found = [(text, own)]
    for length in range(1, NGRAM + 1):
        hashes, at = wordhash.runs(shapes, text, length)
        found.append((text[at], hashes + np.uint64(length)))
    places = np.concatenate([hashes >> np.uint64(64 - FEATURE_BITS) for _, hashes in found]).astype(np.int64)
    pairs = np.unique((np.concatenate([text for text, _ in found]) << FEATURE_BITS) | places)
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


@dataclass
class QualityModel:
    """Feature scales (log-count ratios), their support-vector weights, and the calibration."""

    scale: np.ndarray
    weight: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        found = []
        for block in wordhash.blocks(texts):
            text, place = _features(block)
            scale = self.scale[place]
            size = np.sqrt(np.bincount(text, scale * scale, len(block)))
            found.append(np.bincount(text, scale * self.weight[place], len(block)) / np.maximum(size, 1e-9) + self.bias)
        return np.concatenate(found) if found else np.zeros(0)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance (0 to 1) that each text is of good quality."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.offset, -30, 30)))


def _hinge_weights(rows: list[np.ndarray], scale: np.ndarray, signs: np.ndarray, cost: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Dual coordinate descent for the linear hinge loss.

    A row lists the features of a text, whose values are ``scale`` brought to
    length one; the last weight belongs to a constant feature 1.
    """
    weights, bias = np.zeros(len(scale)), 0.0
    alpha = np.zeros(len(rows))
    size = np.array([max(np.linalg.norm(scale[places]), 1e-9) for places in rows])
    shuffled = np.random.default_rng(1)
    for _ in range(rounds):
        moved = 0.0
        for row in shuffled.permutation(len(rows)):
            places = rows[row]
            values = scale[places] / size[row]
            gradient = signs[row] * (weights[places] @ values + bias) - 1
            new = min(max(alpha[row] - gradient / 2, 0.0), cost[row])
            if (step := new - alpha[row]) != 0.0:
                weights[places] += step * signs[row] * values
                bias += step * signs[row]
                alpha[row] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return np.append(weights, bias)


def fit_quality(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Fit the model on texts with 0/1 labels.

    Each indicator is scaled by the logarithm of the ratio between its
    smoothed counts in the two classes; a linear support vector machine is
    then fitted to the scaled, length-normalised texts, classes weighing the
    same.  A tenth part of the texts, kept out of that, turns margins into
    chances.  With fewer than two classes the score is the share of label 1
    (a half without any labels).
    """
    size = 1 << FEATURE_BITS
    if len(np.unique(labels)) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return QualityModel(np.zeros(size), np.zeros(size), 0.0, 0.0, float(np.log(share / (1 - share))))
    held = np.arange(len(labels)) % 10 == 9
    if len(np.unique(labels[held])) < 2 or len(np.unique(labels[~held])) < 2:
        held[:] = False
    fitted = np.flatnonzero(~held)
    sets: list[np.ndarray] = []
    counts = np.ones((2, size))
    for block in wordhash.blocks(texts):
        text, place = _features(block)
        known = labels[len(sets) : len(sets) + len(block)]
        for value in (0, 1):
            used = (known == value) & ~held[len(sets) : len(sets) + len(block)]
            counts[value] += np.bincount(place[used[text]], minlength=size)
        sets += np.split(place.astype(np.int32), np.searchsorted(text, np.arange(1, len(block))))
    seen = counts.sum(axis=0) > 3  # in two texts at least
    scale = np.where(seen, np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum()), 0.0)
    share = labels[fitted].mean()
    cost = np.where(labels[fitted] == 1, 0.5 / share, 0.5 / (1 - share))
    weights = _hinge_weights([sets[i] for i in fitted], scale, labels[fitted] * 2 - 1, cost)
    model = QualityModel(scale, weights[:-1], float(weights[-1]), 1.0, 0.0)
    at = np.flatnonzero(held) if held.any() else fitted
    slope, offset = logistic_fit(model.margins(texts.take(pa.array(at)))[:, None], labels[at], np.array([4.0, 0.0]), 0.1)
    model.slope, model.offset = float(slope), float(offset)
    return model


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """The chance that a text column's texts are of good quality; a null text counts as an empty one."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.score(texts))

    return score(text)


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", rows: int = TRAINING_ROWS, **columns: str) -> QualityModel:
    """Fit the model on at most ``rows`` labelled documents of each class; texts are its only input."""
    return fit_quality(*labelled_sample(docs, labels, label_col, rows, **columns))
