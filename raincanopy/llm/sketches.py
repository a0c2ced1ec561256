"""Document fingerprints: threshold-scaled sketches, in SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words in a shingle; one in ``SCALE`` shingle hashes is kept, and the ``LEAST`` smallest in any case.
SHINGLE_WORDS = 5
SCALE = 16
LEAST = 32
_RANGE = 1 << 32
_LIMIT = _RANGE // SCALE


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _trimmed(hashes: Column) -> Column:
    """The part of an array of shingle hashes that a sketch keeps, distinct and ascending."""
    low = F.array_distinct(F.filter(hashes, lambda x: x < _LIMIT))
    some = let(low, lambda low: F.when(F.size(low) >= LEAST, F.sort_array(low)))
    return F.coalesce(some, F.slice(F.sort_array(F.array_distinct(hashes)), 1, LEAST))


def sketch(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text column: an ascending array of 32-bit shingle hashes.

    Every word makes a shingle with the up to four words before it, in small
    letters, so short texts and openings count too.  All hashes below a fixed
    share of the range stay, so the sketch grows with the text and sketches of
    very unequal texts can be compared; of texts with few such hashes the 32
    smallest stay.  Equal texts have equal sketches.  A null text, like one
    without words, has an empty sketch.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda word: word != "")

    def hashes(words: Column) -> Column:
        def shingle(word: Column, at: Column) -> Column:
            # Places before the first word are null, which a hash passes over.
            return F.shiftrightunsigned(F.xxhash64(*(F.get(words, at - back) for back in range(shingle_words - 1, 0, -1)), word), 32)

        return F.transform(words, shingle)

    return let(let(words, hashes), _trimmed)


def merge_sketches(one: Column, other: Column) -> Column:
    """The sketch of two texts' shingles together, from their sketches."""
    return let(F.concat(one, other), _trimmed)


def _complete_to(kept: Column) -> Column:
    """The hash up to which a sketch holds all hashes of its text."""
    return F.when(F.size(kept) < LEAST, _RANGE).otherwise(F.greatest(F.lit(_LIMIT - 1), F.element_at(kept, -1)))


def _shared(one: Column, other: Column, measure: Callable[[Column, Column, Column], Column]) -> Column:
    """``measure`` of the two sets and their overlap, over the hashes that both sketches would hold."""
    both = F.struct(one.alias("a"), other.alias("b"), F.least(_complete_to(one), _complete_to(other)).alias("to"))
    cut = let(both, lambda x: F.struct(F.filter(x["a"], lambda h: h <= x["to"]).alias("a"), F.filter(x["b"], lambda h: h <= x["to"]).alias("b")))
    return let(cut, lambda x: measure(F.size(x["a"]), F.size(x["b"]), F.size(F.array_intersect(x["a"], x["b"]))))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of all shingles of two texts that both have (0 to 1); 1 if both are empty."""
    return _shared(one, other, lambda a, b, both: F.when(a + b == 0, 1.0).otherwise(both / (a + b - both)))


def containment(one: Column, other: Column) -> Column:
    """Estimated share of the first text's shingles that the second has (0 to 1); an empty text is contained in any."""
    return _shared(one, other, lambda a, b, both: F.when(a == 0, 1.0).otherwise(both / a))


def sketch_text(kept: Column) -> Column:
    """A sketch as a string of 8 hexadecimal digits for each hash."""
    return F.array_join(F.transform(kept, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")
