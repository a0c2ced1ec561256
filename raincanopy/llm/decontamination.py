"""Benchmark questions inside documents, also with other numbers, names and units."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from raincanopy.llm import wordhash
from raincanopy.session import new_run_dir, stage

#: Words in a window, how many of them may be placeholders, and the share of a question's windows that make a leak.
WINDOW = 5
MAX_SLOTS = 2
MIN_SHARE = 0.8
#: Words that count as a unit if they follow a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms tonne tonnes ounce ounces pound pounds "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees watt watts volt volts kmh mph"
).split()
#: Bits of the table that tells which windows can't belong to any question: 2 MB, whatever the number of questions.
TABLE_BITS = 24

_NUMBER, _NAME, _UNIT = (np.uint64(wordhash.word_hash(f"<{kind}>")) for kind in ("number", "name", "unit"))
_UNIT_HASHES = wordhash.HashSet(np.array([wordhash.word_hash(unit) for unit in UNITS], np.uint64))
_DIGIT = wordhash.byte_class((0x30, 0x39))
_CAPITAL = wordhash.byte_class((0x41, 0x5A))
_SMALL = wordhash.byte_class((0x61, 0x7A), (0x80, 0xFF))
_INSIDE_SENTENCE = wordhash.LETTERS_AND_DIGITS | wordhash.byte_class((0x2C, 0x2C))

_FOUND = ArrayType(
    StructType(
        [StructField("window", LongType()), StructField("place", IntegerType()), StructField("slot", LongType()), StructField("other", LongType())]
    )
)


def _canonical(words: wordhash.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes with typed placeholders for quantities, the words' own hashes, which are quantities, which are names, and the words' texts.

    Quantities are numbers (``1,234.5`` is one) and the units after them.
    Names are the capitalised words inside a sentence (1), and those that open
    a sentence but stand capitalised inside another one of the same text (2).
    """
    data, start, own, text = words.data, words.start, words.hashes(), words.text
    before = np.where(start > words.offsets[text], data[start - 1], 0x0A)
    further = np.where(start - 1 > words.offsets[text], data[start - 2], 0x0A)
    number = _DIGIT[data[start]]
    after_number = np.zeros(len(start), bool)
    after_number[1:] = number[:-1] & (text[1:] == text[:-1])
    joined = number & after_number & ((before == 0x2C) | (before == 0x2E)) & _DIGIT[further]
    second = data[np.minimum(start + 1, len(data) - 1)] if len(data) else data
    capital = _CAPITAL[data[start]] | ((data[start] == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    capital &= _SMALL[second] & (words.end - start > 1)
    name = (capital & (before == 0x20) & _INSIDE_SENTENCE[further]).astype(np.int8)
    in_text = own + wordhash.mixed(text)
    opening = np.flatnonzero(capital & (name == 0))
    name[opening[np.isin(in_text[opening], in_text[name == 1])]] = 2
    unit = np.zeros(len(start), bool)
    unit[_UNIT_HASHES.find(own)[0]] = True
    unit &= after_number
    kept = np.flatnonzero(~joined)
    # A number's value is the whole number, with all groups of digits.
    last = np.append(kept[1:], len(start))[: len(kept)] - 1
    grouped = last > kept
    own[kept[grouped]] = replace(words, start=start[kept[grouped]], end=words.end[last[grouped]]).hashes()
    shown = np.where(number, _NUMBER, np.where(unit, _UNIT, own))
    return shown[kept], own[kept], (number | unit)[kept], np.where(number | unit, 0, name)[kept], text[kept]


def _windows(texts: pa.Array, table: np.ndarray | None, lengths: tuple[int, ...], readings: tuple[int, ...]) -> pa.Array:
    """The windows of each text, or those that ``table`` knows, with their place and what fills their placeholders.

    Each of the ``readings`` gives windows of its own: 0 takes names for
    words like any other, 1 puts placeholders for names inside sentences, and
    2 for those that open one too.  Windows that a reading shares with the
    one before it are given once.  All runs of as many words as ``lengths``
    names are added, with their real values.
    """
    words = wordhash.find_words(texts)
    if not len(words.start):
        return pa.array([[]] * len(texts), pa.list_(_struct()))
    shown, own, quantity, name, text = _canonical(words)
    parts = []
    for number, reading in enumerate(readings):
        named = (name > 0) & (name <= reading)
        slot = quantity | named
        found, at = wordhash.runs(np.where(named, _NAME, shown), text, WINDOW)
        usable = _among(slot, at) <= MAX_SLOTS
        if number:
            usable &= _among(named & (name > readings[number - 1]), at) > 0
        found, at = _known(table, found[usable], at[usable])
        parts.append((found, at, *_fillers(own, slot, at)))
    for length in lengths:
        found, at = _known(table, *_whole_runs(own, text, length))
        parts.append((found, at, *np.zeros((2, len(at)), np.uint64)))
    hashes, at, *slots = (np.concatenate(part) for part in zip(*parts, strict=True))
    order = np.argsort(at, kind="stable")
    hashes, at, *slots = (part[order] for part in (hashes, at, *slots))
    opening = np.searchsorted(text, np.arange(len(texts)))
    found = pa.StructArray.from_arrays(
        [pa.array(hashes.view(np.int64)), pa.array((at - opening[text[at]]).astype(np.int32)), *(pa.array(x.view(np.int64)) for x in slots)],
        ["window", "place", "slot", "other"],
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[at], np.arange(len(texts) + 1)), pa.int32()), found)


def _among(marked: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many words of each window are marked."""
    before = np.concatenate([[0], np.cumsum(marked)])
    return before[at + WINDOW] - before[at]


def _fillers(own: np.ndarray, slot: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The words that fill the first and the second placeholder of each window, or 0."""
    slots = np.zeros((2, len(at)), np.uint64)
    for step in range(WINDOW):
        filler = slot[at + step]
        second = filler & (slots[0] != 0)
        slots[1][second] = own[at + step][second]
        first = filler & ~second
        slots[0][first] = own[at + step][first]
    return slots


def _known(table: np.ndarray | None, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes that ``table`` knows, with their places; all of them without a table."""
    if table is None:
        return hashes, at
    known = (table[(hashes >> np.uint64(6)) & np.uint64(len(table) - 1)] >> (hashes & np.uint64(63))) & np.uint64(1)
    return hashes[known == 1], at[known == 1]


def _whole_runs(own: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each ``length`` consecutive words of one text, and the first word of each run."""
    at = np.arange(max(0, len(own) - length + 1))
    at = at[text[at] == text[at + length - 1]]
    return wordhash.spans(own, at, at + length), at


@F.arrow_udf(StructType([StructField("window", LongType()), StructField("words", IntegerType())]))
def _whole_question(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A hash of all words of a text with their real values, and the number of words."""
    for batch in batches:
        words = wordhash.find_words(batch)
        _, own, *_, text = _canonical(words)
        border = np.searchsorted(text, np.arange(len(batch) + 1))
        hashes = wordhash.spans(own, border[:-1], border[1:])
        yield pa.StructArray.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.diff(border).astype(np.int32))], ["window", "words"])


def _struct() -> pa.DataType:
    return pa.struct([("window", pa.int64()), ("place", pa.int32()), ("slot", pa.int64()), ("other", pa.int64())])


def _find_windows(table: np.ndarray | None = None, lengths: tuple[int, ...] = (), readings: tuple[int, ...] = (0, 1, 2)):
    @F.arrow_udf(_FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_windows(texts, table, lengths, readings) for texts in wordhash.blocks(batch)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(_struct()))

    return find


def _known_windows(windows: DataFrame) -> np.ndarray:
    """A table of 2**24 bits with one set for each window; at most 2**18 numbers reach the driver."""
    place = F.shiftrightunsigned("window", 6).bitwiseAND((1 << (TABLE_BITS - 6)) - 1)
    bit = F.expr("shiftleft(1L, cast(window & 63 as int))")
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    for row in windows.groupBy(place.alias("place")).agg(F.bit_or(bit).alias("bits")).toLocalIterator():
        table[row.place] = row.bits & (1 << 64) - 1
    return table


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_share: float = MIN_SHARE,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    question_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark question that it contains.

    Texts are canonicalised first: numbers, units after numbers and names
    become typed placeholders.  Every question gives two templates, one with
    its names and one with placeholders for them: the first finds copies in
    capitals or small letters, in which names can't be told from other words,
    the second those with other names.  Every window of five words of every
    document is joined with the windows of all templates.  Matches are gathered by
    alignment (position in the document minus position in the question); an
    alignment counts if its template's placeholders are filled consistently, that is if
    equal values in the question have equal values in the document.  A
    question has leaked if its counting alignments cover ``min_share`` of a
    template's windows, whatever numbers, names and units were put in.

    Windows with more than two placeholders say too little and are left out.
    A question with so few others that one missing window would hide it is
    also searched as a whole, word for word with its real values.  So a plain
    copy of any question is found, however short; only questions without a
    word (empty ones and nulls) never match.

    Returns ``doc_id, item_id, share, same_values, text_hash``, one row for
    each document row and question; ``same_values`` tells a plain copy from a
    re-parameterised one, and ``text_hash`` (of the id and the text) finds the
    document row again.  Repeated questions are matched each by its own id.
    """
    folder = new_run_dir(docs.sparkSession, "leaks")
    # A question without names has equal templates, of which one is enough.
    templates = F.array_distinct(F.array(*(_find_windows(readings=(reading,))(F.col(question_col)) for reading in (0, 2))))
    # A whole question stands at the place minus its number of words.
    whole = F.struct("whole.window", (-F.col("whole.words")).alias("place"), F.lit(0).cast("long").alias("slot"), F.lit(0).cast("long").alias("other"))
    needs_whole = (F.col("whole.words") > 0) & (F.col("windows") - 1 < F.col("windows") * min_share)
    questions = stage(
        benchmark.select(
            F.monotonically_increasing_id().alias("question"),
            F.col(item_col).alias("item_id"),
            templates.alias("templates"),
            _whole_question(F.col(question_col)).alias("whole"),
        )
        .select("question", "item_id", "whole", F.posexplode("templates").alias("template", "found"))
        .withColumn("windows", F.size("found"))
        .withColumn("found", F.when(needs_whole, F.concat("found", F.array(whole))).otherwise(F.col("found")))
        .select("question", "template", "item_id", "windows", F.explode("found").alias("found"))
        .select("question", "template", "item_id", "windows", "found.window", *(F.col(f"found.{x}").alias(f"item_{x}") for x in ("place", "slot", "other"))),
        f"{folder}/questions",
    )
    lengths = tuple(-row.item_place for row in questions.where("item_place < 0").select("item_place").distinct().collect())
    found = (
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("doc_id"),
            F.xxhash64(id_col, text_col).alias("text_hash"),
            _find_windows(_known_windows(questions), lengths)(F.col(text_col)).alias("found"),
        )
        .select("row", "doc_id", "text_hash", F.explode("found").alias("found"))
        .select("row", "doc_id", "text_hash", "found.*")
    )
    fills = F.array(*(F.struct(F.col(f"item_{x}").alias("asked"), F.col(x).alias("given")) for x in ("slot", "other")))
    aligned = (
        found.join(questions, "window")
        .groupBy("row", "question", "template", F.when(F.col("item_place") >= 0, F.col("place") - F.col("item_place")).alias("alignment"))
        .agg(
            *(F.first(x).alias(x) for x in ("doc_id", "text_hash", "item_id", "windows")),
            F.collect_set("item_place").alias("places"),
            F.array_distinct(F.flatten(F.collect_set(fills))).alias("fills"),
        )
        .where(F.size("fills") == F.size(F.array_distinct(F.transform("fills", lambda x: x["asked"]))))
    )
    return (
        aligned.groupBy("row", "question", "template")
        .agg(
            *(F.first(x).alias(x) for x in ("doc_id", "text_hash", "item_id", "windows")),
            F.array_distinct(F.flatten(F.collect_set("places"))).alias("places"),
            F.min(F.forall("fills", lambda x: x["asked"] == x["given"])).alias("same_values"),
        )
        .withColumn("share", F.when(F.exists("places", lambda place: place < 0), 1.0).otherwise(F.size("places") / F.col("windows")))
        .where(F.col("share") >= min_share)
        .groupBy("row", "question")
        .agg(*(F.first(x).alias(x) for x in ("doc_id", "item_id", "text_hash")), F.max("share").alias("share"), F.min("same_values").alias("same_values"))
        .select("doc_id", "item_id", "share", "same_values", "text_hash")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rows that contain a benchmark question; all columns are kept."""
    leaks = find_leaks(docs, benchmark, id_col=id_col, text_col=text_col, **options).select(F.col("text_hash").alias("_leaked")).distinct()
    leaks = stage(leaks, f"{new_run_dir(docs.sparkSession, 'leaked')}/rows")
    return docs.join(leaks, F.xxhash64(docs[id_col], docs[text_col]) == leaks["_leaked"], "left_anti")
