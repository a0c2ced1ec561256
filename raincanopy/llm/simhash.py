"""Near-duplicate texts by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincanopy.llm.components import connected_components
from raincanopy.session import new_run_dir, stage

#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Fingerprints in one tile; a pair of tiles is compared in one piece.
TILE = 2048
#: Tiles of one cell that meet the same visitors in one task.
TILES_PER_PART = 16
#: Parts of a fingerprint whose set bits are counted one by one.
PARTS = 4
_PART_BITS = 64 // PARTS


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: a bit is set if more than half of the shingle hashes set it."""
    words = text.lower().split()  # of bytes: ASCII capitals and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    count = max(1, len(words) - shingle_words + 1)
    spans = zip((ends - lengths)[:count].tolist(), ends[-count:].tolist(), strict=True)
    hashed = (xxhash.xxh64_intdigest(joined[start:end], SEED) for start, end in spans)
    ones = np.zeros(64, np.int64)
    while len(some := np.fromiter(itertools.islice(hashed, 1 << 16), np.uint64)):
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a long; a null text is an empty one, with fingerprint 0."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(text or b"", shingle_words) for text in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return prints(text)


def _local_roots(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of two tiles with a link between the tiles, each with the smallest of its local group."""
    rows, columns = [], []
    strip = max(1, (1 << 20) // max(1, len(right)))
    for at in range(0, len(left), strip):
        near = np.bitwise_count(left[at : at + strip, None] ^ right[None, :]) <= radius
        row, column = np.nonzero(near)
        rows.append(row + at)
        columns.append(column)
    a, b = left[np.concatenate(rows)].view(np.int64), right[np.concatenate(columns)].view(np.int64)
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        lowest = np.minimum(root[a], root[b])
        lower = root.copy()
        np.minimum.at(lower, a, lowest)
        np.minimum.at(lower, b, lowest)
        lower = lower[lower]
        if np.array_equal(lower, root):
            break
        root = lower
    own = root != np.arange(len(nodes))
    return nodes[own], nodes[root[own]]


def _compare_tiles(radius: int):
    @F.arrow_udf("array<struct<a: long, b: long>>")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        ends, a, b = [0], [], []
        for one, other in zip(left, right, strict=True):
            nodes, roots = _local_roots(*(x.values.to_numpy().view(np.uint64) for x in (one, other)), radius)
            a.append(nodes)
            b.append(roots)
            ends.append(ends[-1] + len(nodes))
        links = pa.StructArray.from_arrays([pa.array(np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64)) for x in (a, b)], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links)

    return compare


def near_fingerprints(prints: DataFrame, fingerprint: str, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within ``max_bits`` of each other.

    The comparison is exact.  Two fingerprints within the radius differ by no
    more than the radius in the number of set bits, in total and summed over
    the parts of a fingerprint.  So they are laid out in tiles by the bit
    counts of their four parts, and only tiles whose counts lie within the
    radius meet; those are compared by exclusive-or and bit counts.  Crowded
    counts make several tiles of at most about ``TILE`` fingerprints; the
    tiles that visit them are dealt out over parts, one for each
    ``TILES_PER_PART`` of them, so all pairs of a crowded cell spread over
    tasks.  Of the links inside a pair of tiles, as many are
    returned as it takes to keep linked fingerprints connected, so a dense
    group of copies gives links in proportion to its size.
    """
    base = 32  # of the digits that hold a part's count; leaves room for counts beyond either end
    digits = [F.bit_count(F.shiftrightunsigned(fingerprint, part * _PART_BITS).bitwiseAND((1 << _PART_BITS) - 1)) for part in range(PARTS)]
    cell = sum(((digit + max_bits) * base**part for part, digit in enumerate(digits)), F.lit(0)).cast("long")
    laid = prints.select(F.col(fingerprint).alias("print"), cell.alias("cell"))
    # At most 17**4 rows, whatever the number of fingerprints.
    crowds = F.broadcast(laid.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("tiles")))
    tiles = (
        laid.join(crowds, "cell")
        .groupBy("cell", F.pmod(F.xxhash64("print"), F.col("tiles")).alias("tile"))
        .agg(F.collect_list("print").alias("prints"))
    )
    steps = [
        sum(step * base**part for part, step in enumerate(steps))
        for steps in itertools.product(range(-max_bits, max_bits + 1), repeat=PARTS)
        if sum(map(abs, steps)) <= max_bits
    ]
    visits = F.array(*(F.lit(step).cast("long") for step in sorted(steps) if step >= 0))
    parts = crowds.select("cell", F.ceil(F.col("tiles") / TILES_PER_PART).alias("parts"))
    visitors = (
        tiles.select(F.col("cell").alias("home"), F.col("tile").alias("other"), F.col("prints").alias("others"), F.explode(visits).alias("step"))
        .withColumn("cell", F.col("home") + F.col("step"))
        .join(F.broadcast(parts), "cell")
        .withColumn("part", F.pmod(F.xxhash64("home", "other"), "parts"))
    )
    homes = tiles.join(F.broadcast(parts), "cell").select("cell", "tile", "prints", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    pairs = homes.join(visitors, ["cell", "part"]).where((F.col("step") > 0) | (F.col("tile") <= F.col("other")))
    return pairs.select(F.explode(_compare_tiles(max_bits)("prints", "others")).alias("link")).select("link.a", "link.b")


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The fingerprint and near-duplicate group of every text.

    Texts are linked if their fingerprints differ in at most ``max_bits``
    bits; a group holds all texts that a chain of links connects.  One row
    comes out for each row of ``docs``, repeated or not: ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits), ``component_id`` (the smallest id
    in the group; null only if no text of the group has one), ``group`` (a number
    that only this group has, even if ids repeat) and ``text_hash`` (of the id
    and the text, to find the row again).  A null text counts as an
    empty one; texts without words share the fingerprint zero.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "simhash")
    prints = stage(
        docs.select(
            F.col(id_col).alias("doc_id"),
            simhash(F.col(text_col), shingle_words).alias("print"),
            F.xxhash64(id_col, text_col).alias("text_hash"),
        ),
        f"{folder}/prints",
    )
    distinct = stage(prints.groupBy("print").agg(F.min("doc_id").alias("lowest")), f"{folder}/distinct")
    roots = connected_components(near_fingerprints(distinct, "print", max_bits), "a", "b")
    grouped = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    lowest = grouped.groupBy("root").agg(F.min("lowest").alias("component_id"))
    groups = stage(grouped.join(lowest, "root").select("print", "root", "component_id"), f"{folder}/groups")
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", F.col("root").alias("group"), "text_hash"
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group, the one with the smallest id.

    All columns of ``docs`` are kept.  Of rows with the same id and text one
    stays; rows without an id come last in their group.
    """
    groups = simhash_components(docs, id_col=id_col, text_col=text_col, **options)
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"))
    kept = first.select(F.col("first.text_hash").alias("kept_hash"))
    mark, repeat = _unused(docs, "text_hash"), _unused(docs, "repeat")
    marked = docs.withColumn(mark, F.xxhash64(id_col, text_col))
    return (
        marked.join(kept, marked[mark] == kept["kept_hash"], "left_semi")
        .withColumn(repeat, F.row_number().over(Window.partitionBy(mark).orderBy(mark)))
        .where(F.col(repeat) == 1)
        .drop(mark, repeat)
    )


def _unused(docs: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as make it new to ``docs``."""
    while name in docs.columns:
        name = "_" + name
    return name
