"""Connected sets of radar cells, across any number of tasks.

Cells are dealt into blocks of the lattice and of time.  Each block labels its
own cells with array operations; labels that touch across a border between
blocks are then united as a graph, whose size is that of the borders.  No set
of cells is ever held by one task, however long or wide it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincanopy.config import LATTICE_COLS
from raincanopy.operators.components import connected_components
from raincanopy.session import new_run_dir, stage

#: Rows and columns of a block.
BLOCK_CELLS = 64
#: A cell at a time is one number: the time slot, then the cell id (at most 810,000).
SLOT = 1 << 20


def place_code(slot: str = "slot", cell: str = "geom_id") -> Column:
    """A cell at a time as one number, ordered by time, row and column."""
    return F.col(slot).cast("long") * SLOT + F.col(cell)


def _neighbours(code: np.ndarray, across_time: bool) -> list[tuple[np.ndarray, int]]:
    """For each direction, which cells have a neighbour there and how far its number is."""
    cell = code % SLOT - 1
    everywhere = np.ones(len(code), bool)
    found = [(cell % LATTICE_COLS != LATTICE_COLS - 1, 1), (everywhere, LATTICE_COLS)]
    return found + [(everywhere, SLOT)] if across_time else found


def label_cells(code: np.ndarray, value: np.ndarray | None, across_time: bool) -> np.ndarray:
    """The smallest member of each cell's connected set.

    ``code`` holds distinct place codes.  With ``value``, only cells of equal
    value are connected.
    """
    order = np.argsort(code)
    code = code[order]
    one, other = [], []
    for has, step in _neighbours(code, across_time):
        at = np.minimum(np.searchsorted(code, code + step), len(code) - 1)
        linked = has & (code[at] == code + step)
        if value is not None:
            linked &= value[order][at] == value[order]
        one.append(np.nonzero(linked)[0])
        other.append(at[linked])
    one, other = np.concatenate(one), np.concatenate(other)
    label = np.arange(len(code))
    while True:
        # Hand the smaller label over every link, to the cells and to the sets they were in, then shorten the ways.
        low = np.minimum(label[one], label[other])
        new = label.copy()
        for ends in (one, other):
            np.minimum.at(new, ends, low)
            np.minimum.at(new, label[ends], low)
        while not np.array_equal(shorter := new[new], new):
            new = shorter
        if np.array_equal(new, label):
            break
        label = new
    found = np.empty(len(code), np.int64)
    found[order] = code[label]
    return found


def connected_cells(cells: DataFrame, across_time: bool = False, equal_values: bool = False, hours: int = 1) -> DataFrame:
    """Add to each cell the smallest place code of its connected set, as ``root``.

    ``cells`` has one row for each ``slot`` (whole number) and ``geom_id``, and
    ``value``.  Cells of one slot are connected when they differ by one in
    either row or column; ``across_time`` also connects a cell with itself in
    the next slot, and ``equal_values`` keeps cells of different values apart.
    ``hours`` is the number of slots in a block.  Other columns stay.
    """
    folder = new_run_dir(cells.sparkSession, "connected_cells")
    row, col = F.floor((F.col("geom_id") - 1) / LATTICE_COLS), (F.col("geom_id") - 1) % LATTICE_COLS
    block = [F.floor(x / size).cast("long") for x, size in ((F.col("slot"), hours), (row, BLOCK_CELLS), (col, BLOCK_CELLS))]
    placed = cells.select("*", place_code().alias("code"), *(x.alias(name) for x, name in zip(block, ("_t", "_r", "_c"), strict=True)))

    def label(table: pa.Table) -> pa.Table:
        code = table.column("code").to_numpy()
        value = table.column("value").to_numpy() if equal_values else None
        return pa.table({"code": code, "label": label_cells(code, value, across_time)})

    labels = placed.select("code", "value", "_t", "_r", "_c").groupBy("_t", "_r", "_c").applyInArrow(label, "code long, label long")
    labelled = stage(placed.drop("_t", "_r", "_c").join(labels, "code"), f"{folder}/labelled")

    # Links over the borders: the last cells of a block against the first ones of the next.
    steps = [(col % BLOCK_CELLS == BLOCK_CELLS - 1) & (col != LATTICE_COLS - 1), row % BLOCK_CELLS == BLOCK_CELLS - 1]
    sizes = [1, LATTICE_COLS]
    if across_time:
        steps.append(F.col("slot") % hours == hours - 1)
        sizes.append(SLOT)
    beyond = F.array_compact(F.array(*(F.when(at_end, F.col("code") + size) for at_end, size in zip(steps, sizes, strict=True))))
    ends = labelled.select(F.explode(beyond).alias("code"), F.col("label").alias("before"), F.col("value").alias("_value"))
    links = ends.join(labelled.select("code", "label", "value"), "code")
    if equal_values:
        links = links.where("value = _value")
    roots = connected_components(links.select("before", "label"), "before", "label")
    joined = labelled.join(roots, F.col("label") == F.col("node"), "left")
    return joined.select(*cells.columns, F.coalesce("root", "label").alias("root"))
