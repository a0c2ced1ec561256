"""Alignment of two tokenizers over a corpus: which of their tokens end together, and how often.

Every text is encoded by both tokenizers.  Where a token of each ends at the
same byte, the tokens since the last such place form a group, and the two
tokens that end there are linked.  An inverted index holds, for each pair of
linked tokens, the documents with it as compressed bitmaps.  The index gives
the corpus-wide counts of all pairs and carries them back to the documents.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincanopy.llm.tokens import RANKS_PATTERN
from raincanopy.session import new_run_dir, stage

#: Documents and links at which a block of the index is closed; a bitmap has one bit for each document of its block.
BLOCK_DOCS = 2048
BLOCK_LINKS = 1 << 21
#: Characters and documents encoded together, and characters of chunks that a task remembers.
SLICE_CHARS = 1 << 21
SLICE_DOCS = 256
KNOWN_CHARS = 1 << 22
#: Where both tokenizers end a token: at a blank after a visible character.
CUT = re.compile(r"(?<=[!-~\w])(?= )")
WORDS = BLOCK_DOCS // 64
#: Above the ids of any vocabulary, so that a pair of ids and a place in a block fit one long.
MOST_TOKENS = 1 << 26
#: What follows a token where groups are written: more of its kind, the other kind, another group, another chunk.
AFTER = ",|;\n"

INDEX_SCHEMA = (
    "kind string, block long, place int, id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "a int, b int, plane int, documents binary, n_set long"
)


@lru_cache(maxsize=2)
def _byte_level(model: str) -> tuple:
    """An encoder for a byte-level vocabulary and the bytes of each of its tokens."""
    import tiktoken

    # Byte-level vocabularies write printable bytes as they are and the others as the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    alphabet = {chr(byte): byte for byte in plain} | {chr(256 + place): byte for place, byte in enumerate(others)}
    stored = json.loads(model)
    special = {token["id"] for token in stored["added_tokens"]}
    entries = stored["model"]["vocab"]
    merged = [entries["".join(merge if isinstance(merge, list) else merge.split(" "))] for merge in stored["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the merges of a byte-level vocabulary must come in the order of their ids")
    tokens = [b""] * (max(entries.values()) + 1)
    for entry, number in entries.items():
        if number not in special:
            tokens[number] = bytes(alphabet[c] for c in entry)
    ranks = {token: number for number, token in enumerate(tokens) if token}
    return tiktoken.Encoding("bytes", pat_str=RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={}), tokens


@lru_cache(maxsize=2)
def _piece_level(model: bytes) -> tuple:
    """A sentencepiece tokenizer, the bytes of its pieces, and whether texts can be cut before blanks."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(number) for number in range(processor.get_piece_size())]
    known = [
        bytes([int(piece[3:5], 16)]) if processor.is_byte(number) else piece.replace("▁", " ").encode()
        for number, piece in enumerate(pieces)
    ]
    return processor, known, not any(re.search("[^▁]▁", piece) for piece in pieces)


class _Chunks:
    """Chunks of text that a task has met, with their groups and links; equal chunks are encoded once."""

    def __init__(self, a_model: str, b_model: bytes):
        self.a, self.a_bytes = _byte_level(a_model)
        self.b, self.b_bytes, self.cuttable = _piece_level(b_model)
        self.a_size, self.b_size = (np.array([len(token) for token in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        self.written = [f"{number}{after}" for number in range(max(len(self.a_size), len(self.b_size))) for after in AFTER]
        # A letter before each chunk stands in for the text before it, so that blanks at the start stay as they are.
        self.lead = len(self.b.encode("a"))
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = array("q")  # tokens of either kind and links of each chunk; -1 where the bytes aren't those of the text
        self.links = array("q")
        self.starts = array("q")
        self.chars = 0

    def cut(self, text: str) -> list[str]:
        return CUT.split(" " + text) if self.cuttable else [" " + text]

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks that aren't known yet."""
        a = list(map(self.a.encode_ordinary, chunks))
        b = [found[self.lead :] for found in self.b.encode(["a" + chunk for chunk in chunks], num_threads=1)]
        if not self._spelled(chunks, a, b):
            right = [self._spelled([chunk], [x], [y]) for chunk, x, y in zip(chunks, a, b, strict=True)]
            for chunk in [chunk for chunk, ok in zip(chunks, right, strict=True) if not ok]:
                self._keep([chunk], [""], [[-1, -1, 0]], [])
            chunks, a, b = (list(compress(x, right)) for x in (chunks, a, b))
        if chunks:
            self._keep(chunks, *self._align(a, b))

    def _spelled(self, chunks: list[str], a: list[list[int]], b: list[list[int]]) -> bool:
        """Whether the tokens of both kinds give back the chunks."""
        text = "".join(chunks).encode()
        return all(
            b"".join(map(tokens.__getitem__, chain.from_iterable(ids))) == text for tokens, ids in ((self.a_bytes, a), (self.b_bytes, b))
        )

    def _keep(self, chunks: list[str], groups: list[str], counts: list[list[int]], links: list[int]) -> None:
        self.places.update(zip(chunks, range(len(self.groups), len(self.groups) + len(chunks)), strict=True))
        self.groups.extend(groups)
        start = len(self.links)
        for count in counts:
            self.starts.append(start)
            self.counts.extend(count)
            start += count[2]
        self.links.extend(links)
        self.chars += sum(map(len, chunks))

    def _align(self, a: list[list[int]], b: list[list[int]]) -> tuple[list[str], list[list[int]], list[int]]:
        """The written groups, the counts and the links of chunks, from the tokens of all of them in a row."""
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b))
        a, b = (np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in ((a, n_a), (b, n_b)))
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        a_last, b_last = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
        a_at, b_at = np.nonzero(a_last)[0], np.nonzero(b_last)[0]
        group_ends = np.searchsorted(a_at, np.cumsum(n_a))
        # A group is written as its tokens of the first kind and then those of the second.
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        after = 2 * b_last
        after[np.cumsum(n_b) - 1] = 3
        row = np.empty(len(a) + len(b), np.int64)
        row[np.arange(len(a)) + np.concatenate(([0], b_at + 1))[a_group]] = a * len(AFTER) + a_last
        row[np.arange(len(b)) + a_at[b_group] + 1] = b * len(AFTER) + after
        groups = "".join(map(self.written.__getitem__, row.tolist())).split("\n")[:-1]
        counts = np.stack((n_a, n_b, np.diff(group_ends, prepend=0)), axis=1)
        return groups, counts.tolist(), (a[a_at] * MOST_TOKENS + b[b_at]).tolist()


class _Block:
    """Documents of one block of the index and the links found in them."""

    def __init__(self, number: int):
        self.number = number
        self.rows: list[tuple] = []
        self.pairs: list[np.ndarray] = []
        self.docs: list[np.ndarray] = []
        self.n_links = 0

    def add(self, ids: list, texts: list[str | None], chunks: _Chunks, as_digest: bool) -> None:
        """Encode some documents; a text whose tokens don't spell it out has none."""
        cuts = [chunks.cut(text) if text else [] for text in texts]
        flat = [chunk for cut in cuts for chunk in cut]
        new = set(flat).difference(chunks.places)
        if new:
            chunks.learn(sorted(new))
        row = list(map(chunks.places.__getitem__, flat))
        at = np.array(row, np.int64)
        counts = np.frombuffer(chunks.counts, np.int64).reshape(-1, 3)[at]
        doc = np.repeat(np.arange(len(texts)), [len(cut) for cut in cuts])
        spelled = np.ones(len(texts), bool)
        spelled[doc[counts[:, 0] < 0]] = False
        at, doc, counts = at[spelled[doc]], doc[spelled[doc]], counts[spelled[doc]]
        sums = np.zeros((len(texts), 3), np.int64)
        np.add.at(sums, doc, counts)

        starts = np.frombuffer(chunks.starts, np.int64)[at]
        size = counts[:, 2]
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        self.pairs.append(np.frombuffer(chunks.links, np.int64)[np.repeat(starts, size) + step] if len(step) else step)
        self.docs.append(np.repeat(doc, size) + len(self.rows))
        self.n_links += len(step)

        ends = np.cumsum([len(cut) for cut in cuts]).tolist()
        for place, (number, cut) in enumerate(zip(ids, cuts, strict=True)):
            groups = ""
            if cut and spelled[place]:
                groups = ";".join(map(chunks.groups.__getitem__, row[ends[place] - len(cut) : ends[place]]))
                if as_digest:
                    groups = hashlib.sha256(groups.encode()).hexdigest()
            n_a, n_b, n_links = sums[place].tolist()
            self.rows.append((number, n_a, n_b, n_links, groups))

    def full(self, more: int) -> bool:
        """Whether ``more`` documents belong to the next block."""
        return len(self.rows) + more > BLOCK_DOCS or self.n_links >= BLOCK_LINKS

    def table(self) -> Iterator[pa.RecordBatch]:
        """The block's documents, then its bitmaps."""
        ids, n_a, n_b, n_links, groups = zip(*self.rows, strict=True)
        yield _batch(
            len(ids), kind="document", block=self.number, place=range(len(ids)),
            id=ids, n_a=n_a, n_b=n_b, n_groups=n_links, n_links=n_links, groups=groups,
        )
        # How often each document has each pair; the excess over one is kept in binary, one plane for each digit.
        keys, times = np.unique(np.concatenate(self.pairs) * BLOCK_DOCS + np.concatenate(self.docs), return_counts=True)
        plane, rest = 0, times
        chosen = np.ones(len(keys), bool)
        while len(keys) and (plane == 0 or rest.any()):
            if plane:
                chosen = (rest & 1).astype(bool)
                rest = rest >> 1
            else:
                rest = times - 1
            found, row = np.unique(keys[chosen] // BLOCK_DOCS, return_inverse=True)
            if len(found):
                documents, n_set = _bitmaps(row, keys[chosen] % BLOCK_DOCS, len(found))
                yield _batch(
                    len(found), kind="pair", block=self.number, a=found // MOST_TOKENS, b=found % MOST_TOKENS,
                    plane=plane, documents=documents, n_set=n_set,
                )
            plane += 1


def _bitmaps(row: np.ndarray, place: np.ndarray, n: int) -> tuple[list[bytes], np.ndarray]:
    """One bitmap for each row, its empty words left out, and the number of its bits.

    The first bytes tell which words are there.
    """
    bits = np.zeros((n, WORDS), np.uint64)
    np.bitwise_or.at(bits, (row, place >> 6), np.left_shift(np.uint64(1), (place & 63).astype(np.uint64)))
    there = bits != 0
    heads = np.packbits(there, axis=1, bitorder="little").tobytes()
    ends = np.cumsum(there.sum(axis=1)) * 8
    words, head = bits[there].tobytes(), WORDS // 8
    starts = [0, *ends[:-1].tolist()]
    packed = [heads[x * head : x * head + head] + words[start:end] for x, (start, end) in enumerate(zip(starts, ends.tolist(), strict=True))]
    return packed, np.bitwise_count(bits).sum(axis=1).astype(np.int64)


def _members(bitmaps: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The documents of many bitmaps, as pairs of the bitmap's and the document's place."""
    head = WORDS // 8
    heads = np.frombuffer(b"".join(x[:head] for x in bitmaps), np.uint8).reshape(-1, head)
    bits = np.zeros((len(bitmaps), WORDS), np.uint64)
    bits[np.unpackbits(heads, axis=1, bitorder="little").astype(bool)] = np.frombuffer(b"".join(x[head:] for x in bitmaps), np.uint64)
    return np.nonzero(np.unpackbits(bits.view(np.uint8), axis=1, bitorder="little"))


def _batch(n: int, **columns) -> pa.RecordBatch:
    """A batch of the index table; single values are repeated and other columns are null."""
    types = {
        "kind": pa.string(), "block": pa.int64(), "place": pa.int32(), "id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(),
        "n_groups": pa.int64(), "n_links": pa.int64(), "groups": pa.string(), "a": pa.int32(), "b": pa.int32(),
        "plane": pa.int32(), "documents": pa.binary(), "n_set": pa.int64(),
    }

    def filled(name: str) -> pa.Array:
        value = columns.get(name)
        if value is None or isinstance(value, (int, str)):
            return pa.repeat(pa.scalar(value, types[name]), n)
        return pa.array(value, types[name])

    return pa.RecordBatch.from_arrays([filled(name) for name in types], names=list(types))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts, a bounded number of characters at a time."""
    for batch in batches:
        ids, texts = [], []
        held = 0
        for number, text in zip(batch.column(0), batch.column(1), strict=True):
            ids.append(number.as_py())
            texts.append(text.as_py())
            held += len(texts[-1] or "")
            if held >= SLICE_CHARS or len(ids) == SLICE_DOCS:
                yield ids, texts
                ids, texts, held = [], [], 0
        if ids:
            yield ids, texts


def index_pairs(
    docs: DataFrame, a_tokenizer: str, b_tokenizer: str, groups: str = "text", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all texts with both tokenizers and write the index of linked tokens.

    ``a_tokenizer`` is a byte-level ``.json`` file with merges in the order of
    their ids, ``b_tokenizer`` a sentencepiece ``.model`` file; the driver reads both.  As the second adds a
    blank before a text, the first encodes the text with one before it.
    Special tokens are neither added nor looked for.

    The table has two kinds of rows.  ``document``: one for each row of
    ``docs``, at a ``place`` in a ``block``, with its numbers of tokens, groups
    and links and its ``groups`` written as ``a1,a2|b1;a3|b2,b3`` (with
    ``groups="sha256"`` the digest of that).  ``pair``: a bitmap of the block's
    documents in which ``a`` and ``b`` are linked; plane 0 holds all of them,
    plane ``k`` those that have bit ``k - 1`` set in their further links.  Work is
    cut into blocks, so a pair that every document has is spread over all of them.

    Null and empty texts, and texts that either tokenizer doesn't give back
    byte for byte, have no tokens and empty ``groups``.
    """
    spark = docs.sparkSession
    with open(a_tokenizer, encoding="utf-8") as a_file, open(b_tokenizer, "rb") as b_file:
        models = spark.sparkContext.broadcast((a_file.read(), b_file.read()))
    as_digest = groups == "sha256"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _Chunks(*models.value)
        first = TaskContext.get().partitionId() << 32
        block = _Block(first)
        for ids, texts in _slices(batches):
            if block.full(len(ids)):
                yield from block.table()
                block = _Block(block.number + 1)
                if chunks.chars > KNOWN_CHARS:
                    chunks.forget()
            block.add(ids, texts, chunks, as_digest)
        if block.rows:
            yield from block.table()

    narrow = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return stage(narrow.mapInArrow(encode, INDEX_SCHEMA), f"{new_run_dir(spark, 'token_pairs')}/index", ["kind"])


def pair_counts(index: DataFrame) -> DataFrame:
    """For every pair of linked tokens its documents, its links, and whether no pair with the same ``b`` has more links.

    Blocks share no documents, so the union of a pair's bitmaps has as many
    bits as they have together.
    """
    weight = F.expr("shiftleft(1L, greatest(plane - 1, 0))")
    counts = index.where("kind = 'pair'").groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("n_set")).otherwise(0)).alias("n_documents"),
        F.sum(F.col("n_set") * weight).alias("n_links"),
    )
    highest = counts.groupBy("b").agg(F.max("n_links").alias("highest"))
    return counts.join(highest, "b").select("a", "b", "n_documents", "n_links", (F.col("n_links") == F.col("highest")).alias("best"))


def _return_scores(table: pa.Table) -> pa.Table:
    """Sum up what the pairs of one block give to its documents."""
    rows, docs = _members(table.column("documents").to_pylist())
    weights = np.left_shift(1, np.maximum(table.column("plane").to_numpy().astype(np.int64) - 1, 0))
    best, count = np.zeros(BLOCK_DOCS, np.int64), np.zeros(BLOCK_DOCS, np.int64)
    np.add.at(best, docs, (weights * table.column("best").to_numpy())[rows])
    np.add.at(count, docs, (weights * table.column("n_pair").to_numpy())[rows])
    place = np.nonzero(count)[0]
    return pa.table({
        "block": pa.repeat(table.column("block")[0], len(place)), "place": pa.array(place, pa.int32()),
        "n_best": best[place], "count_sum": count[place],
    })


def align_tokenizers(index: DataFrame) -> DataFrame:
    """What :func:`index_pairs` found in every document, and how common its links are in the corpus.

    ``n_best``: links whose pair has the most links of all pairs with the same
    ``b``; ``count_sum``: the corpus-wide links of each of the document's links,
    summed.  One row for each document, repeated ids included.
    """
    postings = index.where("kind = 'pair'").select("block", "a", "b", "plane", "documents")
    pairs = pair_counts(index).select("a", "b", F.col("n_links").alias("n_pair"), F.col("best").cast("long"))
    scores = postings.join(pairs, ["a", "b"]).groupBy("block").applyInArrow(
        _return_scores, "block long, place int, n_best long, count_sum long"
    )
    documents = index.where("kind = 'document'").select("block", "place", F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "groups")
    none = F.lit(0).cast("long")
    return documents.join(scores, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups",
    )
