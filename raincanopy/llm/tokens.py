"""Token counts of whole texts under a given tokenizer."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters encoded in one call; texts are gathered up to it, and longer ones are cut.
BATCH_CHARS = 1 << 18
#: Where a text can be cut: byte-level and word-level tokenizers never join a letter and the blank after it.
CUT = re.compile(r"(?<=\w) (?=\w)")
#: The split pattern that belongs to tiktoken rank files.
RANKS_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def pieces(text: str, size: int = BATCH_CHARS) -> Iterator[str]:
    """Cut a long text into parts whose token counts add up to that of the whole."""
    start = 0
    while len(text) - start > size and (cut := CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


@lru_cache(maxsize=4)
def _lengths(kind: str, model: bytes) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to token counts, and whether long texts can be cut first."""
    if kind == ".json":
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], True
    if kind == ".tiktoken":
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, model.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={})
        return lambda texts: [len(encoding.encode_ordinary(x)) for x in texts], True
    if kind == ".model":
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(x) for x in processor.encode(texts, num_threads=1)], False
    raise ValueError(f"no tokenizer library for {kind} files")


def _count(texts: list[str | None], lengths: Callable[[list[str]], list[int]], cuttable: bool) -> list[int]:
    totals = [0] * len(texts)
    batch: list[str] = []
    owners: list[int] = []
    held = 0

    def encode() -> None:
        for owner, length in zip(owners, lengths(batch), strict=True):
            totals[owner] += length
        batch.clear()
        owners.clear()

    for owner, text in enumerate(texts):
        for piece in pieces(text) if cuttable and text else [text or ""]:
            if held + len(piece) > BATCH_CHARS and batch:
                encode()
                held = 0
            batch.append(piece)
            owners.append(owner)
            held += len(piece)
    if batch:
        encode()
    return totals


def token_counter(spark: SparkSession, tokenizer: str) -> Callable[[Column | str], Column]:
    """A column function that counts the tokens of a text column.

    ``tokenizer`` is a file that the driver can read: ``.json`` (tokenizers),
    ``.tiktoken`` (tiktoken ranks) or ``.model`` (sentencepiece).  Its bytes
    travel to the executors, which need no copy of it.  Texts are encoded in
    batches of about ``BATCH_CHARS`` characters and only their lengths leave
    Python.  Nothing is truncated, padded or added; the text of a special
    token counts as the library counts it by default.  A null or empty text
    has no tokens.
    """
    kind = os.path.splitext(tokenizer)[1]
    with open(tokenizer, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's own core only
        lengths, cuttable = _lengths(kind, model.value)
        for texts in batches:
            yield pa.array(_count(texts.to_pylist(), lengths, cuttable), pa.int64())

    return count


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    One row comes out for each row of ``docs``, repeated or not, with the
    columns ``doc_id, n_bytes, n_tokens, over_limit``; other columns of
    ``docs`` are not read.  A null text counts as an empty one.
    """
    count = token_counter(docs.sparkSession, tokenizer)
    counted = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        count(F.col(text_col)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
