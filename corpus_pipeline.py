"""From raw documents to training batches, in five stages.

Each stage is a function of the session, the documents that the stage before
it kept, and the folder of tables; it returns the documents that it keeps,
with all their columns, and the last one the batches.  :func:`run` writes
every stage's result to the shared work folder before the next one reads it,
so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincanopy.llm.decontamination import drop_leaks
from raincanopy.llm.packing import pack
from raincanopy.llm.pseudonyms import pseudonymize_documents
from raincanopy.llm.quality import quality_score, train_quality
from raincanopy.llm.queries import pseudonym_key
from raincanopy.llm.simhash import drop_near_copies
from raincanopy.llm.tokens import token_counter
from raincanopy.session import new_run_dir, read_table, stage

#: Documents whose chance of being good is lower are rejected.
MIN_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that the quality classifier takes for bad ones."""
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_score(model, "text") >= MIN_QUALITY)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_copies(docs)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark questions."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal data."""
    replaced = pseudonymize_documents(docs, pseudonym_key(spark))
    return replaced.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else replaced


def make_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Batches of sequences of similar token lengths."""
    count = token_counter(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pack(docs.select("doc_id", count("text").alias("n_tokens")))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_copies),
    ("benchmark decontamination", keep_clean_of_benchmark),
    ("personal data", replace_personal_data),
    ("packing", make_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents`` in ``data_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, step) in enumerate(STAGES):
        docs = stage(step(spark, docs, data_dir), f"{folder}/{number}")
    return docs
