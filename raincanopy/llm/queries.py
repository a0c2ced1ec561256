"""The corpus operators applied to whole tables.

Every function takes a session and a folder of Parquet tables
(``documents``, ``pages``, ``benchmark``, ``labels``) and returns one table.
Tokenizer files are taken from the folder in the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raincanopy.llm import alignment, decontamination, licenses, packing, rules, simhash, tokens
from raincanopy.llm import pages as web
from raincanopy.llm import pseudonyms as personal
from raincanopy.llm.quality import quality_score, train_quality
from raincanopy.llm.toxicity import toxicity_score, train_toxicity
from raincanopy.session import read_table

#: Key of the pseudonyms if the session setting ``raincanopy.pseudonymKey`` gives none; set your own, and keep it.
DEFAULT_KEY = "raincanopy"


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several folds, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 1,024 tokens."""
    return tokens.count_tokens(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_components(read_table(spark, data_dir, "documents")).drop("group", "text_hash")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return web.extract_main_text(read_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with benchmark questions in them, one row for each pair."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("text_hash")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(_in_fold(3, 1), F.lit(False))
    model = train_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of similar token lengths that hold every document."""
    count = tokens.token_counter(spark, _tokenizer("byte_bpe_50k.tiktoken"))
    return packing.pack(read_table(spark, data_dir, "documents").select("doc_id", count("text").alias("n_tokens")))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(_in_fold(5, 0), F.lit(False))
    model = train_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret under which personal data is replaced."""
    key = spark.conf.get("raincanopy.pseudonymKey", None)
    if not key:
        warnings.warn("pseudonyms are made with a public key and can be undone; set raincanopy.pseudonymKey to a secret", stacklevel=2)
    return key or DEFAULT_KEY


def pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data, and how many it got."""
    changed = personal.pseudonymize(F.col("text"), pseudonym_key(spark))
    return read_table(spark, data_dir, "documents").select("doc_id", changed.alias("changed")).select("doc_id", "changed.*")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens meet in every document, and how common these pairs are in the corpus."""
    files = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    index = alignment.index_pairs(read_table(spark, data_dir, "documents"), *files, groups="sha256")
    return alignment.align_tokenizers(index).withColumnRenamed("groups", "groups_sha256")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and failed rules of every document, and whether the newest policy keeps it."""
    ledger = rules.rule_ledger(read_table(spark, data_dir, "documents"))
    judged = rules.apply_policy(ledger, rules.POLICIES["base"], "base_kept")
    return rules.apply_policy(judged, rules.POLICIES["2"]).withColumn("base_failed", ~F.col("base_kept")).drop("base_kept")
