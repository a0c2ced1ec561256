"""License notices in texts, found by votes along template diagonals."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from raincanopy.llm import wordhash


@dataclass(frozen=True)
class Template:
    """Words that mark a license; if ``exact``, each word must stand in its place.

    ``needed`` are those of its words that tell it from similar licenses, and
    ``unlike`` pairs of words that stand in its place in other licenses only.
    """

    label: str
    text: str
    exact: bool = False
    needed: str = ""
    unlike: tuple[str, ...] = ()


def _creative_commons() -> Iterator[Template]:
    """The notice of each Creative Commons license, with its terms written in one word or apart."""
    apart = {"sharealike": "share alike", "noncommercial": "non commercial", "noderivatives": "no derivatives"}
    for short in ("", "sa", "nc", "nd", "nc sa", "nc nd"):
        terms = short.replace("sa", "sharealike").replace("nc", "noncommercial").replace("nd", "noderivatives")
        spaced = " ".join(apart[term] for term in terms.split())
        for written in dict.fromkeys((terms, spaced)):
            text = " ".join(f"licensed under a creative commons attribution {written} 4 0 international license".split())
            openings = [word for term in apart for word in (term, apart[term].split()[0])]
            pairs = (f"{before} {term}" for before in ("attribution", "noncommercial", "commercial") for term in openings)
            yield Template("-".join(["cc-by", *short.split()]), text, needed=written, unlike=tuple(pair for pair in pairs if pair not in text))


_OTHER_GNU = ("gnu lesser", "gnu library", "gnu affero")

#: Short names of licenses, searched word for word.
PHRASES = (
    Template("mit", "mit license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("gpl", "general public license", exact=True, unlike=("lesser general", "library general", "affero general")),
)

#: Notices as they stand in files and at the foot of texts; small changes to them are allowed for.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("apache", "licensed under the apache license version 2 0", needed="apache"),
    Template("gpl", "licensed under the gnu general public license version 3", unlike=_OTHER_GNU),
    Template("gpl", "redistribute it and or modify it under the terms of the gnu general public license", unlike=_OTHER_GNU),
    Template("lgpl", "under the terms of the gnu lesser general public license", needed="lesser"),
    Template("lgpl", "under the terms of the gnu library general public license", needed="library"),
    Template("agpl", "under the terms of the gnu affero general public license", needed="affero"),
    Template("lgpl", "lesser general public license", exact=True),
    Template("lgpl", "library general public license", exact=True),
    Template("agpl", "affero general public license", exact=True),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mpl", "subject to the terms of the mozilla public license", needed="mozilla"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
    Template("cc-by", "cc by 4 0", exact=True),
    Template("cc-by-sa", "cc by sa 4 0", exact=True),
    Template("cc-by-nc", "cc by nc 4 0", exact=True),
    Template("cc-by-nd", "cc by nd 4 0", exact=True),
    Template("cc-by-nc-sa", "cc by nc sa 4 0", exact=True),
    Template("cc-by-nc-nd", "cc by nc nd 4 0", exact=True),
    *_creative_commons(),
    Template("proprietary", "all rights reserved no part of this publication may be reproduced"),
)

#: Words in one hashed run.  The shortest phrases have two words.
RUN = 2
#: Words that may be missing or added between two parts of one notice.
SLACK = 3
#: Share of a notice's word runs that must be found.
MIN_SHARE = 0.8


def _run_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each word the hash of the run that it opens, and each text's first word.

    The last word of a text opens no run and gets the hash 0.
    """
    words = wordhash.find_words(texts)
    found = np.zeros(len(words.start), np.uint64)
    hashes, at = wordhash.runs(words.hashes(), words.text, RUN)
    found[at] = hashes
    return found.view(np.int64), words.first


@F.arrow_udf(ArrayType(LongType()))
def _runs_of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        parts = []
        for texts in wordhash.blocks(batch):
            hashes, first = _run_hashes(texts)
            parts.append(pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes)))
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


def _template_positions(spark: SparkSession, phrases: tuple[Template, ...], notices: tuple[Template, ...]) -> DataFrame:
    """One row for each word run of each template, and for each pair unlike it; a few hundred rows, set by the templates alone."""
    rows = []
    for number, template in enumerate(phrases + notices):
        hashes, _ = _run_hashes(pa.array([template.text]))
        runs = len(hashes) - 1
        words = template.text.split()
        needed = [words.index(word) for word in template.needed.split()]
        kind = (runs, template.label, template.exact, number < len(phrases), needed)
        rows += [(int(hash_), number, place, False, *kind) for place, hash_ in enumerate(hashes[:-1])]
        for pair in template.unlike:
            first, second = pair.split()
            place = words.index(first) if first in words else words.index(second) - 1 if second in words else None
            if place is not None:
                rows.append((int(_run_hashes(pa.array([pair]))[0][0]), number, place, True, *kind))
    columns = "run long, template int, place int, unlike boolean, runs int, label string, exact boolean, base boolean, needed array<int>"
    return spark.createDataFrame(rows, columns)


def find_licenses(
    docs: DataFrame,
    phrases: tuple[Template, ...] = PHRASES,
    notices: tuple[Template, ...] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """License phrases and notices in every text.

    Every run of two words of every text is joined with the places where it
    stands in the templates.  A match votes for the diagonal "position in the
    text minus position in the template"; a template copied word for word
    collects all its votes on one diagonal.  Votes on neighbouring diagonals
    that continue each other (a word added or left out) are merged, and a
    merged span counts if it holds ``MIN_SHARE`` of the template's runs; an
    exact template needs all of them on one diagonal.  ``phrases`` should be exact.
    Then the span's words are held against the template: those that tell the
    license from similar ones must be there, and none of another license.

    Words are runs of letters and digits, in small letters.  One row comes
    out for each row of ``docs``, repeated or not:

    - ``doc_id``, ``n_words``;
    - ``n_base``, ``first_word``, ``last_word``: how many phrases stand in the
      text, and where the first and the last start (words from 0, else null);
    - ``base_labels``, ``labels``: labels of the phrases, and of phrases and
      notices; distinct, sorted, comma-joined, empty if there are none.  A phrase
      inside the name of another license ("lesser general public license")
      counts too, beside that license;
    - ``score``: the largest share of any template that was found (0 to 1).

    A null or empty text has no words and no labels.
    """
    spark = docs.sparkSession
    places = F.broadcast(_template_positions(spark, phrases, notices))
    runs = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), _runs_of_texts(F.col(text_col)).alias("hashes")
    ).withColumn("n_words", F.size("hashes").cast("long"))
    # The first word's row stays without a match too, so every text keeps at least one row.
    hits = (
        runs.select("row", "doc_id", "n_words", F.posexplode_outer("hashes").alias("word", "run"))
        .join(places, "run", "left")
        .where(F.col("template").isNotNull() | (F.coalesce("word", F.lit(0)) == 0))
    )
    diagonals = hits.groupBy("row", "template", (F.col("word") - F.col("place")).alias("diagonal")).agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.first("runs").alias("runs"),
        F.first("label").alias("label"),
        F.first("exact").alias("exact"),
        F.first("base").alias("base"),
        F.first("needed").alias("needed"),
        F.collect_set(F.when(~F.col("unlike"), F.col("place"))).alias("places"),
        F.coalesce(F.bool_or("unlike"), F.lit(False)).alias("unlike"),
        F.coalesce(F.min(F.when(~F.col("unlike"), F.col("word"))), F.min("word")).alias("start"),
        F.max("word").alias("end"),
    )
    along = Window.partitionBy("row", "template").orderBy("start", "diagonal")
    continues = (
        ~F.col("exact")
        & (F.abs(F.col("diagonal") - F.lag("diagonal").over(along)) <= SLACK)
        & (F.col("start") - F.lag("end").over(along) <= SLACK + 1)
    )
    spans = (
        diagonals.withColumn("opens", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(along))
        .groupBy("row", "template", "span")
        .agg(
            *(F.first(name).alias(name) for name in ("doc_id", "n_words", "runs", "label", "exact", "base", "needed")),
            F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
            F.bool_or("unlike").alias("unlike"),
            F.min("start").alias("start"),
        )
        .withColumn("share", F.size("places") / F.col("runs"))
    )
    found = F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(MIN_SHARE)
    whole = found & F.col("base")
    # A run holds the word at its place and the next one.
    has_needed = F.forall("needed", lambda word: F.array_contains("places", word) | F.array_contains("places", word - 1))
    verified = found & has_needed & ~F.col("unlike")
    return (
        spans.groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            F.count(F.when(whole, 1)).alias("n_base"),
            F.min(F.when(whole, F.col("start").cast("long"))).alias("first_word"),
            F.max(F.when(whole, F.col("start").cast("long"))).alias("last_word"),
            F.array_join(F.sort_array(F.collect_set(F.when(whole, F.col("label")))), ",").alias("base_labels"),
            F.array_join(F.sort_array(F.collect_set(F.when(whole | verified, F.col("label")))), ",").alias("labels"),
            F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
