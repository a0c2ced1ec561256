"""Quality rules over texts, in SQL functions only.

Every rule is evaluated once for each document.  The ledger keeps what was
measured and one bit for each failed rule, so that policies (named sets of
rules) can be applied, compared and taken apart later without reading a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincanopy.llm.sketches import let

#: White space between words, anything else, and characters that prose hardly uses.
BLANKS = r"[ \t-\r]+"
NO_BLANK = r"[^ \t-\r]"
SYMBOLS = "[#*$%&|<>]"
#: Words in a window whose repetition counts.
WINDOW = 3

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals"]

#: When a document fails each rule.  A rule's place is its bit in the ledger: add new ones at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 4 * n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "few_letters": "10 * n_letters < 6 * word_chars",
    "capitals": "10 * n_capitals > 4 * n_letters",
}

#: Rules that reject a document, by the version of the policy.  Published versions stay as they are.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2": tuple(RULES),
}


def _repeated(words: Column) -> Column:
    """Words that lie in a window that the text has twice or more."""
    hashes = F.transform(words, lambda word, at: F.xxhash64(word, *(F.get(words, at + x) for x in range(1, WINDOW))))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))

        def twins(order: Column) -> Column:
            return F.filter(order, lambda x, at: F.get(order, at - 1)["h"].eqNullSafe(x["h"]) | F.get(order, at + 1)["h"].eqNullSafe(x["h"]))

        places = F.transform(let(placed, twins), lambda x: F.sequence(x["at"], x["at"] + WINDOW - 1))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(F.size(F.array_distinct(F.flatten(places))))

    return let(F.slice(hashes, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0))), covered)


def measures(text: Column) -> dict[str, Column]:
    """What is counted in a text; ``words`` and ``lines`` hold their number and how many are repeated."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NO_BLANK))
    return {
        "words": let(
            words,
            lambda x: F.struct(F.size(x).alias("n"), _repeated(x).alias("repeated"), F.char_length(F.array_join(x, "")).alias("chars")),
        ),
        "lines": let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_letters": F.char_length(F.regexp_replace(text, r"\P{L}+", "")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and failed rules of every text.

    One row for each row of ``docs``: ``doc_id``, the numbers in ``MEASURES`` and
    ``failures``, in which the bit of every failed rule is set.  A null or empty
    text has zeros and fails ``few_words``.  Whole texts are measured, whatever
    their length; other columns are not read.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), *(value.alias(name) for name, value in measures(F.col(text_col)).items()))
    nested = {
        "n_words": "words.n", "word_chars": "words.chars", "n_repeat_words": "words.repeated",
        "n_lines": "lines.n", "n_dup_lines": "lines.repeated",
    }
    numbers = found.select("doc_id", *(F.col(nested.get(name, name)).cast("long").alias(name) for name in MEASURES))
    failures = sum((F.expr(rule).cast("long") * (1 << place) for place, rule in enumerate(RULES.values())), F.lit(0).cast("long"))
    return numbers.withColumn("failures", failures)


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in rules)


def apply_policy(ledger: DataFrame, rules: tuple[str, ...], name: str = "kept") -> DataFrame:
    """Add whether each document passes all of the given rules."""
    return ledger.withColumn(name, F.col("failures").bitwiseAND(F.lit(policy_mask(rules)).cast("long")) == 0)


def ablation(ledger: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """What each rule of a policy adds to it.

    One row for each rule: ``n_failed`` documents fail it, ``n_alone`` of them
    pass all the others and would be kept without it.  The ledger is first
    reduced to the number of documents for each combination of failures.
    """
    mine = F.col("failures").bitwiseAND(F.lit(policy_mask(rules)).cast("long"))
    counts = ledger.groupBy(mine.alias("bits")).agg(F.count("*").alias("n"))
    named = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(policy_mask((rule,))).cast("long").alias("bit")) for rule in rules)))
    pairs = counts.select("bits", "n", named.alias("x")).select("bits", "n", "x.*")
    none = F.lit(0).cast("long")
    return pairs.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(none)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(none)).alias("n_alone"),
    )
