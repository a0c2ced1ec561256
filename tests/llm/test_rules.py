"""The rule ledger against plain counting, and policies over it."""

from __future__ import annotations

import random
import re
from collections import Counter

from raincanopy.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {at + step for at, window in enumerate(windows) if often[window] > 1 for step in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_counting(documents):
    pick = random.Random(3)
    # Made-up texts of few different words, so that windows and lines repeat.
    texts = [None, "", "\n \n", "a", "a a a a", "é # 🙂 x\x1c", "a b c a b c", "x\n x\nx\nx "]
    texts += ["".join(pick.choice(["a", "b", "cd", "é", "#", " ", " ", "\n", "\t"]) for _ in range(pick.choice([9, 60, 400]))) for _ in range(80)]
    texts.append("one two three " * 30_000)
    rows = rules.rule_ledger(documents(list(enumerate(texts)))).collect()
    got = {row.doc_id: (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) for row in rows}
    assert got == {number: counted(text) for number, text in enumerate(texts)}


def test_policies_and_what_each_rule_adds(spark):
    few, repeated, symbols = (rules.policy_mask((name,)) for name in ("few_words", "repeated_words", "symbols"))
    ledger = spark.createDataFrame([(1, 0), (2, few), (3, few | repeated), (4, symbols), (5, symbols)], "doc_id long, failures long")
    kept = {row.doc_id for row in rules.apply_policy(ledger, rules.POLICIES["base"]).where("kept").collect()}
    assert kept == {1, 4, 5}
    added = {row.rule: (row.n_failed, row.n_alone) for row in rules.ablation(ledger, rules.POLICIES["base"]).collect()}
    assert added == {"few_words": (2, 1), "repeated_words": (1, 0)}


def test_plain_prose_is_kept_and_junk_is_not(documents):
    # Made-up prose of random words, and junk made from it.
    pick = random.Random(9)
    prose = " ".join("".join(pick.choices("aeinorst", k=pick.randint(2, 9))) for _ in range(120))
    rows = rules.apply_policy(rules.rule_ledger(documents([(1, prose), (2, prose.upper()), (3, prose.replace(" ", " $$ ")), (4, None)])), rules.POLICIES["2"])
    assert {row.doc_id: row.kept for row in rows.collect()} == {1: True, 2: False, 3: False, 4: False}


def test_no_documents(documents):
    assert rules.rule_ledger(documents([])).count() == 0
