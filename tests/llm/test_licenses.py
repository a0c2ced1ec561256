"""License phrases against a word-by-word search, and notices with small changes."""

import random
import re

from .conftest import by_id

from raincanopy.llm.licenses import PHRASES, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _brute(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = sorted((at, x.label) for x in PHRASES for at in range(len(words)) if words[at : at + len(x.text.split())] == x.text.split())
    return len(words), len(found), found[0][0] if found else None, found[-1][0] if found else None, ",".join(sorted({label for _, label in found}))


def test_phrases_match_a_plain_search(documents):
    pick = random.Random(3)
    words = "mit license Apache general public License gnu über the MIT, license. a-b".split()
    texts = [" ".join(pick.choices(words, k=pick.randint(0, 60))) for _ in range(200)]
    texts += [None, "", "mit", "license", "Mit\nLicense", "mit license " * 3000, "mitlicense", "MİT license"]
    docs = documents(list(enumerate(texts)))
    found = by_id(find_licenses(docs), "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert found == {number: _brute(text) for number, text in enumerate(texts)}


def test_notices_survive_a_word_more_or_less(documents):
    texts = {
        1: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        2: "Permission is hereby granted, free of any charge, to any person obtaining a copy of this fine software",
        3: "Permission is granted to go home",
        4: "Licensed under CC BY-NC 4.0.",
        5: "Released under the MIT License. Redistribution and use in source and binary forms, with or without modification, are permitted",
    }
    found = by_id(find_licenses(documents(list(texts.items()))), "labels", "score")
    assert {number: labels for number, (labels, _) in found.items()} == {1: "mit", 2: "mit", 3: "", 4: "cc-by-nc", 5: "bsd,mit"}
    assert found[1][1] == 1.0 and 0 < found[3][1] < 0.5


def test_similar_licenses_are_told_apart(documents):
    terms = {
        "Attribution": "cc-by", "Attribution-ShareAlike": "cc-by-sa", "Attribution-NonCommercial": "cc-by-nc", "Attribution-NoDerivatives": "cc-by-nd",
        "Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa", "Attribution-NonCommercial-NoDerivatives": "cc-by-nc-nd",
        "Attribution-Share Alike": "cc-by-sa", "Attribution-Non-Commercial-Share Alike": "cc-by-nc-sa",
    }
    texts = {f"This text is licensed under a Creative Commons {term} 4.0 International License.": label for term, label in terms.items()}
    gnu = "You can redistribute it and/or modify it under the terms of the GNU {}General Public License"
    texts |= {gnu.format(kind): label for kind, label in {"": "gpl", "Lesser ": "gpl,lgpl", "Library ": "gpl,lgpl", "Affero ": "agpl,gpl"}.items()}
    texts["under the GNU Lesser General Public License version 3"] = "gpl,lgpl"
    texts["This library comes under the MIT License and the GNU General Public License"] = "gpl,mit"
    found = by_id(find_licenses(documents(list(enumerate(texts)))), "labels")
    assert found == dict(enumerate(texts.values()))


def test_phrases_keep_their_labels_whatever_stands_around_them(documents):
    pick = random.Random(1)
    words = "the gnu lesser library affero general public license mit apache version 2 licensed under".split()
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 40))) for _ in range(200)]
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for number, (base, labels) in by_id(find_licenses(documents(list(enumerate(texts)))), "base_labels", "labels").items():
        assert base == ",".join(sorted(label for phrase, label in phrases.items() if f" {phrase} " in f" {texts[number]} "))
        assert set(base.split(",")) - {""} <= set(labels.split(","))


def test_repeated_null_and_no_rows(documents):
    rows = find_licenses(documents([(1, "mit license"), (1, "mit license"), (None, "mit license"), (None, None)])).collect()
    assert sorted(row.n_base for row in rows) == [0, 1, 1, 1]
    assert find_licenses(documents([])).count() == 0
