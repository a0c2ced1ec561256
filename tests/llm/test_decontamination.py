"""Leaks of benchmark questions; questions and documents are made up."""

import random
import re

from raincanopy.llm.decontamination import drop_leaks, find_leaks

QUESTIONS = {
    1: "A farmer named Otto has 12 trees and gives each tree 5 litres of water a day. How many litres does he need in 3 weeks?",
    2: "Which of these rivers is the longest one that ends in an inland sea without any outlet?",
    3: "Too short to say.",
    4: None,
    5: "",
}


def _benchmark(spark):
    return spark.createDataFrame(list(QUESTIONS.items()), "item_id long, text string").selectExpr("*", "'x' as window", "'x' as question")


def _found(documents, spark, texts):
    rows = find_leaks(documents(list(texts)), _benchmark(spark)).collect()
    return sorted((row.doc_id or 0, row.item_id, row.same_values) for row in rows)


def test_copies_and_other_values_are_found(spark, documents):
    filler = " ".join(random.Random(1).choices("rain leaf root soil wind sun moss".split(), k=3000))
    other = "a farmer named Anna has 1,250 trees, and gives each tree 7 litres of water a day. How many litres does he need in 30 weeks?"
    mixed = "A farmer named Otto has 12 trees and gives each tree 5 litres of water a day. How many litres does he need in 3 days?"
    texts = [
        (1, QUESTIONS[1]),
        (2, f"{filler}. {QUESTIONS[2].upper()} {filler}"),
        (3, f"Quiz: {other} {filler}"),
        (4, filler),
        (5, "A farmer has trees and gives each tree water. " * 20),
        (6, None),
        (7, ""),
        (8, QUESTIONS[3]),
        (9, f"{QUESTIONS[1]} {QUESTIONS[2]}"),
        (10, mixed),
        (None, QUESTIONS[2]),
    ]
    assert _found(documents, spark, texts) == [
        (0, 2, True), (1, 1, True), (2, 2, True), (3, 1, False), (8, 3, True), (9, 1, True), (9, 2, True), (10, 1, False)
    ]


def test_equal_values_must_stay_equal(spark, documents):
    """5 stands twice in the question, so it can't be 5 once and 9 the other time."""
    question = "In 5 rows stand 5 trees each, how many trees are there in this small park by the lake?"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = documents([(1, question.replace("5", "8")), (2, question.replace("5 trees", "9 trees")), (3, question)])
    assert sorted(row.doc_id for row in find_leaks(docs, benchmark).collect()) == [1, 3]


def test_copies_of_every_question_are_found(spark, documents):
    """Few words, nearly only numbers, and a first word that looks like a name inside a sentence."""
    questions = ["What is 3 + 4 + 5?", "Why?", "Add 1 2 3 4 5 6 7 8 9", "Which river is the longest", "?"]
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    docs = documents([(number, f"we ask {text} and go on") for number, text in enumerate(questions)] + [(9, "What is 3 + 4 + 6? Add 1 2 3 4 5 6 7 8")])
    found = sorted((row.doc_id, row.item_id, row.share, row.same_values) for row in find_leaks(docs, benchmark).collect())
    assert found == [(number, number, 1.0, True) for number in range(4)]


def test_numbers_count_with_all_their_digits(spark, documents):
    question = "A jar holds 0.5 litres of honey and a spoon takes 0.25 litres, so how many spoons fill 1,200 jars of this kind?"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    other = question.replace("0.5", "1.5").replace("0.25", "2.75")
    docs = documents([(1, question), (2, other), (3, question.replace("1,200", "1,500"))])
    assert sorted((row.doc_id, row.same_values) for row in find_leaks(docs, benchmark).collect()) == [(1, True), (2, False), (3, False)]


def test_one_common_line_is_no_leak(spark, documents):
    docs = documents([(1, "Which of these rivers is the longest one? " * 50)])
    assert find_leaks(docs, _benchmark(spark)).count() == 0


def test_leaking_rows_go(spark, documents):
    docs = documents([(1, QUESTIONS[1]), (1, "clean text of the same id"), (2, "clean"), (None, QUESTIONS[2]), (3, None)])
    kept = drop_leaks(docs, _benchmark(spark))
    assert kept.columns == docs.columns
    assert sorted((row.doc_id, row.text or "") for row in kept.collect()) == [(1, "clean text of the same id"), (2, "clean"), (3, "")]
    assert drop_leaks(documents([]), _benchmark(spark)).count() == 0
    assert drop_leaks(docs, _benchmark(spark).limit(0)).count() == 5


def test_other_names_and_letter_case_are_found(spark, documents):
    question = (
        "Anna has 12 apples and gives Ben 5 of them. Ben eats two and hands the rest to Anna at noon. "
        "Anna then shares what is left with her friends, so how many apples does each friend get?"
    )
    renamed = question.replace("Anna", "Maria").replace("Ben", "Otto")
    texts = [question, question.replace("12", "15"), renamed, question.lower(), question.upper(), question.upper().replace("12", "15"), renamed.replace("12", "15")]
    texts += [f"The old road to The Hague. {renamed}", question.replace("gives Ben", "gives Otto")]
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    found = {row.doc_id: row.same_values for row in find_leaks(documents(list(enumerate(texts))), benchmark).collect()}
    assert {number: found.get(number) for number in range(8)} == {0: True, 1: False, 2: False, 3: True, 4: True, 5: False, 6: False, 7: False}


def _share(document, question, names):
    """The largest share of a question's windows that stand in a document, found by trying every window at every place."""

    def read(text):
        words = re.findall(r"[A-Za-z]+|\d+", text)
        return [("<number>" if word.isdigit() else "<name>" if names and word in NAMES else word.lower(), word.lower()) for word in words]

    given, asked = read(document), read(question)
    usable = [at for at in range(len(asked) - 4) if sum(shown[0] == "<" for shown, _ in asked[at : at + 5]) <= 2]
    covered = set()
    for shift in range(-len(asked), len(given)):
        places = [at for at in usable if 0 <= at + shift <= len(given) - 5 and all(asked[at + k][0] == given[at + shift + k][0] for k in range(5))]
        fills = {(asked[at + k][1], given[at + shift + k][1]) for at in places for k in range(5) if asked[at + k][0][0] == "<"}
        if len(fills) == len({value for value, _ in fills}):
            covered |= set(places)
    return len(covered) / len(usable)


NAMES = ("Anna", "Ben", "Carla", "Dora")


def test_shares_equal_those_of_trying_every_place(spark, documents):
    """Made-up questions in one sentence, and copies with other names and numbers, some of them with changed words."""
    pick = random.Random(21)
    small = "rain falls on old trees near river while people count leaves and roots".split()

    def sentence():
        return "so " + " ".join(pick.choice((*NAMES, *map(str, range(2, 9)))) if pick.random() < 0.2 else pick.choice(small) for _ in range(30))

    questions = [sentence() for _ in range(8)]
    texts = []
    for number in range(80):
        text = questions[number % 8]
        renamed = dict(zip((*NAMES, *"23456789"), (*pick.sample(NAMES, 4), *pick.sample("23456789", 8)), strict=True))
        if number % 3:
            text = " ".join(renamed.get(word, word) for word in text.split())
        words = text.split()
        for _ in range(number % 4):
            words[pick.randrange(30)] = pick.choice(small)
        texts.append(sentence() + " " + " ".join(words))
    expected = {}
    for number, text in enumerate(texts):
        for item, question in enumerate(questions):
            share = max(_share(text, question, names) for names in (False, True))
            if share >= 0.8:
                expected[number, item] = round(share, 9)
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    found = {(row.doc_id, row.item_id): round(row.share, 9) for row in find_leaks(documents(list(enumerate(texts))), benchmark).collect()}
    assert len(expected) > 30 and found == expected
