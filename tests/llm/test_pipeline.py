"""The corpus pipeline on a folder of made-up tables."""

import random

import corpus_pipeline

WORDS = "rain fell on the old trees by a river while people walked home under grey clouds and talked of summer".split()


def test_each_stage_takes_effect(spark, scratch):
    pick = random.Random(21)
    prose = lambda size: " ".join(pick.choice(WORDS) + str(pick.randrange(50)) * (pick.random() < 0.3) for _ in range(size)) + "."
    question = "Which of these rivers is the longest one that ends in an inland sea without any outlet?"
    texts = {number: prose(pick.randint(40, 90)) for number in range(60)}
    texts |= {number: "### ".join(pick.choices(WORDS, k=50)) for number in range(60, 90)}
    texts |= {100: texts[3].upper().lower(), 101: f"{prose(40)} {question} {prose(40)}", 102: f"{prose(60)} mail ann@mail.example.com now"}
    docs = spark.createDataFrame([(n, t, "en", "s", len(t)) for n, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(n, int(n < 60), 0) for n in range(0, 90)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept, left = docs, []
    for _, step in corpus_pipeline.STAGES[:-1]:
        kept = step(spark, kept, scratch).cache()
        assert kept.columns == docs.columns
        left.append({row.doc_id: row.text for row in kept.collect()})
    good = {*range(60), 100, 101, 102}
    assert [set(stage) for stage in left] == [good, good - {100}, good - {100, 101}, good - {100, 101}]
    assert "ann@mail" not in left[-1][102] and left[-1][102][:100] == texts[102][:100]
    assert {row.doc_id for row in corpus_pipeline.run(spark, scratch).collect()} == good - {100, 101}
