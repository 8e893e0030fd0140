"""The pipeline's stages keep clean documents and take out copies. All texts are made up for the test."""

import random

import corpus_pipeline
from courtline.llm import line_dedup, ngram_join


def documents(spark):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(40)]
    copies = [texts[0], texts[1] + " changed", texts[2].replace(" ", "  ")]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate([*texts, *copies, ""])]
    rows += [(50, None, None, None, None), rows[3]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = ngram_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(40), 43, 50]


def test_documents_of_repeated_lines_go(spark):
    docs = documents(spark)
    kept = line_dedup.with_own_lines(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert {*range(40), 41, 42, 43, 50} == ids


def test_documents_with_short_lines_of_their_own_stay(spark):
    footer = "Printed by the made-up village press"
    texts = [f"Plum\nSalt\n{footer}", f"Rain\nMoss\nFern\n{footer}", f"Salt\n{footer}", f"\n \n{footer}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in line_dedup.with_own_lines(docs).collect()}
    assert kept == {0: texts[0], 1: "Rain\nMoss\nFern"}


def test_stages_run_in_order(spark, sf0001):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "line_dedup", "near_duplicates", "packing"]
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 0 and {"doc_id", "sequence_id", "offset"} <= set(packed.columns)
