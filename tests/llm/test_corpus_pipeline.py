"""Stages of the corpus pipeline on small, made-up documents with odd rows."""

from collections import Counter

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(i, n=30):
    return " ".join(f"w{i}x{k}" for k in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in rows], COLUMNS)


def test_repeated_rows_come_once(spark):
    rows = [(i, made_up(i), "web") for i in range(6)] + [(2, made_up(2), "web")] * 3 + [(3, made_up(99), "web"), (9, made_up(4), "web")]
    kept = corpus_pipeline.drop_near_copies(spark, documents(spark, rows), "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter({(i, t): 1 for i, t, _ in rows if i != 9})


def test_mixing_places_each_row_once_an_epoch(spark):
    rows = [(i, made_up(i), "web") for i in range(6)] + [(2, made_up(2), "web")] * 3 + [(3, made_up(99), "web")]
    docs = documents(spark, rows)
    mixed = corpus_pipeline.mix_by_temperature(spark, docs, "")
    assert mixed.columns == docs.columns
    assert Counter(mixed.collect()) == Counter(docs.collect())


def test_rows_without_an_id_stay(spark):
    rows = [(i, made_up(i, 60), "web") for i in range(4)] + [(None, made_up(i, 60), "web") for i in (1, 1, 7)]
    docs = documents(spark, rows)
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_by_temperature):
        assert Counter(stage(spark, docs, "").collect()) == Counter(docs.collect())
