"""Stages of the corpus pipeline on incomplete and repeated rows. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline as P

DOCS = "doc_id long, text string, lang string"


def _text(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


def test_texts_stay_when_no_language_is_known(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "some words", None), (2, "日本語", None), (3, "12 ...", None), (4, None, None), (5, "", None)], DOCS)
    assert sorted(r.doc_id for r in P.keep_known_languages(spark, docs, scratch_dir).collect()) == [1, 2]


def test_one_row_of_each_near_duplicate_group_stays(spark, scratch_dir):
    rows = [(1, _text("a")), (1, _text("a")), (2, _text("a") + " more"), (3, _text("b")), (None, _text("b")), (None, _text("c")),
            (None, _text("c")), (None, _text("c") + " more"), (4, _text("d")), (4, _text("e")), (5, _text("f"))]
    docs = spark.createDataFrame([(*row, "en") for row in rows], DOCS)
    kept = [(r.doc_id, r.text.split()[0]) for r in P.drop_near_duplicates(spark, docs, scratch_dir).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(1, "a0"), (3, "b0"), (None, "c0"), (4, "d0"), (4, "e0"), (5, "f0")]


def test_leaks_go_without_an_id(spark, scratch_dir):
    spark.createDataFrame([(1, _text("a"))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(None, "x " + _text("a"), "en"), (None, _text("b"), "en"), (1, _text("a"), "en"), (1, _text("c"), "en")], DOCS)
    kept = [(r.doc_id, r.text.split()[0]) for r in P.drop_benchmark_leaks(spark, docs, scratch_dir).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(None, "b0"), (1, "c0")]


def test_stages_keep_columns_of_any_name_and_take_empty_tables(spark, scratch_dir):
    spark.createDataFrame([(1, _text("z"))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    names = ["document_key", "Document_Key_", "shared_id", "component_id", "n", "low", "_language", "_toxicity", "score"]
    rows = [(1, _text("a"), "en", *names), (2, _text("b"), "en", *names), (None, _text("c"), None, *names)]
    docs = spark.createDataFrame(rows, ", ".join([DOCS, *(f"{name} string" for name in names)]))
    for name, stage in P.STAGES[:-1]:
        got = stage(spark, docs, scratch_dir)
        assert got.columns == docs.columns, name
        assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str), name
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0, name
    assert P.encode_pieces(spark, docs.limit(0), scratch_dir).count() == 0
