"""The corpus pipeline: stages take effect and clean documents stay."""

from __future__ import annotations

import corpus_pipeline as P


def test_stages(spark, data_root):
    for name in ("odd", "sf0.001"):
        folder = f"{data_root}/{name}"
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for stage, function in P.STAGES:
            kept = function(spark, docs, folder)
            if stage != "token_files":
                assert kept.columns == docs.columns
                if stage != "source_mix":
                    assert 0.7 * docs.count() < kept.count() <= docs.count()
            kept = spark.createDataFrame(kept.collect(), kept.schema)
            if stage == "token_files":
                assert kept.count() == docs.count()
            docs = kept


def test_rows_without_ids_and_clashing_names(spark, data_root):
    """Made-up rows: null ids keep their texts apart, repeated rows become one, and other columns come through."""
    texts = ["first text about rivers and hills", "second text on trains and stations", "third text of cooks and kitchens"]
    rows = [(None, t, "kept", 1) for t in texts] + [(7, "a fourth text with nothing in common at all", "kept", 2)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string, text_hash int")
    for stage in (P.drop_near_duplicates, P.drop_benchmark_leaks):
        docs = spark.createDataFrame(stage(spark, docs, f"{data_root}/sf0.001").collect(), docs.schema)
        assert sorted(r.text for r in docs.collect()) == sorted({r[1] for r in rows})
        assert {r.row_key for r in docs.collect()} == {"kept"} and docs.columns == ["doc_id", "text", "row_key", "text_hash"]


def test_one_id_with_different_texts(spark):
    """Made-up rows: a spare copy goes, another text with its id stays."""
    copied, other = "one text about rivers and hills that is there twice", "quite another text of cooks and their kitchens"
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, other)], "doc_id long, text string")
    assert sorted(P.drop_near_duplicates(spark, docs, "").collect()) == [(1, copied), (2, other)]


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in P.keep_known_languages(spark, docs, "").collect()] == [1]


def test_text_without_a_clear_language_goes(spark, data_root):
    """Made-up rows: one text changes its language every 60 characters, the others are documents of one language each."""
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    known = docs.where("lang is not null and length(text) between 300 and 3000").orderBy("doc_id").collect()
    first = {r.lang: r.text[:240] for r in reversed(known)}
    mixed = " ".join(text[at:at + 60] for at in range(0, 240, 60) for text in first.values())
    more = [(-1, mixed, None), (None, mixed, None), (-2, "1234 5678", None), (-3, None, None)]
    more += [(-10 - i, text, None) for i, text in enumerate(first.values())]
    kept = P.keep_known_languages(spark, docs.unionByName(spark.createDataFrame(more, docs.schema)), folder).collect()
    assert {r.doc_id for r in kept if r.doc_id is None or r.doc_id < 0} == {-10 - i for i in range(len(first))}
    assert len(kept) > 0.995 * docs.count()
