"""Pipeline stages on documents that are repeated or lack a doc_id."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_row_stays_per_group_with_or_without_doc_id(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcd"}
    rows = [(7, "a"), (7, "a"), (9, "a"), (None, "a"), (None, "b"), (None, "b"), (None, "c"), (3, "d")]
    docs = spark.createDataFrame([(i, texts[name], "en", "s", 1) for i, name in rows], SCHEMA)
    found = [(row.doc_id, row.text[0]) for row in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(found, key=str) == [(3, "d"), (7, "a"), (None, "b"), (None, "c")]


def test_mixing_draws_rows_without_doc_id_one_by_one(spark):
    # Half of the documents have no doc_id; the sources are of unequal size.
    rows = [(None if i % 2 else i, f"word number {i}", "en", "small" if i % 10 < 2 else "big", 1) for i in range(2000)]
    kept = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "")
    named = kept.where("doc_id IS NOT NULL").count()
    assert 0 < named < 1000
    assert abs(kept.where("doc_id IS NULL").count() - named) < 100


def test_tokens_take_one_python_worker_per_task(spark, capsys):
    docs = spark.createDataFrame([(1, "Hello  wörld, again", "en", "s", 1), (2, None, "en", "s", 0)], SCHEMA)
    tokens = corpus_pipeline.tokenize(spark, docs, "")
    tokens.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [(row.round_trips, row.n_tokens == len(row.ids), row.n_tokens > 0) for row in tokens.orderBy("doc_id").collect()] == [
        (True, True, True), (True, True, False)]
