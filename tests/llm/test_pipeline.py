"""Every stage of the document pipeline on small made-up rows, odd ones included."""

import numpy as np
import pytest

import corpus_pipeline
from tableshift.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score double, _row long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: good prose and advertising, exact and near copies, nulls and clashing columns."""
    rng, path = np.random.default_rng(6), str(tmp_path_factory.mktemp("corpus"))
    words = [f"word{k}" for k in range(500)]
    prose = [" ".join(rng.choice(words, 60)) for _ in range(80)]
    texts = [*prose, *["BUY!! now!! " * 20 + p[:30] for p in prose[:40]], prose[0].upper(), prose[1] + " end", None, ""]
    rows = [(k, t, "en", "ab"[k % 2], len(t or ""), "own", 0.5, k) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 80)) for k in range(0, 120, 2)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_what_they_should(spark, folder, tmp_path):
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        found.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids.append({r["doc_id"] for r in docs.collect()})
    good, distinct, apart, mixed = ids
    assert set(range(80)) <= good and not good & set(range(80, 120))
    assert good - distinct == {0} | ({122} & good) and distinct - apart == {121}
    assert mixed <= apart and docs.filter("kept <> 'own' OR _row <> doc_id").isEmpty()


def test_each_stage_takes_an_empty_table(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_only_the_result_stays_on_disk(spark, folder):
    from pathlib import Path
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.iterdir())
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0 and len(set(root.iterdir()) - before) == 1


def test_texts_that_stay_are_not_shuffled(spark, folder):
    docs, key = spark.read.parquet(f"{folder}/documents.parquet"), "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(key, "-1")
    try:
        for stage in (corpus_pipeline.keep_distinct, corpus_pipeline.keep_one_of_near):
            plan = stage(spark, docs, folder)._jdf.queryExecution().executedPlan().toString()
            first, *_ = plan.split("SortMergeJoin")
            assert "FileScan parquet" in first and "hashpartitioning(doc_id" not in first
    finally:
        spark.conf.unset(key)


def test_repeated_documents_stay_once(spark, tmp_path):
    """Made-up rows: a document that comes twice, one without an id, and a text with two ids."""
    rows = [(1, "one of a kind"), (2, "comes twice"), (2, "comes twice"), (3, "has two ids"), (4, "has two ids"), (None, "has no id")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_distinct(spark, docs, "").collect()) == [1, 2, 4]
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_one_of_near(spark, docs, "").collect()) == [1, 2, 3]
