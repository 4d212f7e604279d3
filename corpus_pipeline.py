"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a table with the columns of ``documents``. Its result
has to be written before the next stage starts: that one begins by deleting what earlier stages left on disk.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm import exact_dedup, mixing, near_dedup, packing, quality
from tableshift.operators.joins import join_large, materialize, sift
from tableshift.session import free_shuffles, recorded_work_dirs, remove_work_dirs
from tableshift.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Intermediate tables of the stages so far.
_leftovers: list[str] = []


def _tidy(stage: Stage) -> Stage:
    """A stage that first deletes the intermediate tables of earlier ones, unless ``docs`` still reads them."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if _leftovers:
            read = {part for file in docs.inputFiles() for part in file.split("/")}
            done = [path for path in _leftovers if path.rsplit("/", 1)[-1] not in read]
            remove_work_dirs(spark, done)
            _leftovers[:] = [path for path in _leftovers if path not in done]
        free_shuffles(spark)
        with recorded_work_dirs() as made:
            result = stage(spark, docs, sf_dir)
        _leftovers.extend(made)
        return result

    return run_stage


@_tidy
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them where no classifier could be learned."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    own = {c: f"_own_{c}" for c in docs.columns if c.lower() in ("text_score", "metadata_score", "score", "kept")}
    scored = quality.score_documents(docs.withColumnsRenamed(own), model).filter("kept")
    return scored.select(*[F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns])


def _one_each(docs: DataFrame, found: DataFrame, kept: str) -> DataFrame:
    """The documents with a row in ``found`` that is ``kept``, each once however often its row repeats.

    ``found`` has one row for each of ``docs``. Most documents stay, and their texts stay where they are: only those that may
    have to go or that repeat are shuffled.
    """
    rows = found.groupBy("doc_id").agg(F.count_if(F.expr(kept)).alias("rows"))
    others = materialize(rows.filter("rows <> 1"), "others")
    unsure, single = sift(docs.filter("doc_id IS NOT NULL"), others, "doc_id")
    single = single.unionByName(join_large(unsure, others, "doc_id", "left_anti"))
    repeated = others.filter("rows > 1")
    if repeated.isEmpty():
        return single
    return single.unionByName(join_large(unsure, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


@_tidy
def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    index = exact_dedup.create_index(spark)
    kept = _one_each(docs, exact_dedup.add_batch(docs, index), "is_new AND doc_id = keep_id")
    spark.sql(f"DROP TABLE {index}")
    return kept.select(docs.columns)


@_tidy
def keep_one_of_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _one_each(docs, near_dedup.near_duplicates(docs), "doc_id = component_id").select(docs.columns)


@_tidy
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the shares that the sources are to have."""
    return mixing.mix_documents(docs)


@_tidy
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences; no sequence holds two stretches of one document that the mix repeated."""
    return packing.packed_sequences(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("MinHash near-dedup", keep_one_of_near),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written and read again, and return the packed sequences.

    Only the last result stays on disk.
    """
    docs, before = read_table(spark, sf_dir, "documents"), []
    for name, stage in STAGES:
        with recorded_work_dirs() as made:
            docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        *leftovers, written = made
        remove_work_dirs(spark, [*before, *leftovers])
        before = [written]
    return docs
