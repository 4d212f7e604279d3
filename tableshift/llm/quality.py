"""Quality classifier trained by co-training on two views of a document.

One classifier sees only the text, the other only the metadata (source, language, length). Each starts
from labelled documents. In every round both judge all documents without a label, and each learns from those
that the other is sure of: Spark sums what they add to its loss, weighted so that classes keep their shares.
A view keeps what it learned only if it then does better on labelled rows kept back from training, and both views
together no worse. Both are calibrated on those rows, and a last small model weighs them into one score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm.words import word_hashes
from tableshift.operators.joins import materialize
from tableshift.session import recorded_work_dirs, remove_work_dirs
from tableshift.sources.tables import read_table

# Labelled documents that the models are fitted on, at most. Everything else covers all documents.
SAMPLE_ROWS = 4000
GRAM_FEATURES = 512
TEXT_FEATURES = GRAM_FEATURES + 4
METADATA_FEATURES = 128
VIEWS = ("text", "metadata")
# Added to the length when shares are taken, so that a very short text shows little either way.
SHORT_BYTES, SHORT_WORDS = 100, 15
ROUNDS = 3
# A view teaches the other one the labels that it gives at least this probability.
CONFIDENT = 0.95
# Summed gradients are whole numbers of this unit, so that the order of adding changes nothing.
UNIT = 2.0 ** -20


def text_features(text: str | None) -> np.ndarray:
    """How often each hashed sequence of three bytes occurs, as square roots of shares, and the shares of
    words that repeat the word before, of other repeated words, of capitals and of ASCII symbols."""
    data, counts, signs = (text or "").encode(), np.zeros(GRAM_FEATURES), np.zeros(2)
    for at in range(0, len(data), 1 << 20):
        b = np.frombuffer(data[at:at + (1 << 20) + 2], np.uint8).astype(np.uint32)
        grams = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D))
        counts += np.bincount((grams ^ grams >> np.uint32(15)) % np.uint32(GRAM_FEATURES), minlength=GRAM_FEATURES)
        signs += [((b >= 65) & (b <= 90)).sum(), ((b > 32) & (b < 48)).sum() + ((b > 57) & (b < 65)).sum() + ((b > 90) & (b < 97)).sum() + ((b > 122) & (b < 127)).sum()]
    words = word_hashes(data, fold_case=True)
    again = (words[1:] == words[:-1]).sum()
    repeats = np.array([again, len(words) - len(np.unique(words)) - again]) / (len(words) + SHORT_WORDS)
    grams = np.sqrt(counts / (counts.sum() + SHORT_BYTES))
    return np.concatenate([grams, repeats, signs / (len(data) + SHORT_BYTES)]).astype(np.float32)


def metadata_features(source: str | None, lang: str | None, n_chars: float | None) -> np.ndarray:
    """Source, language and order of length, each as one of its own hashed features."""
    out = np.zeros(METADATA_FEATURES, np.float32)
    length = -1 if n_chars is None or n_chars != n_chars else int(max(n_chars, 0)).bit_length()
    for name, value, first, size in (("source", source, 0, 64), ("lang", lang, 64, 32), ("length", length, 96, 32)):
        out[first + zlib.crc32(f"{name}={value}".encode()) % size] = 1
    return out


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 12, start: np.ndarray | None = None,
                 slope: np.ndarray | float = 0.0) -> np.ndarray:
    """Logistic regression with an intercept by Newton's method.

    With ``start``, further rows count too, of which only the slope of their loss at ``start`` is known; they are taken to
    curve it as ``x`` does at most.
    """
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    weights, penalty = np.zeros(x.shape[1]), np.r_[np.full(x.shape[1] - 1, ridge), 1e-6]
    if start is None:
        start, bend = weights, np.zeros((x.shape[1],) * 2)
    else:
        weights, bend = start.copy(), x.T @ x / 4
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + np.diag(penalty) + bend
        step = np.linalg.solve(curve, x.T @ (y - p) - penalty * weights - slope - bend @ (weights - start))
        weights = weights + step * min(1, 20 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-3:
            break
    return weights


@dataclass
class QualityModel:
    """Weights of both views and of the model that combines their log-odds."""

    text: np.ndarray
    metadata: np.ndarray
    combine: np.ndarray

    def score(self, text: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b = _probability(text, self.text), _probability(metadata, self.metadata)
        return a, b, _probability(_odds(a, b), self.combine)


def _odds(*views: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log(np.clip(p, 1e-6, 1 - 1e-6) / np.clip(1 - p, 1e-6, 1)) for p in views])


def calibrated(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The same view with its log-odds stretched and shifted to fit rows that it was not trained on."""
    stretch, shift = fit_logistic(_odds(_probability(x, weights)), y, ridge=1.0)
    return np.r_[weights[:-1] * stretch, weights[-1] * stretch + shift]


def lessons(pool: DataFrame, teachers: list[np.ndarray], learners: list[np.ndarray]) -> dict[tuple[int, int], np.ndarray]:
    """What each view can learn from the other over all rows of ``pool`` (text, metadata).

    Per view and label: the slope of the view's loss, summed over the documents to which the other view surely gives that
    label, followed by their number.
    """
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for b in batches:
            x = [np.frombuffer(b"".join(b[v]), np.float16).reshape(len(b), -1).astype(np.float64) for v in VIEWS]
            for view, label in product((0, 1), (0, 1)):
                good = _probability(x[1 - view], teachers[1 - view])
                rows = x[view][(good if label else 1 - good) >= CONFIDENT]
                slopes = (_probability(rows, learners[view]) - label)[:, None] * np.column_stack([rows, np.ones(len(rows))])
                totals[view, label] = totals.get((view, label), 0) + np.r_[np.rint(slopes / UNIT).astype(np.int64).sum(0), len(rows)]
        yield pd.DataFrame([(*key, k, n) for key, total in totals.items() for k, n in enumerate(total)], columns=["view", "label", "at", "n"])

    found: dict[tuple[int, int], np.ndarray] = {}
    for r in pool.select(*VIEWS).mapInPandas(sums, "view int, label int, at int, n long").groupBy("view", "label", "at").agg(F.sum("n").alias("n")).collect():
        total = found.setdefault((r["view"], r["label"]), np.zeros(len(learners[r["view"]]) + 1))
        total[r["at"]] = r["n"] if r["at"] == len(total) - 1 else r["n"] * UNIT
    return found


def co_train(views: list[np.ndarray], labels: np.ndarray, pool: DataFrame, rounds: int = ROUNDS) -> QualityModel | None:
    """Fit both views on rows with ``labels`` (1 or 0) and on the documents of ``pool``. None unless both classes are there.

    Every fourth labelled row is kept back to calibrate, combine and judge the views.
    """
    if len(set(labels)) < 2:
        return None
    held = np.arange(len(labels)) % 4 == 0
    train = ~held
    if min(len(set(labels[held])), len(set(labels[train]))) < 2:
        held = train = np.ones(len(labels), bool)

    def loss(p: np.ndarray) -> float:
        return -np.log(np.clip(np.where(labels[held] == 1, p, 1 - p), 1e-9, 1)).mean()

    def judged(learned: list[np.ndarray]) -> tuple[np.ndarray, QualityModel]:
        sure = [calibrated(w, v[held], labels[held]) for v, w in zip(views, learned)]
        seen = _odds(*(_probability(v[held], w) for v, w in zip(views, sure)))
        model = QualityModel(*sure, fit_logistic(seen, labels[held], ridge=1.0))
        return np.array([loss(p) for p in model.score(*(v[held] for v in views))]), model

    learned = [fit_logistic(v[train], labels[train]) for v in views]
    losses, model = judged(learned)
    for _ in range(rounds):
        before, taught = model, lessons(pool, [model.text, model.metadata], learned)
        for view in (0, 1):
            classes = [taught.get((view, label)) for label in (0, 1)]
            if any(c is None or c[-1] == 0 for c in classes):
                continue  # one class alone would shift the shares of both
            slope = sum(c[:-1] / c[-1] * (labels[train] == label).sum() for label, c in enumerate(classes))
            tried = list(learned)
            tried[view] = fit_logistic(views[view][train], labels[train], start=learned[view], slope=slope)
            new_losses, new_model = judged(tried)
            if new_losses[view] < losses[view] and new_losses[2] <= losses[2]:
                learned, losses, model = tried, new_losses, new_model
        if model is before:
            break
    return model


def described(docs: DataFrame, *keep: str) -> DataFrame:
    """Columns ``keep`` and both views of each document, as arrays of half-precision numbers."""
    @F.pandas_udf("text binary, metadata binary")
    def views(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"text": [text_features(t).astype(np.float16).tobytes() for t in text],
                             "metadata": [metadata_features(*m).astype(np.float16).tobytes() for m in zip(source, lang, n_chars)]})

    return docs.select(*keep, views("text", "source", "lang", "n_chars").alias("_v")).select(*keep, "_v.*")


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, rounds: int = ROUNDS) -> QualityModel | None:
    """Fit on ``sample_rows`` labelled documents, chosen by a hash of doc_id, and on all documents without a label.

    ``labels`` has doc_id and quality (1 good, 0 bad). A document with several labels counts once for each. None, for want
    of anything to learn, unless labelled documents of both classes are there.
    """
    known = labels.filter("quality IS NOT NULL").select("doc_id", "quality")
    chosen = docs.select("doc_id").join(known, "doc_id").orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id", "quality").limit(sample_rows)
    found = sorted(described(docs.join(F.broadcast(chosen), "doc_id"), "doc_id", "quality").collect(),
                   key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), r["doc_id"], r["quality"], r["text"]))
    if not found:
        return None
    views = [np.stack([np.frombuffer(r[v], np.float16) for r in found]).astype(np.float64) for v in VIEWS]
    with recorded_work_dirs() as made:
        pool = materialize(described(docs, "doc_id").join(known, "doc_id", "left_anti"), "document-views")
        model = co_train(views, np.array([float(r["quality"]) for r in found]), pool, rounds)
    remove_work_dirs(docs.sparkSession, made)
    return model


def score_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add text_score, metadata_score, score (probabilities of good quality) and kept to ``docs``.

    A document is kept unless the score says that bad quality is more likely. Without a model, for lack
    of labels of both classes, scores are null and everything is kept. Null and empty texts are scored
    like any other.
    """
    scores = "text_score double, metadata_score double, score double"
    if model is None:
        return docs.select("*", *[F.lit(None).cast("double").alias(c.split()[0]) for c in scores.split(", ")], F.lit(True).alias("kept"))

    @F.pandas_udf(scores)
    def score(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        t = np.stack([text_features(x) for x in text])
        m = np.stack([metadata_features(*x) for x in zip(source, lang, n_chars)])
        return pd.DataFrame(dict(zip(("text_score", "metadata_score", "score"), model.score(t, m))))

    scored = docs.withColumn("_s", score("text", "source", "lang", "n_chars"))
    return scored.select(*[F.col(f"`{c}`") for c in docs.columns], "_s.*", (F.col("_s.score") >= 0.5).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels table."""
    docs = read_table(spark, root, "documents")
    model = fit_quality_model(docs, read_table(spark, root, "labels"))
    return score_documents(docs, model).select("doc_id", "text_score", "metadata_score", "score", "kept")
