"""Language identification by cross-parsing.

The labelled text of each language becomes a suffix automaton, which knows every string that occurs in it. A
document is cut from left to right into phrases, each the longest string that the labelled text holds. Text of
the same language takes few, long phrases. A phrase is worth the bits that name a place in the labelled text,
so languages with more of it get no advantage; the language with the fewest bits wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableshift.sources.tables import read_table

# The automata are fitted on at most this many labelled documents of a language, and on one stretch of at most
# so many characters of each. Predictions always parse whole texts.
SAMPLE_DOCS = 250
SAMPLE_CHARS = 200
UNDETERMINED = "und"

# Texts are parsed in pieces of so many bytes side by side; a phrase ends where its piece ends.
PIECE_BYTES = 256
# Bytes of text parsed at once, which bounds the memory of a task.
BATCH_BYTES = 1 << 23

_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str | None) -> bytes:
    """Lower-case words with one space between them; empty if the text has no letter."""
    words = _NO_LETTERS.sub(" ", (text or "").lower())
    return words.encode("utf-8", "replace") if any(c.isalpha() for c in words) else b""


def suffix_automaton(symbols: Iterable[int]) -> list[dict[int, int]]:
    """For each state the next state by symbol; from state 0, exactly the strings within ``symbols`` can be read."""
    following, shorter, longest, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new, at = len(following), last
        following.append({})
        longest.append(longest[last] + 1)
        shorter.append(0)
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = new
            at = shorter[at]
        if at >= 0:
            known = following[at][symbol]
            if longest[known] > longest[at] + 1:  # split off the strings that now end in two places
                split = len(following)
                following.append(dict(following[known]))
                longest.append(longest[at] + 1)
                shorter.append(shorter[known])
                shorter[known] = split
                while at >= 0 and following[at].get(symbol) == known:
                    following[at][symbol] = split
                    at = shorter[at]
                known = split
            shorter[new] = known
        last = new
    return following


@dataclass
class LanguageModel:
    """One automaton per language as a table of steps, with the column of each byte and the bits of a phrase.

    An entry is the row offset of the next state, or its complement where a new phrase starts.
    """

    languages: list[str]
    columns: np.ndarray
    steps: list[np.ndarray]
    phrase_bits: np.ndarray

    @classmethod
    def fit(cls, texts: dict[str, list[bytes]]) -> LanguageModel:
        """Learn from the texts of each language; texts without letters are to be left out before."""
        languages = sorted(texts)
        joined = [b"\0".join(texts[name]) for name in languages]
        symbols = sorted(set(b"".join(joined)) | {0})  # 0 stands between texts and fills up pieces
        width = len(symbols) + 1  # the last column is for bytes that no language has
        columns = np.full(256, width - 1, np.uint8)
        columns[symbols] = np.arange(len(symbols))
        steps = []
        for text in joined:
            following = suffix_automaton(columns[np.frombuffer(text, np.uint8)].tolist())
            # The row after the last state is where no phrase is open.
            start = np.full(width, ~(len(following) * width), np.int64)
            start[list(following[0])] = [~(s * width) for s in following[0].values()]
            table = np.tile(start, (len(following) + 1, 1))
            for state, ways in enumerate(following):
                table[state, list(ways)] = [s * width for s in ways.values()]
            table[:, 0] = np.arange(len(following) + 1) * width
            steps.append(table.astype(np.int32).ravel())
        return cls(languages, columns, steps, np.log2([len(t) + 1 for t in joined]))

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Number of phrases of each text (rows) in each language (columns)."""
        pieces = [max(1, -(-len(t) // PIECE_BYTES)) for t in texts]
        filled = b"".join(t.ljust(n * PIECE_BYTES, b"\0") for t, n in zip(texts, pieces))
        rows = np.ascontiguousarray(self.columns[np.frombuffer(filled, np.uint8).reshape(-1, PIECE_BYTES).T])
        first = np.cumsum([0, *pieces[:-1]])
        found = []
        for steps in self.steps:
            at = np.full(rows.shape[1], len(steps) - int(self.columns.max()) - 1, np.int64)
            count = np.zeros(rows.shape[1], np.int64)
            for row in rows:
                following = steps.take(at + row)
                started = following >> 31
                count -= started
                at = (following ^ started).astype(np.int64)
            found.append(np.add.reduceat(count, first))
        return np.column_stack(found)

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """Language and score of each text; see :func:`identify_languages`."""
        group, size = [], 0
        for text in texts:
            group.append(letters_only(text))
            size += len(group[-1]) + PIECE_BYTES
            if size >= BATCH_BYTES:
                yield from self._best(group)
                group, size = [], 0
        if group:
            yield from self._best(group)

    def _best(self, texts: list[bytes]) -> Iterator[tuple[str, float]]:
        if not self.languages:
            yield from [(UNDETERMINED, 0.0)] * len(texts)
            return
        for text, bits in zip(texts, self.phrases(texts) * self.phrase_bits):
            best, *others = np.sort(bits)
            yield ((self.languages[int(np.argmin(bits))], 1 - best / others[0] if others else 1.0) if text
                   else (UNDETERMINED, 0.0))


def fit_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn every language that ``labelled`` (doc_id, text, lang) names.

    Rows without a text or lang are passed over. A sample bounded by ``sample_docs`` and ``sample_chars`` is
    taken of each language, chosen by a hash of doc_id; a language without letters in it is not learned.
    """
    usable = labelled.filter("text IS NOT NULL AND lang IS NOT NULL")
    # Thin out by count first, so that no language brings more than a few samples to its task.
    counts = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    place = F.xxhash64("doc_id", F.lit(11))
    share = F.pmod(place, F.lit(1 << 40)) / float(1 << 40)
    near = usable.join(F.broadcast(counts), "lang").filter(share * F.col("n") <= 2 * sample_docs + 20)
    start = F.pmod(F.xxhash64("doc_id", F.lit(12)), F.greatest(F.lit(1), F.length("text") - sample_chars + 1)) + 1
    cut = near.select("lang", place.alias("place"), F.substring("text", start.cast("int"), F.lit(sample_chars)).alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))
    texts: dict[str, list[bytes]] = {}
    for row in cut.withColumn("rank", rank).filter(F.col("rank") <= sample_docs).orderBy("lang", "rank").collect():
        if words := letters_only(row["text"]):
            texts.setdefault(row["lang"], []).append(words)
    return LanguageModel.fit(texts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, from the whole text alone.

    The score tells how much cheaper the best language is than the next: 0 is a tie, which goes to the first
    language by name. Texts that are null or have no letter get ``und`` and 0, and so does every text where
    no language was learned. Columns of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(shared.value.predict(text)), columns=["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*kept, predict("text").alias("_found")).select(*kept, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the rest is held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(docs.filter(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
