"""Languages told apart by cross-parsing, on made-up words."""

import numpy as np

from tableshift.llm import language
from tests.oracle import data_root


def made_up_text(rng, syllables, n):
    """Invented words of one to three of the syllables."""
    return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(n))


def test_automaton_knows_exactly_the_strings_of_its_text():
    rng = np.random.default_rng(1)
    for _ in range(30):
        text = rng.integers(0, 3, 25).tolist()
        following = language.suffix_automaton(text)
        for _ in range(60):
            string, state = rng.integers(0, 3, rng.integers(1, 7)).tolist(), 0
            for symbol in string:
                state = None if state is None else following[state].get(symbol)
            assert (state is not None) == any(text[k:k + len(string)] == string for k in range(len(text)))


def test_phrases_match_brute_force(monkeypatch):
    monkeypatch.setattr(language, "PIECE_BYTES", 16)
    rng = np.random.default_rng(2)
    known = {"x": [b"abcab", b"bbca"], "y": [b"cc"]}
    texts = [bytes(rng.choice(list(b"abcd "), rng.integers(0, 60)).tolist()) for _ in range(40)]

    def phrases(text, samples):
        count = 0
        for piece in (text[k:k + 16] for k in range(0, len(text), 16)):
            while piece:
                n = max([k for k in range(1, len(piece) + 1) if any(piece[:k] in s for s in samples)], default=1)
                piece, count = piece[n:], count + 1
        return count

    found = language.LanguageModel.fit(known).phrases(texts)
    assert found.tolist() == [[phrases(t, known["x"]), phrases(t, known["y"])] for t in texts]


def test_held_out_texts_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ka", "lö", "ma", "tsch"]}
    rows = [(k, made_up_text(rng, syllables[name], 30), name) for k, name in enumerate(["aa", "bb"] * 60)]
    model = language.fit_languages(spark.createDataFrame([*rows[:60], (900, None, "aa"), (901, "12", "cc"), (902, "x", None)], "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb"]
    long_text = made_up_text(rng, syllables["bb"], 400_000)  # over 1 MiB
    odd = [(1000, None, "aa"), (1001, "", None), (1002, "12 ?! \n", "aa"), (1003, long_text, None), (1004, "ЖЖ", None)]
    docs = spark.createDataFrame([(*r, "old") for r in [*rows[60:], rows[60], *odd]], "doc_id long, text string, lang string, score string")
    found = language.identify_languages(docs, model)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    pred = {}
    for r in found.collect():
        assert 0 <= r["score"] <= 1 and pred.setdefault(r["doc_id"], r["lang_pred"]) == r["lang_pred"]
    assert all(pred[k] == name for k, _, name in rows[60:])
    assert [pred[k] for k in range(1000, 1005)] == ["und", "und", "und", "bb", "aa"]


def test_nothing_to_learn_or_predict(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.fit_languages(none)
    some = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert [tuple(r) for r in language.identify_languages(some, model).collect()] == [(1, "text", "und", 0.0)]
    assert language.identify_languages(none, language.LanguageModel.fit({"a": [b"b"]})).count() == 0


def test_sample_is_bounded_and_repeatable(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat(char(97 + id % 26), 50) AS text", "'a' AS lang")
    one, two = (language.fit_languages(docs.repartition(n), sample_docs=40, sample_chars=10) for n in (1, 3))
    assert np.array_equal(one.steps[0], two.steps[0]) and 2 ** one.phrase_bits[0] <= 40 * 11 + 1


def test_held_out_accuracy_on_documents(spark):
    root = str(data_root() / "sf0.1")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    held_out = language.document_languages(spark, root).filter("held_out").join(docs, "doc_id")
    assert held_out.filter("lang = lang_pred").count() >= 0.99 * held_out.count()
