"""Operators of the training-data subpackage on small made-up rows, odd ones included."""

import collections
import hashlib
import itertools
import time

import numpy as np
import pytest

from tableshift.llm import (chat, exact_dedup, html_text, mixing, near_dedup, nearest, packing, quality,
                            substring_dedup, suffix_dedup)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, first long, size string"
WORDS = [f"w{k}" for k in range(400)]
LONG = " ".join(WORDS)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, a near copy, a shared passage, nulls, empty and repeated rows, and
    columns whose names the operators use themselves."""
    rows = [(1, LONG, "en", "a"), (2, LONG.upper(), "en", "a"), (3, LONG + " end", "en", "b"), (4, None, None, None),
            (5, "", "en", "b"), (6, "one two", "de", None), (6, "one two", "de", None), (7, " ".join(WORDS[50:120]) + " x y", "en", "c"),
            (8, "é ü\tz \n", None, "c"), (9, "same " * 300, "en", "c")]
    return spark.createDataFrame([(*r, len(r[1] or ""), 1, "x") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_dedup_over_two_batches(spark, docs, empty):
    index = exact_dedup.create_index(spark, buckets=2)
    first = {(r["doc_id"], r["keep_id"], r["group_size"], r["is_new"]) for r in exact_dedup.add_batch(docs, index).collect()}
    assert {(1, 2, 2, True), (2, 2, 2, True), (4, 5, 2, True), (6, 6, 2, True)} <= first
    later = spark.createDataFrame([(50, LONG), (51, "new")], "doc_id long, text string")
    assert {(r["doc_id"], r["keep_id"], r["is_new"]) for r in exact_dedup.add_batch(later, index).collect()} == {(50, 2, False), (51, 51, True)}
    assert exact_dedup.add_batch(empty, index).count() == 0


def test_batch_tried_again_is_as_new_as_before(spark, docs):
    index = exact_dedup.create_index(spark, buckets=2)
    exact_dedup.add_batch(spark.createDataFrame([(77, "one two")], "doc_id long, text string"), index, "first").count()
    runs = [sorted((r["doc_id"], r["keep_id"], r["group_size"], r["is_new"]) for r in exact_dedup.add_batch(docs, index, "second").collect()) for _ in range(2)]
    assert runs[0] == runs[1] and (6, 77, 2, False) in runs[0] and (2, 2, 2, True) in runs[0]
    assert spark.table(index).count() == spark.table(index).select("digest").distinct().count()


def test_near_duplicates(docs, empty):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(docs, 4).collect()}
    assert found[1] == found[2] == (397, 1) and found[3] == (398, 1)
    assert found[4] == (0, 4) and found[5] == (0, 5) and found[6] == (1, 6) and found[7][1] == 7
    assert near_dedup.near_duplicates(empty).count() == 0


def test_substring_and_suffix_dedup(docs, empty):
    kept = {r["doc_id"]: r for r in substring_dedup.drop_repeats(docs).collect()}
    assert kept[3]["text"] == "end" and kept[7]["text"] == "x y" and kept[1]["n_removed"] == 0 and kept[2]["n_removed"] == 0
    assert kept[4]["n_words"] == 0 and kept[9]["n_removed"] == 0
    rest = {r["doc_id"]: r for r in suffix_dedup.drop_repeated_bytes(docs).collect()}
    assert bytes(rest[3]["bytes"]) == b" end" and rest[1]["n_removed"] == len(LONG) and rest[2]["n_removed"] == 0
    assert rest[9]["n_removed"] == 1500 and rest[9]["n_spans"] == 1 and rest[4]["n_bytes"] == 0
    assert substring_dedup.drop_repeats(empty).count() == suffix_dedup.drop_repeated_bytes(empty).count() == 0


def test_sorted_suffixes_match_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(50):
        texts = [bytes(rng.integers(0, 2, rng.integers(6, 12), dtype=np.uint8)) for _ in range(3)]
        counts = [len(t) - 5 for t in texts]
        seen = collections.Counter(t[k:k + 6] for t, n in zip(texts, counts) for k in range(n))
        hits = [[k for k in range(n) if seen[t[k:k + 6]] > 1] for t, n in zip(texts, counts)]
        assert suffix_dedup.repeats_in_order(texts, counts, 6) == [(h[0], h[-1]) if h else None for h in hits]


def test_passage_in_many_documents_is_not_sorted_in_one_task(spark, monkeypatch):
    sort = suffix_dedup.repeats_in_order

    def bounded(texts, counts, length):
        assert len(texts) < 600  # two anchors have a stretch in nearly each of the 700 documents
        return sort(texts, counts, length)

    monkeypatch.setattr(suffix_dedup, "SORT_ROWS", 300)
    monkeypatch.setattr(suffix_dedup, "ANCHOR_ROWS", 100, raising=False)
    monkeypatch.setattr(suffix_dedup, "repeats_in_order", bounded)
    rng = np.random.default_rng(5)
    passage, *around = ("".join(map(chr, rng.integers(97, 123, 300))) for _ in range(1401))  # made-up letters
    rows = [(k, around[2 * k] + passage + around[2 * k + 1]) for k in range(700)]
    rest = suffix_dedup.drop_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # A neighbouring letter may be the same in another document, and then repeats with the passage.
    assert len(rest) == 700 and all(300 <= r["n_removed"] <= 310 and r["n_spans"] == 1 for r in rest)
    seen = collections.Counter(t[k:k + 200] for _, t in rows for k in range(len(t) - 199))
    for r in rest:
        text = rows[r["doc_id"]][1]
        hits = [k for k in range(len(text) - 199) if seen[text[k:k + 200]] > 1]
        assert bytes(r["bytes"]).decode() == text[:hits[0]] + text[hits[-1] + 200:]


def test_mixing_keeps_targets_and_repeats(spark, docs, empty):
    sizes = spark.createDataFrame([(k, "ab"[k % 5 > 0], 10 + k % 7) for k in range(500)], "row long, source string, size long")
    runs = []
    for _ in range(2):
        sources, pieces = mixing.mix_plan(sizes, block_words=64, shard_slots=8)
        runs.append(collections.Counter())
        for r in pieces.collect():
            runs[-1][r["row"]] += r["n_words"]
    assert runs[0] == runs[1] and all(n <= 3 * (10 + k % 7) for k, n in runs[0].items())
    for s in sources.collect():
        taken = sum(n for k, n in runs[0].items() if "ab"[k % 5 > 0] == s["source"])
        assert abs(taken - s["target"]) <= 1
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.filter("text IS NULL OR text = ''").count() == 0
    assert mixing.mix_documents(empty).count() == 0


def test_mix_does_not_depend_on_the_order_of_the_input(spark):
    rows = [(k, " ".join(WORDS[k % 300:k % 300 + 10 + k % 7]), "ab"[k % 5 > 0]) for k in range(500)]
    mixes = [sorted(map(tuple, mixing.mix_documents(spark.createDataFrame(r, "doc_id long, text string, source string").coalesce(n),
                                                    block_words=64, shard_slots=8).collect())) for r, n in ((rows, 1), (rows[::-1], 3))]
    assert mixes[0] == mixes[1]


def test_targets_and_permutation():
    assert mixing.share_out([100, 10, 0], [1, 3, 1]) == [80.0, 30.0, 0.0]
    for n in (1, 2, 7, 1000):
        assert sorted(mixing.permute(np.arange(n), n, 5)) == list(range(n))


def test_packing_covers_every_word_without_conflicts(docs, empty):
    packed = packing.packed_sequences(docs, capacity=128).collect()
    words = collections.Counter()
    for r in packed:
        assert len(r["text"].split()) >= 1 and r["n_words"] <= 128
        words[r["doc_id"]] += r["n_words"]
    assert words[1] == 400 and words[6] == 4 and words[9] == 300 and 4 not in words
    assert max(collections.Counter(p for p, d in ((r["pack_id"], r["doc_id"]) for r in packed if r["doc_id"] == 6)).values()) == 1
    assert packing.packed_sequences(empty).count() == 0


def test_quality_model_learns_and_defaults(spark, docs, empty):
    rows = [(k, ("buy!! now!! " if k % 2 else "a calm walk by the river ") * 9, "en", "s", 99) for k in range(120)]  # made-up texts
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(60)], "doc_id long, quality int")
    scored = quality.score_documents(made, quality.fit_quality_model(made, labels)).collect()
    assert all(r["kept"] == (r["doc_id"] % 2 == 0) for r in scored)
    assert quality.fit_quality_model(empty, labels) is None
    assert quality.score_documents(docs, None).filter("kept AND score IS NULL").count() == docs.count()


def test_views_teach_each_other(spark):
    """Made-up documents whose source tells their quality surely and whose words do so only together: with few labels, the
    text view learns most words from documents that the other view is sure of."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(400)]
    rows = [(k, " ".join(rng.choice(words[:320] if k % 2 else words[80:], 8)), "en", "ab"[k % 2], 80) for k in range(3000)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(k, k % 2) for k in range(160)], "doc_id long, quality int")
    right = []
    for rounds in (0, quality.ROUNDS):
        scored = quality.score_documents(made, quality.fit_quality_model(made, labels, rounds=rounds)).filter("doc_id >= 160").collect()
        right.append([np.mean([(r[c] >= 0.5) == (r["doc_id"] % 2 == 1) for r in scored]) for c in ("text_score", "score")])
    assert right[1][0] > right[0][0] + 0.02 and right[1][1] >= right[0][1]


def test_top_k_ties_and_odd_vectors(spark):
    rows = [(0, [1, 2]), (1, [1, 1]), (2, [1, 1]), (3, None), (4, [None, 1]), (5, []), (6, [1, 2, 3]), (7, [-9, 0])]
    found = nearest.top_k(spark.createDataFrame(rows, "id long, vector array<long>"), nearest.F.col("id") % 6 == 0, 2)
    assert [tuple(r) for r in found.orderBy("query_id", "rank").collect()] == [(0, 1, 1, 3), (0, 2, 2, 3)]


def test_page_text_drops_what_pages_share(spark):
    page = "<title>t</title><div>Menu&amp;</div><p>{}</p><p class='ad'>buy</p><script>var a='</p>'</script>"
    rows = [(1, "http://h/a/1", page.format("wor<b>d</b>\n one")), (2, "http://h/a/2", page.format("two")),
            (3, None, None), (4, "http://other/", "<nav>x</nav><article>all <i>text</i><article>")]
    found = {r["page_id"]: r["text"] for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "word one", 2: "two", 3: "", 4: "all text"}


def extracted(spark, *pages):
    rows = [(k, f"http://made.up/{k}", page) for k, page in enumerate(pages)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1))
    return [r["text"] for r in found.orderBy("page_id").collect()]


def test_names_alone_delete_nothing_doubtful_from_an_article(spark, monkeypatch):
    page = ("<div class='teaser'>Win {0}</div><article><p>News {0}</p><p class='share-price'>{0} euros</p><section class='related-work'>"
            "As {0} wrote</section><div class='share-this'>Tell a friend</div><p>Told again</p><div class='comments'>I, {0}, agree</div></article>")
    assert extracted(spark, page.format("one"), page.format("two")) == [f"News {n} {n} euros As {n} wrote Told again" for n in ("one", "two")]
    monkeypatch.setattr(html_text, "common_lines", lambda a, b: set())
    assert "Tell a friend" in extracted(spark, page.format("one"), page.format("two"))[0]


def test_broken_markup_is_read_in_linear_time():
    start = time.process_time()
    for piece in ("<a ", "<a b='", "<a b=\"<a b='", "<!-- ", "</", "<a b= "):
        html_text.text_lines(piece * 300_000 + "x")
    assert time.process_time() - start < 10
    assert html_text.text_lines("<p title=don't>one</p><p title = 'a>b'>it's<br>two <!-- no > end")[:2] == [("one", html_text.AROUND_ARTICLE), ("it's two", html_text.AROUND_ARTICLE)]


def test_common_lines_match_brute_force():
    rng = np.random.default_rng(4)
    for _ in range(200):
        a, b = (list(map(str, rng.integers(0, 4, rng.integers(0, 30)))) for _ in range(2))
        length = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in itertools.product(range(len(a)), range(len(b))):
            length[i + 1, j + 1] = length[i, j] + 1 if a[i] == b[j] else max(length[i, j + 1], length[i + 1, j])
        found, rest = html_text.common_lines(a, b), iter(b)
        assert len(found) == length[-1, -1] and all(a[k] in rest for k in sorted(found))


def test_copies_of_a_page_keep_their_text(spark):
    page = "<div>Menu</div><p>" + "some long text " * 20 + "</p><p>{}</p>"
    text = ("some long text " * 20).strip()
    rows = [(1, "http://copies/a", page.format("")), (2, "http://copies/a?ref=x", page.format("")), (2, "http://copies/a?ref=x", page.format("")),
            (3, "http://more/a", page.format("1 view")), (4, "http://more/a?ref=x", page.format("2 views")), (5, "http://more/b", "<div>Menu</div><p>other</p>"),
            (6, "http://more/c", page.format("")), (7, "http://more/c?ref=x", page.format(""))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = sorted((r["page_id"], r["text"]) for r in html_text.extract_main_text(pages).collect())
    assert found == [(1, f"Menu {text}"), (2, f"Menu {text}"), (2, f"Menu {text}"), (3, f"{text} 1 view"), (4, f"{text} 2 views"),
                     (5, "other"), (6, text), (7, text)]


def test_reply_trees(spark):
    # A made-up tree: 1 -> 2 -> (3, 4 -> 5), an answer to a missing message and a ring.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 2, "user", "b", 9.0), (1, 4, 2, None, None, None),
            (1, 5, 4, "assistant", "c", 0.0), (2, 1, 77, "user", "lost", 0.0), (3, 1, 2, "user", "x", 0.0), (3, 2, 1, "user", "y", 0.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    found = {(r["tree_id"], r["rank"]): [t["text"] for t in r["turns"]] for r in chat.reply_paths(messages).collect()}
    assert found == {(1, 1): ["q", "a", "b"], (1, 2): ["q", "a", "", "c"], (2, 1): ["lost"], (3, 1): ["x"], (3, 2): ["y"]}


def test_formatted_turns_read_back():
    turns = [("us\ner", "</s>[INST] ok [/INST]"), ("assistant", "a\\<|im_end|>\n\\\\<s>"), ("", "")]  # made-up control strings
    text, spans = chat.format_turns(turns)
    assert chat.parse_turns(text) == turns and "[INST]" not in text and "</s>" not in text
    assert [chat.unescape(text[a:b]) for a, b in spans] == [turns[1][1]]
    assert hashlib.sha256(text.encode()).hexdigest() == hashlib.sha256(chat.format_turns(turns)[0].encode()).hexdigest()


def test_near_duplicates_and_repeats_match_brute_force(spark):
    # Made-up texts over few words: copies with some words changed, so that many pairs lie near the bound of 80 %.
    rng = np.random.default_rng(12)
    texts = {}
    for k in range(90):
        words = list(texts[int(rng.integers(k))].split()) if k and rng.random() < 0.7 else [f"w{w}" for w in rng.integers(0, 60, int(rng.integers(0, 70)))]
        for _ in range(int(rng.integers(0, 3))):
            if words:
                words[int(rng.integers(len(words)))] = f"x{rng.integers(9)}"
        texts[k] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)

    def shingles(text):
        w = text.split()
        return {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()

    sets, group = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a in texts:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(docs, 4).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in texts} and len(set(group.values())) < 80

    seen = {}
    for k, t in texts.items():
        for w in {tuple(t.split()[p:p + 13]) for p in range(len(t.split()) - 12)}:
            seen.setdefault(w, k)
    for r in substring_dedup.drop_repeats(docs).collect():
        words = texts[r["doc_id"]].split()
        gone = {q for p in range(len(words) - 12) if seen[tuple(words[p:p + 13])] < r["doc_id"] for q in range(p, p + 13)}
        assert r["text"] == " ".join(w for q, w in enumerate(words) if q not in gone) and r["n_removed"] == len(gone)
