"""Vector codes against plain k-means on whole numbers."""

import numpy as np

from tableshift.llm import codebooks


def plain_codebooks(vectors, entries, parts, rounds):
    """Codebooks of vectors (in order of their ids) by the definition."""
    pieces = np.array(vectors).reshape(len(vectors), parts, -1)
    books = pieces[:entries].transpose(1, 0, 2).copy()
    for _ in range(rounds):
        for p in range(parts):
            nearest = ((pieces[:, p, None] - books[p]) ** 2).sum(axis=2).argmin(axis=1)
            for e in set(nearest.tolist()):
                books[p, e] = pieces[nearest == e, p].sum(axis=0) // (nearest == e).sum()
    return books


def test_codes_match_brute_force(spark):
    rng = np.random.default_rng(4)
    # Small whole numbers give many ties; a third of the vectors are equal.
    vectors = [[2, -1, 0, 3, 3, 0]] * 100 + rng.integers(-6, 7, (200, 6)).tolist()
    order = rng.permutation(300).tolist()
    df = spark.createDataFrame([(k, vectors[k], "old") for k in order], "id long, vector array<long>, code string").repartition(5)
    books = codebooks.fit_codebooks(df, entries=5, parts=3, rounds=4)
    assert np.array_equal(books, plain_codebooks(vectors, 5, 3, 4))
    coded = codebooks.encode(df, books)
    assert coded.columns == ["id", "code", "error"]
    for r in coded.collect():
        apart = ((np.array(vectors[r["id"]]).reshape(3, 1, 2) - books) ** 2).sum(axis=2)
        assert r["code"] == "".join(f"{k:02x}" for k in apart.argmin(axis=1)) and r["error"] == apart.min(axis=1).sum()


def test_large_numbers_stay_exact():
    members, entries = np.array([[2 ** 28 + 1, 0]]), np.array([[2 ** 28, 0], [2 ** 28 + 1, 1], [2 ** 28 + 2, 1]])
    assert [x.tolist() for x in codebooks.nearest_entry(members, entries)] == [[0], [1]]


def test_few_or_no_vectors_and_uneven_parts(spark):
    none = spark.createDataFrame([], "id long, vector array<long>")
    books = codebooks.fit_codebooks(none)
    assert books.shape[1] == 0 and codebooks.encode(none, books).count() == 0
    two = spark.createDataFrame([(1, [1, 2, 3]), (2, [4, 5, 6])], none.schema)
    books = codebooks.fit_codebooks(two, parts=2)
    assert books.tolist() == [[[1, 2], [4, 5]], [[3, 0], [6, 0]]]
    assert [r["code"] for r in codebooks.encode(two, books).orderBy("id").collect()] == ["0000", "0101"]
