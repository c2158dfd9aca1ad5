"""Ranked search, personal data and whitening against plain computations, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from latewing.llm import lexical_search, personal_data, whitening

DOCS = "doc_id long, text string, id string, score long"


def _words(rnd, vocabulary, most):
    return " ".join(rnd.choices(vocabulary, range(len(vocabulary), 0, -1), k=rnd.randint(1, most)))


@pytest.fixture(scope="module")
def library(spark):
    rnd = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "straße", "日本語"]
    rows = [(i, _words(rnd, vocabulary, 120)) for i in range(700)]
    rows += [(1000 + i, rows[3][1].upper()) for i in range(90)]  # many equal scores
    rows += [(None, rows[5][1]), (8, rows[8][1]), (2000, None), (2001, ""), (2002, " ,;\n"), (2003, "w1-w2 " * 50_000)]
    items = [(i, _words(rnd, vocabulary, 40)) for i in range(30)]
    items += [items[0], (31, rows[3][1]), (32, None), (33, "?!"), (34, "nowhere"), (5, "w7 another text")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS).repartition(5)
    return rows, items, docs, spark.createDataFrame(items, "item_id long, text string")


def _plain_ranking(rows, text, k):
    terms = lambda t: [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    docs = [(i, terms(t)) for i, t in rows]
    n_docs, total = sum(bool(t) for _, t in docs), sum(len(t) for _, t in docs)
    found = Counter(w for _, t in docs for w in set(t))
    asked = set(terms(text))
    weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found[w] + 1))) for w in asked}
    scores = []
    for i, t in docs:
        m, counts = 50 + 50 * len(t) * n_docs // total, Counter(t)
        score = sum(weight[w] * (10**9 * counts[w] // (1000 * counts[w] + 20 * m)) for w in asked)
        if score > 0:
            scores.append((-score, -1 if i is None else i, i))
    return [(i, -s) for s, _, i in sorted(scores, key=lambda x: x[:2])[:k]]


@pytest.mark.parametrize("k", [3, 50])
def test_ranked_documents(library, k, monkeypatch):
    rows, items, docs, queries = library
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 20)  # two passes
    monkeypatch.setattr(lexical_search, "TREE_ROWS", 200)  # several trees in a task
    monkeypatch.setattr(lexical_search, "LEAF_ROWS", 8)
    got = {}
    for r in lexical_search.rank_documents(docs, queries, k).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    for item, text in set(items) - {(5, items[5][1]), (5, "w7 another text")}:
        want = [(n, i, s) for n, (i, s) in enumerate(_plain_ranking(rows, text, k), 1)]
        assert sorted(got.get(item, [])) == want
    both = [x for text in (items[5][1], "w7 another text") for x in _plain_ranking(rows, text, k)]
    assert sorted((i, s) for _, i, s in got[5]) == sorted(both)


def test_search_without_documents_or_queries(library):
    _, _, docs, queries = library
    assert lexical_search.rank_documents(docs.limit(0), queries).count() == 0
    none = lexical_search.rank_documents(docs, queries.limit(0))
    assert none.count() == 0 and none.columns == ["query_id", "rank", "id", "score"]


def test_balls_hold_their_rows():
    rnd = np.random.default_rng(3)
    table = rnd.random((500, 40)) * (rnd.random((500, 40)) < 0.2) * 1e6
    table[100:300] = table[0]
    row, column = np.nonzero(table)
    tree = lexical_search.BallTree(500, 40, row, column, table[row, column])
    for level, (centres, radii) in enumerate(zip(tree.centres, tree.radii)):
        ball = tree.ball >> (len(tree.radii) - 1 - level)
        assert (np.linalg.norm(table - centres[ball], axis=1) <= radii[ball]).all()
    sizes = np.bincount(tree.ball)
    assert sizes.max() - sizes.min() <= 1 and sizes.max() <= lexical_search.LEAF_ROWS


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(number):
    odd = [int(d) for d in reversed(number)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(odd)) % 10 == 0


def _plain_spans(text):
    kept = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            number = re.sub("[^0-9]", "", m[0])
            good = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 13 <= len(number) <= 19 and _luhn(number),
                "phone": lambda: 9 <= len(number) <= 15,
            }
            if good[kind]():
                kept.append((kind, m.start(), m.end()))
    return kept


# Invented people, numbers and addresses.
ODD_TEXTS = [
    None,
    "",
    "plain words",
    "a.b@mail.example.com_x@second.example.org and x@y and @a.b and a@b.c@d.e",
    "1.2.3.4.5.6.7.8 300.1.1.1 007.0.0.255 1.2.3 0.0.0.0",
    "4111 1111 1111 1111, 4111-1111-1111-1112 and 41111111111111111111111",
    "+1 (555) 010-9999, +49 30 1234567 + 5 +1",
    "\u0001\u0002 é日𝄞 one@two.example 𝄞 10.0.0.1 \u0001 +44 20 7946 0958",
    "x." * 30_000 + "@" + "y." * 30_000 + "z " + "7 " * 30_000 + "1." * 3000,
    " ".join(f"user{i}@host{i % 7}.example 10.1.{i % 300}.9" for i in range(3000)),
]


def test_spans_with_fixed_rules_equal_a_plain_search(spark):
    rnd = random.Random(11)
    texts = ODD_TEXTS + ["".join(rnd.choices("ab1259.@+-( )_é", k=rnd.randint(1, 90))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(4)
    rows = personal_data.find_personal_data(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] in PLAIN]
        assert got == _plain_spans(texts[r["id"]])


def test_checksums_and_context_words(spark):
    # Invented accounts and numbers.
    texts = {
        "pay to GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay to GB83 WEST 1234 5698 7654 32 now": [],
        "IBAN: DE89370400440532013000": ["iban"],
        "my phone is (555) 010-4477": ["national_phone"],
        "part (555) 010-4477 of the series": [],
        "SSN 123-45-6789": ["social_security"],
        "SSN 666-45-6789": [],
        "code 123-45-6789": [],
    }
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    found = {r["id"]: [s["kind"] for s in r["spans"]] for r in personal_data.find_personal_data(docs).collect()}
    assert list(texts.values()) == [found[i] for i in range(len(texts))]
    scores = [personal_data.find_personal_data(docs.limit(0).union(spark.createDataFrame([(1, t, "", 1)], DOCS))).first()["spans"][0]["score"] for t in ("10.0.0.1", "server 10.0.0.1")]
    assert scores[0] < scores[1] <= 1
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_eigenpairs(size):
    rnd = np.random.default_rng(size)
    base = rnd.standard_normal((size, size))
    for matrix in (base @ base.T, np.eye(size), np.diag(np.arange(size) // 2 + 1.0), np.ones((size, size)), base @ base.T * 1e9):
        diagonal, side, q = whitening.tridiagonal(matrix)
        rebuilt = q @ (np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)) @ q.T
        assert np.allclose(rebuilt, matrix, atol=1e-12 * np.abs(matrix).max())
        count = min(4, size)
        values = whitening.leading_eigenvalues(diagonal, side, count)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], atol=1e-12 * np.abs(matrix).max() * size)
        vectors = whitening.eigenvectors(diagonal, side, values) @ q.T
        assert np.allclose(vectors @ vectors.T, np.eye(count), atol=1e-10)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-9 * np.abs(matrix).max() * size)


def test_whitened_vectors(spark):
    rnd = np.random.default_rng(5)
    vectors = (rnd.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    good = rows + [(1000 + i, rows[0][1]) for i in range(200)]  # copies count once
    bad = [(2000, None), (2001, [None] * 6), (2002, [float("nan")] * 6), (2003, [1.0] * 5 + [float("-inf")])]
    table = spark.createDataFrame([(*r, 7) for r in good + bad], "vec_id long, embedding array<float>, x int").repartition(4)
    found = whitening.whiten(table).collect()
    assert len(found) == 4 * len(good) and {r["identity_error"] for r in found if r["identity_error"] < 1e-8} == {found[0]["identity_error"]}
    x = np.floor(256 * vectors.astype(float)).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    spread = np.cov(fitted.T, bias=True)
    values, directions = np.linalg.eigh(spread)
    own = dict(good)
    for r in found:
        mine = np.floor(256 * np.array(own[r["id"]])).astype(np.int64)
        value, direction = values[-r["component"]], directions[:, -r["component"]]
        want = (mine - sums / n) @ direction / math.sqrt(value)
        assert r["n"] == n and int(r["deviation"]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(mine, sums))
        assert abs(abs(r["whitened"]) - abs(want)) < 1e-8 and math.isclose(r["explained"], value / np.trace(spread), rel_tol=1e-9)


def test_vectors_that_do_not_vary(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    flat = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0]), (None, [1.0, 0.0])], schema)).collect()
    assert len(flat) == 6 and {r["component"] for r in flat} == {1, 2}
    huge = whitening.whiten(spark.createDataFrame([(1, [3e9, 2.0]), (2, [-3e9, 1.0])], schema)).collect()
    assert {r["component"] for r in huge} == {1} and int(huge[0]["deviation"]) > 2**63

