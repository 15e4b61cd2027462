"""Embedding operators and ranked search against brute force, on small tables with odd rows made up for these tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from paylake.llm import embedding_duplicates, ranked_search
from paylake.llm.eigenpairs import count_above, leading_eigenpairs, tridiagonal
from paylake.llm.embedding_duplicates import fit_tables, similar_vectors
from paylake.llm.ranked_search import best_documents
from paylake.llm.whitening import whitened_vectors

VECTORS = "vec_id long, embedding array<float>, label int, size string, id string"
ODD = [None, [], [0.0] * 8, [1.0, None, *[0.0] * 6], [float("nan")] * 8, [float("inf"), *[1.0] * 7]]


def made_vectors(count: int, length: int = 8) -> list[list[float]]:
    """Loose groups, so that some cosines lie close to 0.9 on either side, and exact copies."""
    random = np.random.default_rng(3)
    centres = random.standard_normal((count // 6, length))
    rows = centres[random.integers(0, len(centres), count)] + random.standard_normal((count, length)) * 0.3
    rows[::10] = rows[5]
    return rows.astype(np.float32).tolist()


def table(spark, rows):
    return spark.createDataFrame([(k, row, 1, "extra", "extra") for k, row in enumerate(rows)], VECTORS)


def linked(rows, least=0.9):
    found = {}
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            a, b = np.asarray(a, float), np.asarray(b, float)
            if len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                found.setdefault(i, set()).add(j)
                found.setdefault(j, set()).add(i)
    return found


def test_similar_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 16)  # several blocks of one bucket
    rows = made_vectors(120)
    links = linked(rows)
    root = list(range(len(rows)))
    for _ in rows:
        for one, others in links.items():
            root[one] = min(root[one], *(root[other] for other in others))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(table(spark, rows + ODD)).collect()}
    wanted = {k: (len(links.get(k, ())), root[k], root[k] == k) for k in range(len(rows))}
    assert found == wanted | {len(rows) + k: (0, len(rows) + k, True) for k in range(len(ODD))}
    assert similar_vectors(table(spark, rows).limit(0)).count() == 0


def test_tables_find_most_pairs_and_no_others(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BUCKET_ROWS", 40)
    rows = made_vectors(900, 24)
    links = linked(rows)
    found = {r.vec_id: r.n_links for r in similar_vectors(table(spark, rows)).collect()}
    assert all(count <= len(links.get(k, ())) for k, count in found.items())
    assert sum(found.values()) >= 0.95 * sum(map(len, links.values()))


def test_rows_that_repeat_an_id_are_one_node(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (3, [0.01, 1.0]), (None, [1.0, 0.0]), (4, [1.0, 0.0, 0.0])]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in found) == [(0, 0, 0), (1, 2, 1), (1, 2, 1), (2, 1, 1), (3, 1, 1), (4, 0, 4)]


def test_bits_are_balanced():
    units = np.random.default_rng(1).standard_normal((2000, 16)) + 0.3
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    tables = fit_tables(units, 100_000, 0.9)
    share = (units @ tables.directions > tables.cuts).mean(axis=0)
    assert tables.width > 3 and np.abs(share - 0.5).max() < 0.01


def test_vectors_that_all_look_alike_are_compared_whole():
    units = np.random.default_rng(1).standard_normal((500, 16)) + 3
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    assert fit_tables(units, 2_000, 0.9).width == 0


@pytest.mark.parametrize("values", [[5.0, 5, 5, 1, 1, 0, 0], [1e4, 1e-3, 1e-3], [2.0], [0.0, 0.0], list(range(40))])
def test_eigenpairs_with_ties_and_zeros(values):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values),) * 2))[0]
    matrix = turn * np.array(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 16)
    wanted = sorted((v for v in values if v), reverse=True)[:16]
    assert np.allclose(found, wanted, rtol=1e-9, atol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10 * max(values, default=0) + 1e-15)
    diagonal, off, _ = tridiagonal(matrix)
    assert count_above(diagonal, off, 0.5) == sum(v > 0.5 for v in values)


def test_whitening_equals_a_library_decomposition(spark):
    rows = made_vectors(150, 20)
    found = whitened_vectors(table(spark, rows + ODD)).toPandas()
    # The zero vector has entries like any other.
    ids = [*range(150), 152] if len(ODD[2]) == 20 else list(range(150))
    x = np.floor(64 * np.array(rows, dtype=np.float64)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    wide = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(wide.index) == ids and list(wide.columns) == list(range(1, 17))
    assert np.allclose(np.abs(wide), np.abs((x - fit.mean(axis=0)) @ vectors / np.sqrt(values)), atol=1e-8)
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert (found[found.component == 1].set_index("vec_id").deviation.loc[ids] == deviation).all()
    assert (found.n == len(fit)).all() and (found.identity_error < 1e-9).all()
    assert np.allclose(found[found.vec_id == 0].sort_values("component").explained, values / np.trace(np.cov(fit.T, bias=True)))


def test_whitening_without_variance_has_no_rows(spark):
    assert whitened_vectors(table(spark, []).limit(0)).count() == 0
    assert whitened_vectors(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitened_vectors(table(spark, [[], None])).count() == 0


WORDS = "ba do ke li mu Ran tol vix é 7up".split()


def made_texts(count: int, seed: int) -> list[str]:
    random = np.random.default_rng(seed)
    return [" ".join(random.choice(WORDS, random.integers(1, 40), p=np.arange(1, 11) / 55)) + f", w{k % 50}." for k in range(count)]


def brute_ranking(documents, items, most=10):
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    held = [(i, terms(text)) for i, text in documents]
    held = [(i, own, own.total()) for i, own in held if own]
    total, words = len(held), sum(n for _, _, n in held)
    holders = Counter(term for _, own, _ in held for term in own)
    answer = []
    for item, text in items:
        scores = []
        for i, own, n in held:
            m = 25 + 75 * n * total // words
            score = sum(k * math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t, k in terms(text).items() if t in own)
            scores += [(-score, i)] if score > 0 and i is not None else []
        answer += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(answer)


@pytest.mark.parametrize("query_bytes", [500_000, 200])
def test_ranked_search_equals_scoring_everything(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    documents = [*enumerate(made_texts(700, 1)), (700, None), (701, ""), (702, "..."), (703, "é " * 20_000), (None, "ba ba w1"), (5, "w2 w2"), (5, "w2 w2")]
    items = [*enumerate(made_texts(12, 2)), (12, None), (13, ""), (14, "nowhere"), (15, "w2"), (15, "ba ba BA")]
    docs = spark.createDataFrame([(i, text, 1, "extra") for i, text in documents], "doc_id long, text string, size int, terms string")
    asked = spark.createDataFrame([(i, text, "extra") for i, text in [*items, items[0]]], "item_id long, text string, rank string")
    assert sorted(map(tuple, best_documents(docs, asked).collect())) == brute_ranking(documents, items)
    assert best_documents(docs.limit(0), asked).count() == best_documents(docs, asked.limit(0)).count() == 0


def test_trees_skip_documents_that_cannot_win():
    """Far groups of documents stay unopened once good ones are found."""
    random = np.random.default_rng(4)
    group = np.repeat(np.arange(16), 64)
    terms = np.stack([group * 4 + k for k in range(4)], axis=1).ravel()
    values = random.integers(1000, 1100, len(terms))
    tree = ranked_search.BallTree(np.arange(0, len(terms) + 1, 4), terms, values, np.ones(64))
    query = np.zeros(64)
    query[:4] = 1
    reach = query @ tree.centres + 2 * tree.radii
    leaves = reach[1 << tree.depth :]
    exact = [tree.leaf(k, query.astype(np.int64))[1].max() for k in range(len(leaves))]
    assert (leaves >= exact).all() and (leaves > 4000).sum() == 1
