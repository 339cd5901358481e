"""Vector searches against brute force."""

import numpy as np
import pytest

from keyline.llm import neighbours, top_scores, vector_tiles

RNG = np.random.default_rng(0)


@pytest.fixture(scope="module")
def vectors(spark):
    """Invented vectors with copies, ties and unusable rows."""
    rows = [(i, v.tolist()) for i, v in enumerate(RNG.standard_normal((400, 16)))]
    rows += [(1000 + i, rows[0][1]) for i in range(30)] + [(2000, [0.0] * 16)]
    odd = [(3000, None), (3001, []), (3002, [None] * 16), (3003, [float("nan")] * 16), (3004, [float("inf")] + [0.0] * 15), (3005, [1.0]), (None, [1.0] * 16)]
    return spark.createDataFrame([(*r, 1, 2) for r in rows + odd], "vec_id bigint, embedding array<double>, rank int, id int")


def usable(vectors, zero):
    rows = sorted((r.vec_id, r.embedding) for r in vectors.collect() if r.vec_id is not None and r.vec_id < (3000 if zero else 2000))
    return np.array([i for i, _ in rows]), np.array([v for _, v in rows])


def expected(ids, data, every, k):
    out = {}
    for i in np.flatnonzero(ids % every == 0):
        scores = data @ data[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), scores[j]) for j in best]
    return out


def answers(rows):
    out = {}
    for r in sorted(rows.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_integer_scores_equal_brute_force(vectors):
    ids, data = usable(vectors, zero=True)
    assert answers(top_scores.top_scores(vectors, "id % 50 = 0")) == expected(ids, np.floor(data * 1024).astype(int), 50, 10)


def test_scores_beyond_floating_point_stay_exact(spark):
    rows = spark.createDataFrame([(0, [2.0**20, 1.0]), (1, [2.0**20, 1.0]), (2, [2.0**20, 2.0]), (3, [1e300, 0.0])], "vec_id bigint, embedding array<double>")
    found = answers(top_scores.top_scores(rows, "id = 0"))
    assert found == {0: [(3, 2**63 - 1), (2, 2**60 + 2**21), (1, 2**60 + 2**20)]}


def test_neighbours_have_exact_scores_and_high_recall(vectors):
    ids, data = usable(vectors, zero=False)
    truth, found = expected(ids, data, 10, 20), answers(neighbours.nearest(vectors, "id % 10 = 0"))
    assert truth.keys() == found.keys()
    place = {i: n for n, i in enumerate(ids.tolist())}
    recall = []
    for query, rows in found.items():
        assert len(rows) == 20 and query not in dict(rows)
        for i, score in rows:
            assert score == pytest.approx(data[place[i]] @ data[place[query]])
        recall.append(sum(score >= truth[query][-1][1] - 1e-9 for _, score in rows) / 20)
    assert np.mean(recall) >= 0.9


def test_few_or_no_rows(vectors):
    few = vectors.where("vec_id in (0, 1, 2)")
    assert len(answers(neighbours.nearest(few, "id = 0"))[0]) == len(answers(top_scores.top_scores(few, "id = 0"))[0]) == 2
    for search in (neighbours.nearest, top_scores.top_scores):
        assert search(vectors.limit(0), "id = 0").collect() == []


@pytest.mark.parametrize("search", [top_scores.top_scores, neighbours.nearest])
def test_query_vectors_are_never_gathered_on_the_driver(vectors, search):
    found = search(vectors, "id % 10 = 0")
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "BroadcastExchange" not in plan


def test_later_tiles_give_only_rows_that_can_still_be_among_the_best():
    rows, queries = np.floor(RNG.standard_normal((500, 8)) * 100), np.floor(RNG.standard_normal((3, 8)) * 100)
    scores = queries @ rows.T
    least = np.sort(scores, axis=1)[:, -4].astype(np.int64)
    q, r, found = top_scores.tile_top(10)(np.arange(500), rows, b"")(np.array([1000, 1001, 1002]), queries, least)
    assert np.bincount(q).tolist() == [4, 4, 4] and (found == scores[q, r]).all() and (found >= least[q]).all()


def test_collisions_are_counted_exactly_for_any_number_of_rows():
    for rows in (1, 2, 3, 100, 101):
        blocks = RNG.integers(0, neighbours.BLOCKS, (rows, neighbours.HASHES)).astype(np.uint8)
        windows = RNG.random((5, neighbours.HASHES, neighbours.BLOCKS)) < 0.6
        counts = np.array([[window[np.arange(neighbours.HASHES), row].sum() for row in blocks] for window in windows])
        at_least = neighbours._window_counts(blocks)
        for least in (1, 77, neighbours.HASHES):
            assert (at_least(windows, least) == (counts >= least)).all()
        assert at_least(np.ones_like(windows), neighbours.HASHES).all()


def test_places_are_those_of_nonzero():
    for shape in ((1, 1), (3, 5), (7, 64), (0, 4)):
        chosen = RNG.random(shape) < 0.2
        assert all((a == b).all() for a, b in zip(vector_tiles.places(chosen), np.nonzero(chosen), strict=True))


def test_results_do_not_depend_on_the_cut_into_tiles(spark, monkeypatch):
    data = np.floor(RNG.standard_normal((300, 8)) * 3)  # many equal scores
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id bigint, embedding array<double>")
    for name, size in (("TILE_ROWS", 16), ("QUERY_ROWS", 8), ("SLICE_ROWS", 4)):
        monkeypatch.setattr(vector_tiles, name, size)
    found = answers(top_scores.top_scores(rows.coalesce(1), "id % 10 = 0", scale=1))
    assert found == expected(np.arange(300), data.astype(int), 10, 10)
