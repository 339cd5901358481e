"""Hard negatives against the SQL that states them."""

import duckdb
import numpy as np

from keyline.llm import vector_tiles
from keyline.llm.hard_negatives import HARD_NEGATIVES_SQL, hard_negatives

COLUMNS = "vec_id long, embedding array<double>, label int, rank int, score string"


def mined(rows):
    return sorted(map(tuple, hard_negatives(rows, "id % 100 = 0").collect()))


def test_negatives_equal_sql(spark):
    """Invented vectors with copies, ties, zero scores and unusable rows."""
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((4, 12))
    vectors = [(i, (centres[i % 4] * 0.7 + rng.standard_normal(12) * 0.5).tolist(), int(rng.integers(4))) for i in range(900)]
    vectors += [(1000 + i, vectors[i % 3][1], 1) for i in range(40)] + [(1100, [0.0] * 12, 2), (1101, [0.0] * 12, 2), (1102, [0.0] * 12, 3)]
    vectors += [(1200, None, 1), (1300, vectors[0][1], None), (1400, [None] * 12, 1), (1500, [float("nan")] * 12, 1)]
    rows = spark.createDataFrame([(*v, 1, "x") for v in vectors], COLUMNS)
    con = duckdb.connect()
    con.register("given", rows.toPandas())
    con.execute("CREATE VIEW vectors AS SELECT vec_id, embedding, CAST(label AS INTEGER) AS label FROM given WHERE vec_id < 1200")
    expected = sorted(con.execute(HARD_NEGATIVES_SQL).fetchall())
    assert len(expected) > 100 and mined(rows.repartition(5)) == expected


def test_huge_scores_stay_exact_and_few_rows_suffice(spark):
    big = 2.0**23
    rows = [(0, [big, 1.0], 1), (1, [big, 1.0], 1), (2, [big * 0.5, 3.0], 2), (3, [big * 0.95, 0.0], 2)]
    top, near = 2**62 + 2**16, 2**61 + 3 * 2**16
    assert mined(spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS)) == [(0, 1, 1, 2, top, near)]
    assert mined(spark.createDataFrame([], COLUMNS)) == []
    assert mined(spark.createDataFrame([(0, [1.0], 1, 1, "x")], COLUMNS)) == []


def test_repeated_rows_are_separate_candidates(spark):
    rows = [(0, [1.0], 1), (0, [1.0], 1), (5, [1.0], 1), (7, [0.5], 2), (7, [0.5], 2)]
    assert [r[:4] for r in mined(spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS))] == [(0, 5, 1, 7), (0, 5, 2, 7)]


def test_anchor_vectors_meet_all_tiles_without_a_join_on_the_driver(spark):
    found = hard_negatives(spark.createDataFrame([(i, [1.0, i / 9], i % 2, 1, "x") for i in range(9)], COLUMNS), "id % 100 = 0")
    found.collect()
    assert "CartesianProduct" in found._jdf.queryExecution().executedPlan().toString()


def test_negatives_do_not_depend_on_the_cut_into_tiles(spark, monkeypatch):
    """Full windows take only better rows from later tiles, also where many scores are equal."""
    rng = np.random.default_rng(3)
    vectors = np.round(rng.standard_normal((600, 6)) + 1).tolist()
    rows = spark.createDataFrame([(i, v, int(rng.integers(3)), 1, "x") for i, v in enumerate(vectors)], COLUMNS).coalesce(1)
    whole = mined(rows)
    monkeypatch.setattr(vector_tiles, "TILE_ROWS", 32)
    monkeypatch.setattr(vector_tiles, "SLICE_ROWS", 2)
    assert len(whole) > 100 and mined(rows) == whole
