"""Near vectors against all pairs; the vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from rollcall.llm.near_vectors import link_vectors, same_step, table_plan

COLUMNS = "vec_id long, embedding array<float>, node string, code int"


def components(near: np.ndarray) -> np.ndarray:
    least = np.arange(len(near))
    for _ in range(len(near)):
        least = np.where(near | np.eye(len(near), dtype=bool), least, len(near)).min(axis=1)
    return least


@pytest.mark.parametrize("block_rows", [2000, 16])
def test_links_and_groups_match_all_pairs(spark, block_rows):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((30, 16))
    # A third of all vectors are near copies of one, and some are equal to others.
    made = centres[np.where(draw.random(240) < 0.33, 0, draw.integers(0, 30, 240))]
    made = (made + 0.2 * draw.standard_normal(made.shape) * draw.random((240, 1))).astype(np.float32)
    made[200:230] = made[0]
    table = spark.createDataFrame([(i, v.tolist(), "x", 1) for i, v in enumerate(made)], COLUMNS)
    found = {row.vec_id: row for row in link_vectors(table, bucket_rows=50, missed=1e-6, block_rows=block_rows).collect()}
    unit = made.astype(float) / np.linalg.norm(made.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    least = components(near)
    for i in range(len(made)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[i].sum(), least[i], least[i] == i)


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    rows = [(i, v, "x", 1) for i, v in enumerate([*odd, *odd, [1.0, 0.0], [2.0, 0.0], [1.0, 0.0, 0.0]])]
    rows += [(None, [1.0, 0.0], "x", 1), (12, [3.0, 0.1], "x", 1)]
    found = sorted(map(tuple, link_vectors(spark.createDataFrame(rows, COLUMNS)).collect()), key=str)
    alone = [(i, 0, i, True) for i in range(12)] + [(14, 0, 14, True), (None, 0, None, True)]
    assert found == sorted([*alone, (12, 2, 12, True), (12, 2, 12, True), (13, 2, 12, False)], key=str)
    assert link_vectors(spark.createDataFrame([], COLUMNS)).collect() == []


def test_tables_follow_the_rows_and_the_least_cosine():
    assert same_step(0.1) > same_step(1.0) > same_step(1.4) > 0
    few, many = table_plan(1_000, 0.9, 1000, 0.01), table_plan(1_000_000, 0.9, 1000, 0.01)
    assert many[0] > few[0] and many[1] > few[1] and table_plan(0, 0.9, 1000, 0.01)[1] >= 1
