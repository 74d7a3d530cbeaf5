"""Vector operators against brute force in numpy, with odd rows among them."""

from __future__ import annotations

import numpy as np
import pytest

from stationlake.llm import near_vectors, product_search

ODD = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]


def test_largest_products_match_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = np.floor(draw.standard_normal((900, 16)) * np.exp(draw.normal(0, 1, (900, 1))) * 20)
    vectors[100:400] = vectors[7]  # a third are copies, so ties decide
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(ODD)]
    table = spark.createDataFrame(rows, "id bigint, vector array<double>")
    found = product_search.largest_products(table, table.where("id % 20 = 0 and id < 900"), 5).toPandas()
    assert found.query_id.nunique() == 45
    zero = np.vstack((vectors, np.zeros(16)))
    ids = np.append(np.arange(900), 1002)
    for query, own in found.groupby("query_id"):
        scores = zero @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((ids, -scores))[:5]
        own = own.sort_values("rank")
        assert own.vec_id.tolist() == ids[best].tolist() and own.score.tolist() == scores[best].tolist()


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(6)
    vectors = draw.standard_normal((600, 16))
    vectors[50:200] = vectors[3] + 0.15 * draw.standard_normal((150, 16))  # a loose cluster
    vectors[200:260] = 2 * vectors[9]  # copies of another length
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(ODD)]
    found = near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).toPandas().set_index("id").sort_index()
    assert len(found) == len(rows)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert found.links.iloc[:600].sum() >= 0.95 * links.sum() and (found.links.to_numpy()[:600] <= links).all()
    assert found.component.loc[50:199].nunique() == 1 and found.component.loc[230] == 9
    assert (found.links.iloc[600:] == 0).all() and (found.component.iloc[600:] == found.index[600:]).all()


@pytest.mark.parametrize("bits", [6, 9, 12])
def test_simulated_pairs_set_the_count(bits):
    """Up to 16 million vectors, pairs at the limit still collide more than once."""
    count, window, lists = near_vectors.calibrate(64, bits, 0.9)
    assert count >= 2 and window > 0 and lists >= near_vectors.LISTS


def test_no_vectors_give_no_rows(spark):
    table = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    assert near_vectors.near_vector_groups(table).count() == 0
    table = spark.createDataFrame([], "id bigint, vector array<double>")
    assert product_search.largest_products(table, table).count() == 0
