"""Recall of the search along curves, on more vectors than are compared as a whole."""

import numpy as np

from factorlake.llm import neighbours


def test_curves_find_nine_in_ten_of_many_vectors(spark):
    vectors = np.random.default_rng(9).normal(size=(12_000, 32))
    table = spark.createDataFrame([(at, row.tolist()) for at, row in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = neighbours.nearest(table, table.where("vec_id % 100 = 0")).collect()
    found = {(row.query_id, row.vec_id) for row in rows}
    true = set()
    for at in range(0, len(vectors), 100):
        far = ((vectors - vectors[at]) ** 2).sum(axis=1)
        far[at] = np.inf
        true |= {(at, int(other)) for other in np.argpartition(far, 10)[:10]}
    assert len(found) == len(true) == 1200 and len(found & true) >= 0.9 * len(true)
