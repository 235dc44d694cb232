"""Near-duplicate vectors against a full comparison."""

import numpy as np

from eventlens.llm.embeddings import near_duplicate_vectors


def test_links_equal_full_comparison(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 24))
    vectors = np.concatenate([base, np.repeat(base[:3], 30, axis=0) + 0.05 * rng.normal(size=(90, 24)), base[:2]])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, []), (905, [float("inf")] + [1.0] * 23), (906, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {row.vec_id: row for row in near_duplicate_vectors(table).collect()}
    assert len(found) == len(rows) + len(odd)
    assert all(found[i].n_links == linked[i].sum() - 1 for i in range(len(rows)))
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)
    assert found[60].component_id == 0 and not found[60].kept
    assert near_duplicate_vectors(table.limit(0)).count() == 0
