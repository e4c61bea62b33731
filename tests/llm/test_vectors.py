"""Links and classes of vectors against a comparison of all pairs."""

import numpy as np

from logwarden.llm.vector_graph import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n long"


def test_links_reach_recall_and_never_exceed_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(900, 24))
    v = np.concatenate([centres, centres[rng.integers(0, 300, 1500)] + rng.normal(size=(1500, 24)) * 0.15,
                        centres[:1] + rng.normal(size=(700, 24)) * 0.1, centres[5:6].repeat(40, 0)]).astype(np.float32)
    label = np.where(np.arange(len(v)) % 9 == 0, 2, 1)
    rows = [(i, x.tolist(), int(k), 0) for i, (x, k) in enumerate(zip(v, label))]
    odd = [(9001, None, 1, 0), (9002, [0.0] * 24, 1, 0), (9003, [float("nan")] * 24, 1, 0), (9004, v[0].tolist(), None, 0)]
    got = near_duplicate_vectors(spark.createDataFrame(rows + odd, SCHEMA)).toPandas().set_index("vec_id")
    unit = v.astype(float) / np.linalg.norm(v.astype(float), axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(true, False)
    links = got.loc[range(len(v)), "n_links"].to_numpy()
    assert (links <= true.sum(1)).all()
    assert links.sum() >= 0.9 * true.sum()
    assert links.sum() % 2 == 0  # every link counts at both of its ends
    low = np.arange(len(v))
    for _ in range(50):
        low = np.minimum(low, np.where(true, low, len(v)).min(1))
    assert (got.loc[range(len(v)), "component_id"].to_numpy() == low).mean() > 0.98
    assert got.loc[[9001, 9002, 9003, 9004], "n_links"].tolist() == [0] * 4
    assert got["kept"].equals(got["component_id"] == got.index)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
