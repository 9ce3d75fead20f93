"""Near copies of embeddings against all pairs."""

import numpy as np

from fxlake.llm import lattice

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, cosine=0.98):
    """Links by all pairs of usable vectors of one label and length."""
    def unit(v):
        if not v or None in v or not np.isfinite(v).all() or not np.any(v):
            return None
        v = np.array(v, np.float32).astype(float)
        return v / np.linalg.norm(v)
    units = [unit(r[1]) for r in rows]
    near = [[j for j, other in enumerate(rows) if i != j and row[2] is not None and row[2] == other[2]
             and units[i] is not None and units[j] is not None and len(units[i]) == len(units[j])
             and units[i] @ units[j] >= cosine] for i, row in enumerate(rows)]
    result = []
    for i, row in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        least = min(rows[j][0] for j in seen)
        result.append((row[0], len(near[i]), least, row[0] == least))
    return sorted(result)


def found(spark, rows):
    return sorted(tuple(r) for r in lattice.near_copies(spark.createDataFrame(rows, SCHEMA)).collect())


def clustered(rng, centres, each, noise, dimensions=64):
    points = rng.normal(size=(centres, 1, dimensions))
    points /= np.linalg.norm(points, axis=2, keepdims=True)
    return (points + rng.normal(size=(centres, each, dimensions)) * noise / np.sqrt(dimensions)).reshape(-1, dimensions)


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    vectors = clustered(rng, 30, 12, 0.14).tolist() + clustered(rng, 1, 150, 0.12).tolist()
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0], 0) for i in range(5)] + [(1010, [2 * x for x in vectors[0]], 0), (1011, vectors[0], None)]
    bad = [None, [], [0.0] * 64, [None] * 64, [float("nan")] * 64, [float("inf")] * 64, [1.0, 0.0], [1.0, 0.1], [3.0]]
    rows += [(2000 + i, v, 1) for i, v in enumerate(bad * 2)]
    assert found(spark, rows) == expected(rows)


def test_crowded_cells_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK", 20)
    rows = [(i, v, 7) for i, v in enumerate(clustered(np.random.default_rng(5), 3, 90, 0.12).tolist())]
    assert found(spark, rows) == expected(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert found(spark, []) == []


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(6).normal(size=(500, 8)) * 2
    points = lattice.lattice_point(x)
    own = ((x - points) ** 2).sum(axis=1)
    others = ((x[:, None] - points[:, None] - lattice.STEPS) ** 2).sum(axis=2)
    assert len(lattice.STEPS) == 240 and (own <= others.min(axis=1) + 1e-12).all()


def test_few_pairs_at_the_limit_share_no_cell():
    rng = np.random.default_rng(7)
    a, b = rng.normal(size=(2, 50_000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b = 0.98 * a + np.sqrt(1 - 0.98 ** 2) * b / np.linalg.norm(b, axis=1)[:, None]
    group = np.zeros(len(a), np.uint64)
    shared = lattice.first_shared(lattice.cells(a, group), lattice.cells(b, group)) < np.iinfo(np.int64).max
    assert (~shared).sum() <= 10
