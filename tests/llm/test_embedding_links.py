import numpy as np
from pyspark.sql import functions as F

from attar.llm.embedding_links import embedding_links, encode, may_reach, random_rotation


def plain(rows, least):
    """n_links and component of every row by comparing all pairs."""
    usable = lambda r: r[0] is not None and r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])
    links = {i: set() for i in range(len(rows))}
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if usable(a) and usable(b) and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], float), np.array(b[1], float)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                    links[i].add(j)
                    links[j].add(i)
    out = []
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        component = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((rows[i][0] or -1, len(links[i]), component))
    return sorted(out, key=str)


def test_bound_loses_no_pair():
    rng = np.random.default_rng(0)
    a = rng.standard_normal((400, 48))
    b = a + rng.standard_normal((400, 48)) * rng.uniform(0.1, 1, (400, 1))
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    turn = random_rotation(48)
    near = may_reach(*encode(a, turn), b @ turn, 0.9)
    exact = a @ b.T >= 0.9
    assert not (exact & ~near).any() and near.mean() < 0.05 and exact.sum() > 50


def test_links_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for group in range(30):
        at = rng.standard_normal(16)
        for _ in range(rng.integers(1, 12)):
            at = at + rng.standard_normal(16) * 0.2
            rows.append((len(rows), [float(np.float32(x)) for x in at], int(group % 3)))
    first = rows[0][1]
    rows += [(500, first, 0), (501, first, 0), (502, first, None), (503, None, 0), (504, [0.0] * 16, 0), (505, [], 0), (506, first[:8], 0),
             (507, [None, *first[1:]], 0), (508, [float("nan"), *first[1:]], 0), (509, [float("inf"), *first[1:]], 0), (None, first, 0)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, component_id int")
    for block_rows in (2048, 17):
        got = embedding_links(df, block_rows=block_rows).collect()
        assert sorted(((r.vec_id or -1, r.n_links, r.component_id) for r in got), key=str) == plain(rows, 0.93)
        assert all(r.kept == (r.vec_id == r.component_id) for r in got if r.vec_id is not None)
    assert embedding_links(df.where(F.lit(False))).count() == 0


def test_different_vectors_under_one_id_have_their_own_links(spark):
    rows = [(7, [1.0, 0.0, 0.0], 0), (7, [0.0, 1.0, 0.0], 0), (3, [1.0, 0.1, 0.0], 0), (9, [0.0, 1.0, 0.1], 0), (7, [0.0, 0.0, 1.0], 1), (8, [0.0, 0.1, 1.0], 1)]
    got = embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == plain(rows, 0.93)
    assert all(r.n_links == 1 for r in got)
