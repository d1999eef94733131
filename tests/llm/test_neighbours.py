import numpy as np

from starloom.llm.neighbours import nearest

ROWS = "vec_id bigint, embedding array<float>, score int"


def test_recall_against_all_pairs_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 32)).astype(np.float32)
    vectors[10:40] = vectors[5]  # a group of equal vectors
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(9000, None, 0), (9001, [0.0] * 32, 0), (9002, [float("nan")] * 32, 0), (9003, [None] * 32, 0), (None, [1.0] * 32, 0), rows[7]]
    data = spark.createDataFrame(rows + odd, ROWS)
    found = nearest(data, data.where("vec_id % 50 = 0 or vec_id = 20"), vectors_per_block=1000, queries_per_block=20).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = total = 0
    for q in {r["query_id"] for r in found}:
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        cosines = unit @ unit[q]
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and q not in [r["vec_id"] for r in own]
        assert np.allclose([r["score"] for r in own], cosines[[r["vec_id"] for r in own]])
        cosines[q] = -2
        hits += len({r["vec_id"] for r in own} & set(np.argsort(-cosines)[:5].tolist()))
        total += 5
        if q == 20:  # ties go to smaller ids, which the sort above doesn't see to
            assert [r["vec_id"] for r in own] == [5, 10, 11, 12, 13]
            hits += 5 - len({r["vec_id"] for r in own} & set(np.argsort(-cosines)[:5].tolist()))
    assert total == 61 * 5 and hits / total >= 0.9


def test_few_and_no_rows(spark):
    two = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0)], ROWS)
    assert [(r["query_id"], r["vec_id"]) for r in nearest(two, two).orderBy("query_id").collect()] == [(1, 2), (2, 1)]
    assert nearest(two.limit(0), two.limit(0)).count() == 0


def test_all_candidates_of_a_small_table_are_found(spark):
    vectors = [(i, [float(np.cos(i)), float(np.sin(i)), 0.1 * i]) for i in range(6)]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    found = nearest(table, table).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == {i: 5 for i in range(6)}
