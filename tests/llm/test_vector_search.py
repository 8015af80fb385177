"""Vector search against brute force on random rows."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tradeledger.llm import vector_search
from tradeledger.llm.vector_search import nearest_vectors


def test_recall_scores_and_ties(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((1500, 32)).astype("f4") * rng.uniform(0.5, 2, (1500, 1)).astype("f4")
    x[100:160] = x[40]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += [(5000 + i, v, 0) for i, v in enumerate([None, [], [0.0] * 32, [float("nan")] * 32, [1.0, 2.0], [3.0, 1.0]])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    out = nearest_vectors(df, F.col("vec_id") % 20 == 0, k=10).toPandas()
    found = 0
    for query, part in out.groupby("query_id"):
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, len(part) + 1)) and query not in set(part.vec_id)
        assert part[["score", "vec_id"]].apply(lambda r: (-r.score, r.vec_id), axis=1).is_monotonic_increasing
        if query < 1500:
            exact = x.astype("f8") @ x[query].astype("f8")
            assert np.allclose(part.score, exact[part.vec_id])
            exact[query] = -np.inf
            found += len(set(part.vec_id) & set(np.lexsort((np.arange(1500), -exact))[:10]))
    assert set(out.query_id) == set(range(0, 1500, 20))
    assert found >= 0.9 * 10 * 75
    few = nearest_vectors(df.where("vec_id >= 5000"), F.lit(True)).collect()
    assert sorted((r.query_id, r.vec_id, r.score) for r in few) == [(5004, 5005, 5.0), (5005, 5004, 5.0)]
    assert nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_one_huge_vector_hides_no_others(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((1500, 32)).astype("f4")
    x[7] *= 1e9  # made up for the test
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    out = nearest_vectors(df, F.col("vec_id") % 20 == 0, k=10).toPandas()
    found = 0
    for query in range(0, 1500, 20):
        exact = x.astype("f8") @ x[query].astype("f8")
        exact[query] = -np.inf
        best, got = set(np.argsort(-exact)[:10]), set(out.vec_id[out.query_id == query])
        assert (7 in best) == (7 in got)
        assert len(best & got) >= 5
        found += len(best & got)
    assert found >= 0.9 * 10 * 75


def test_queries_near_one_pivot_are_dealt_out(spark, monkeypatch):
    def counted(rows, queries, *_):
        return pd.DataFrame({"query_id": [len(queries)], "id": [len(rows)], "score": [0.0]})

    monkeypatch.setattr(vector_search, "_searched", counted)
    rng = np.random.default_rng(3)
    x = rng.standard_normal((1500, 8))
    x[:750] = x[0] + 0.01 * x[:750]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    groups = nearest_vectors(df, F.lit(True), pivots=16, posted=4, part_rows=100).toPandas()
    assert 0 < groups.query_id.max() < 500
