"""Exact quantiles against numpy, with repeated values, NULL groups and weights (values are made up)."""

import random

import numpy as np
from pyspark.sql import functions as F

from farebox.operators.quantiles import exact_quantiles

QUANTILES = {"low": 0.05, "middle": 0.5, "high": 0.99, "top": 1.0}


def test_equal_to_linear_interpolation(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), round(rng.expovariate(0.2) - 3, rng.randrange(4))) for _ in range(2_000)] + [("one", 7.5), ("none", None), ("a", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    expected = {k: np.array([v for key, v in rows if key == k and v is not None]) for k in ("a", "b", None, "one")}
    counted = df.groupBy("k", "v").agg(F.count("*").alias("times"))
    for found in (exact_quantiles(df, ["k"], "v", QUANTILES, width=2.0), exact_quantiles(counted, ["k"], "v", QUANTILES, width=50.0, times="times")):
        got = {r.k: r for r in found.collect()}
        assert set(got) == set(expected)
        for k, values in expected.items():
            assert got[k].n == len(values)
            assert np.allclose([got[k][name] for name in QUANTILES], np.quantile(values, list(QUANTILES.values())), rtol=1e-12, atol=1e-12)
