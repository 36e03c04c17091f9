"""Whole-table ranks: exact quantiles and label codes against direct computations."""
import numpy as np
from tessera.operators.profile import describe_percentiles, quantile_table


def test_quantiles_match_numpy_with_ties_nulls_and_an_empty_column(spark):
    random = np.random.default_rng(3)
    a = [float(x) for x in random.integers(0, 12, 301)]  # many ties
    b = [float(x) for x in random.normal(size=301)]
    rows = [(x, y, None) for x, y in zip(a, b)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "a double, b double, none double").repartition(5)
    got = {r[0]: list(r[1:]) for r in quantile_table(df, ps=(0.0, 0.07, 0.5, 0.93, 1.0)).collect()}
    for name, values in (("a", a), ("b", b)):
        assert np.allclose(got[name], np.quantile(values, [0.0, 0.07, 0.5, 0.93, 1.0]))
    assert got["none"] == [None] * 5


def test_percentiles_of_an_empty_table_are_one_row_of_nulls(spark):
    [row] = describe_percentiles(spark.createDataFrame([], "x double"), "x").collect()
    assert row.n == 0 and row.p50 is None and row.max_value is None
