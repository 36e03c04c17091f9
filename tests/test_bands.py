"""Demand bands hold what they promise on the quarter that they did not see."""

import os
from datetime import date, timedelta

import numpy as np
import pytest

from tessera.plans import bands, demand


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def banded(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, bands.demand_forecast_bands(spark, folder).toPandas()


def test_every_future_and_validation_row_has_a_band(spark, banded):
    folder, rows = banded
    assert np.isfinite(rows[["lower", "upper"]]).all().all() and (rows.lower <= rows.upper).all()
    future, valid = rows[rows.split == "forecast"], rows[rows.split == "valid"]
    assert len(future) == demand.future(spark, folder).count() and future.sales.isna().all()
    assert len(valid) == demand.split_by_date(spark, folder).where("split = 'valid' AND sales IS NOT NULL").count()


def test_bands_beat_a_constant_band_per_series(spark, banded):
    folder, rows = banded
    train = demand.split_by_date(spark, folder).where("split = 'train'").dropna().toPandas()
    constant = train.groupby(["store", "item"]).sales.quantile([0.1, 0.9]).unstack().reset_index()
    valid = rows[rows.split == "valid"].merge(constant, on=["store", "item"])
    inside = valid.sales.between(valid.lower, valid.upper).mean()
    assert 0.7 <= inside <= 0.9

    def loss(lower, upper):
        outside = np.maximum(lower - valid.sales, 0) + np.maximum(valid.sales - upper, 0)
        return (upper - lower + 10 * outside).mean()

    assert loss(valid.lower, valid.upper) < loss(valid[0.1], valid[0.9])


def test_sales_of_the_validated_quarter_move_no_band_in_it(spark):
    first = date(2022, 1, 1)
    make = lambda late: spark.createDataFrame(
        [(1, 2, first + timedelta(d), float(d % 7) if d < 365 else late) for d in range(455)],
        "store bigint, item bigint, date date, sales double").selectExpr("*", "false filled")
    start = bands.F.lit(demand.VALID_START).cast("date")
    edges = [sorted(tuple(r) for r in bands.bands_from(
        bands.with_centres(make(late)), start, bands.F.col("date") >= start).select("date", "lower", "upper").collect())
        for late in (0.0, 500.0)]
    assert len(edges[0]) == 90 and edges[0] == edges[1]


def test_centres_read_their_input_once(spark, capsys):
    rows = spark.createDataFrame([(1, 2, date(2023, 1, 5), 3.0, False)],
                                 "store bigint, item bigint, date date, sales double, filled boolean")
    bands.with_centres(rows).explain()
    plan = capsys.readouterr().out
    assert "parquet" in plan and "ExistingRDD" not in plan


def test_series_without_sales_and_empty_history(spark):
    rows = spark.createDataFrame([(1, 2, date(2023, 1, 5), None, False)],
                                 "store bigint, item bigint, date date, sales double, filled boolean")
    got = bands.bands_from(bands.with_centres(rows), bands.F.lit("2023-01-01").cast("date"), bands.F.lit(True)).first()
    assert (got.lower, got.upper) == (-1.0, 1.0)
