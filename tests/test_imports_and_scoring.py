"""CSV imports, the ordered export, cointegration without a constant, and scoring with a stored model."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import aviation, demand, health, scoring
from tessera.session import fresh_path


def test_panel_import_infers_types_and_cleans_names(spark, tmp_path):
    (tmp_path / "panel.csv").write_text(
        "Unnamed: 0,Date,location_key,new hosp (#),new_intensive_care_patients,UNNAMED\n"
        "0,2021-01-31, XA ,3,1,x\n1,2021-02-30,12,,1,\n")
    got = health.import_panel_csv(spark, str(tmp_path / "panel.csv"))
    assert got.dtypes == [("Date", "date"), ("location_key", "string"), ("newhosp", "bigint")]
    assert [tuple(r) for r in got.collect()] == [(dt.date(2021, 1, 31), " XA ", 3), (None, "12", None)]


def test_monthly_files_are_stacked_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Month,D,I,T\nJan-2003,1,2,3\n,4,,\n")
    (tmp_path / "b.csv").write_text("Period,I,X,ALL\nfeb-13,5,6,11\n")
    got = aviation.import_monthly_files(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")])
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == [
        (dt.date(2003, 1, 1), 1, 2, 3), (None, 4, None, None), (dt.date(2013, 2, 1), 5, 6, 11)]


def test_export_files_follow_the_position(spark, smallest, monkeypatch):
    folder = fresh_path(spark, "export")
    monkeypatch.setattr(demand, "fresh_path", lambda *_: folder)
    n = demand.ordered_demand_export(spark, smallest).count()
    lines = []
    for name in sorted(f for f in os.listdir(folder) if f.endswith(".csv")):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            lines += file.read().splitlines()[1:]
    assert [int(line.split(",")[0]) for line in lines] == list(range(1, n + 1))


@pytest.fixture(scope="module")
def series(spark):
    """Invented days of three locations: a random walk with a follower, one with a constant measure, a short one."""
    rng = np.random.default_rng(2)
    walk = 1e4 + rng.normal(0, 5, (80, 2)).cumsum(axis=0)
    walk[:, 1] = 0.3 * walk[:, 0] + rng.normal(0, 3, 80)
    flat = np.column_stack([rng.normal(0, 1, 40), np.full(40, 7.0)])
    rows = [(key, dt.date(2021, 1, 1) + dt.timedelta(days=t), *map(float, y))
            for key, part in (("walk", walk), ("flat", flat), ("short", flat[:13])) for t, y in enumerate(part)]
    return walk, spark.createDataFrame(rows, "key string, date date, a double, b double")
