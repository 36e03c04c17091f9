"""Streams over several delivery files, with late rows, repeats and a restart."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.plans import demand
from tessera.sources.publish import committed_versions
from tessera.streaming.changes import fold_changes, read_latest, write_changes
from tessera.streaming.demand_dedupe import new_distinct_rows, run_demand_dedupe
from tessera.streaming.hospital_upsert import run_hospital_upsert
from tessera.streaming.store_totals import run_daily_store_totals


def _deliver(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/_stage_{name}")
    part = [f for f in os.listdir(f"{folder}/_stage_{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/_stage_{name}/{part}", f"{folder}/{name}.parquet")


DEMAND = "date date, store long, item long, sales double"


def _day(i):
    return dt.date(2023, 1, 1) + dt.timedelta(days=i)


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="run-")


def test_demand_dedupe_across_batches_and_restart(spark, run_dir):
    src = f"{run_dir}/src"
    os.makedirs(src)
    first = [(_day(0), 1, 1, 5.0), (_day(0), 1, 1, 5.0), (_day(1), 1, 2, None)]
    second = [(_day(1), 1, 2, None), (_day(0), 1, 1, 5.0), (_day(2), 2, 1, 1.5)]
    late = [(_day(0), 1, 1, 6.0), (_day(2), 2, 1, 1.5)]
    _deliver(spark, src, "d1", first, DEMAND)
    _deliver(spark, src, "d2", second, DEMAND)
    table, cp = f"{run_dir}/history", f"{run_dir}/cp"
    run_demand_dedupe(spark, src, "d*.parquet", table, cp)
    _deliver(spark, src, "d3", late, DEMAND)
    out = run_demand_dedupe(spark, src, "d*.parquet", table, cp)
    got = sorted((tuple(r) for r in out.collect()), key=str)
    assert got == sorted(set(first + second + late), key=str)


def test_store_totals_corrected_by_late_rows(spark, run_dir):
    src = f"{run_dir}/src"
    os.makedirs(src)
    _deliver(spark, src, "d1", [(_day(0), 1, 1, 2.0), (_day(0), 1, 1, 2.0),
                                (_day(0), 1, 2, None)], DEMAND)
    root = f"{run_dir}/totals"
    first = {(r["store"], r["date"]): (r["total_sales"], r["n_items"])
             for r in run_daily_store_totals(spark, src, "d*.parquet", root).collect()}
    assert first == {(1, _day(0)): (2.0, 2)}
    _deliver(spark, src, "d2", [(_day(0), 1, 3, 4.0), (_day(0), 1, 1, 2.0),
                                (_day(1), 1, 1, 1.0)], DEMAND)
    again = {(r["store"], r["date"]): (r["total_sales"], r["n_items"])
             for r in run_daily_store_totals(spark, src, "d*.parquet", root).collect()}
    assert again == {(1, _day(0)): (6.0, 3), (1, _day(1)): (1.0, 1)}


def test_a_backlog_of_many_files_is_one_batch(spark, run_dir):
    os.makedirs(f"{run_dir}/src")
    for k in range(70):
        pq.write_table(pa.table({"date": [_day(0)], "store": [1], "item": [k], "sales": [1.0]}), f"{run_dir}/src/d{k}.parquet")
    totals = run_daily_store_totals(spark, f"{run_dir}/src", "d", f"{run_dir}/totals").collect()
    assert [tuple(r) for r in totals] == [(1, _day(0), 70.0, 70)]
    assert spark.read.parquet(f"{run_dir}/totals/totals/changes").select("batch").distinct().count() == 1


def test_a_batch_is_shuffled_once_to_find_its_new_rows(spark, run_dir, capsys):
    batch = spark.createDataFrame([(_day(0), 1, 1, 2.0)], DEMAND)
    new_distinct_rows(batch, f"{run_dir}/history").write.partitionBy("month").parquet(f"{run_dir}/history")
    again = new_distinct_rows(batch.union(batch), f"{run_dir}/history")
    again.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1 and not again.collect()


HOSP = ("date string, location_key string, new_hospitalized_patients int, "
        "cumulative_hospitalized_patients int, current_hospitalized_patients int, "
        "new_intensive_care_patients int, cumulative_intensive_care_patients int, "
        "current_intensive_care_patients int, new_ventilator_patients string, "
        "cumulative_ventilator_patients string, current_ventilator_patients int")


def _hosp(day, key, new, cum):
    return (day, key, new, cum, None, None, None, None, None, None, None)


def test_hospital_upsert_keeps_largest_value_per_key(spark, run_dir):
    src = f"{run_dir}/src"
    os.makedirs(src)
    _deliver(spark, src, "h1", [_hosp("01-03-2021", "XA", 3, None),
                                _hosp("n/a", "XA", 9, 9)], HOSP)
    table, cp = f"{run_dir}/table", f"{run_dir}/cp"
    run_hospital_upsert(spark, src, "h*.parquet", table, cp)
    _deliver(spark, src, "h2", [_hosp("01-03-2021", "XA", 1, 40),
                                _hosp("02-03-2021", "XA", None, None)], HOSP)
    out = run_hospital_upsert(spark, src, "h*.parquet", table, cp)
    got = {(r["location_key"], r["date"]): (r["new_hospitalized_patients"],
                                            r["cumulative_hospitalized_patients"])
           for r in out.collect()}
    assert got == {("XA", dt.date(2021, 3, 1)): (3, 40), ("XA", dt.date(2021, 3, 2)): (0, None)}


def test_changes_read_the_same_after_folding(spark, run_dir):
    schema = "store long, date date, total long"
    for number, rows in enumerate([[(1, _day(0), 5), (2, _day(0), 1)], [(1, _day(0), 6)], [(3, _day(1), 2)]]):
        write_changes(spark.createDataFrame(rows, schema), run_dir, number)
    read = lambda: sorted(tuple(r) for r in read_latest(spark, run_dir, ["store", "date"]).collect())
    before = read()
    assert before == [(1, _day(0), 6), (2, _day(0), 1), (3, _day(1), 2)]
    fold_changes(spark, run_dir, ["store", "date"], least_batches=4)
    assert not committed_versions(spark, f"{run_dir}/keyed")
    fold_changes(spark, run_dir, ["store", "date"], least_batches=3)
    assert len(committed_versions(spark, f"{run_dir}/keyed")) == 1 and read() == before
    write_changes(spark.createDataFrame([(2, _day(0), 9)], schema), run_dir, 3)
    assert read() == [(1, _day(0), 6), (2, _day(0), 9), (3, _day(1), 2)]


def test_later_jobs_read_the_published_history(spark, smallest, run_dir):
    kept = demand.demand_dedupe(spark, smallest, run_dir).count()
    raw = demand.history(spark, smallest).count()
    spark.conf.set(demand.PUBLISHED, run_dir)
    try:
        assert demand.history(spark, smallest).count() == kept < raw
    finally:
        spark.conf.unset(demand.PUBLISHED)
