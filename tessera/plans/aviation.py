"""National aviation series: monthly passengers and daily departures."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import month_name_to_date, month_year_to_date, parse_date
from tessera.operators.columns import cast_columns, rename_columns
from tessera.operators.profile import describe
from tessera.operators.sets import union_positional
from tessera.sources.csv import scan_csv_strings
from tessera.sources.tables import read_table

# Day-text layouts of the departures series, tried in this order.
DEPARTURE_DATE_FORMATS = ("yyyy-MM-dd", "dd-MM-yyyy", "MM/dd/yyyy")
DEPARTURE_MEASURES = ("Lowest", "Current", "Last_Year")


def aviation_monthly_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly passengers with separate month and year turned into a first-of-month date."""
    df = read_table(spark, data_dir, "aviation_monthly")
    return df.select(month_year_to_date("Month", "Year").alias("Date"), "DOMESTIC",
                     "INTERNATIONAL", "TOTAL")


def import_monthly_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Monthly passengers from CSV deliveries whose headers differ, as one dated series.

    The files are stacked by position. Months are named, with two or four digits
    for the year; an empty month gives a null date, an empty count a null.
    """
    stacked = reduce(union_positional, [scan_csv_strings(spark, uri) for uri in uris])
    named = rename_columns(stacked, ["Date", "DOMESTIC", "INTERNATIONAL", "TOTAL"])
    return cast_columns(named.withColumn("Date", month_name_to_date("Date")),
                        {c: "bigint" for c in ("DOMESTIC", "INTERNATIONAL", "TOTAL")})


def departures_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departures with mixed-layout day text brought to one date type."""
    df = read_table(spark, data_dir, "aviation_departures")
    return df.select(parse_date("Date", DEPARTURE_DATE_FORMATS).alias("date"),
                     *[F.col(c) for c in DEPARTURE_MEASURES])


def departures_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed count, mean, deviation, minimum and maximum of each departures measure."""
    return describe(read_table(spark, data_dir, "aviation_departures"), DEPARTURE_MEASURES)


AVIATION_MONTHLY_DATES_SQL = """
SELECT CASE WHEN Month BETWEEN 1 AND 12 AND Year IS NOT NULL THEN make_date(Year, Month, 1) END
  AS Date, DOMESTIC, INTERNATIONAL, TOTAL
FROM aviation_monthly
"""

DEPARTURES_DAILY_SQL = """
SELECT COALESCE(
  CASE WHEN regexp_full_match(Date, '\\d{4}-\\d{2}-\\d{2}')
       THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(Date, '\\d{2}-\\d{2}-\\d{4}')
       THEN CAST(try_strptime(Date, '%d-%m-%Y') AS DATE) END,
  CASE WHEN regexp_full_match(Date, '\\d{2}/\\d{2}/\\d{4}')
       THEN CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) END) AS date,
  Lowest, Current, Last_Year
FROM aviation_departures
"""

DEPARTURES_DESCRIBE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev,
  min({c}) AS min_value, max({c}) AS max_value FROM aviation_departures
""" for c in DEPARTURE_MEASURES)
