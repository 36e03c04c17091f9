"""Prediction bands around future demand, calibrated on forecasts made in hindsight.

The centre of a day's band is what its series sold on the same weekday some
three months before, moved by how all series together changed over the same
stretch a year earlier. It needs nothing newer than ``HORIZON`` days, so
centres can be drawn for past days too, just as they would have been then. How
far a series' sales of the last year lay from them sets the width of its band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans import demand as D
from tessera.session import materialize

#: Days between the last known sales and the day to forecast, at least: a quarter, in whole weeks.
HORIZON = 91
#: Weeks of same-weekday sales that a centre averages.
WEEKS = 8
YEAR = 364
#: Hindsight errors a series needs for a width of its own; others take the width over all series.
LEAST_ERRORS = 60
#: Share of outcomes below and above the band.
TAILS = (0.1, 0.9)


def seasonal_change(sales: DataFrame) -> DataFrame:
    """(``date``, ``change``): mean sales around the day a year before over those of the centre's weeks then.

    One row per day of the calendar, over all series.
    """
    day = F.datediff(D.TIME, F.lit("1970-01-01").cast("date"))
    # One row per day, so a window over all of them stays small.
    daily = sales.groupBy(D.TIME).agg(F.avg(D.TARGET).alias("mean")).withColumn("day", day)
    over = lambda first, last: F.avg("mean").over(Window.orderBy("day").rangeBetween(first, last))
    return daily.select(F.date_add(D.TIME, YEAR).alias(D.TIME), F.try_divide(
        over(-3, 3), over(-HORIZON - 7 * WEEKS + 4, -HORIZON + 3)).alias("change")).where("change > 0")


def with_centres(rows: DataFrame) -> DataFrame:
    """Adds ``centre``, drawn from sales at least ``HORIZON`` days older than the row; null if there are none.

    Days that are ``filled`` in, such as a closed store's, say nothing of demand and are left out.
    """
    day = F.datediff(D.TIME, F.lit("1970-01-01").cast("date"))
    weekday = Window.partitionBy(*D.KEYS, "_weekday").orderBy("_day").rangeBetween(
        -HORIZON - 7 * (WEEKS - 1), -HORIZON)
    # Written with the series' own part, so that the part of all series together needs no second pass over the input.
    recent = materialize(
        rows.withColumn("_day", day).withColumn("_weekday", F.pmod("_day", F.lit(7)))
        .withColumn("_recent", F.avg(F.when(~F.col("filled"), F.col(D.TARGET))).over(weekday))
        .drop("_day", "_weekday"), "demand-centres")
    # One row per day, whatever the number of series.
    change = F.broadcast(seasonal_change(recent.where(~F.col("filled"))))
    return (recent.join(change, D.TIME, "left")
            .withColumn("centre", F.when(F.col("_recent") > 0, F.col("_recent"))
                        .when(F.col("_recent").isNotNull(), 0.0) * F.coalesce("change", F.lit(1.0)))
            .drop("_recent", "change").select(*rows.columns, "centre"))


def bands_from(rows: DataFrame, start: Column, asked: Column) -> DataFrame:
    """The ``asked`` rows with ``lower`` and ``upper``, from sales before the day ``start`` only.

    Errors are measured against the centre plus one unit, so that wide and narrow
    sellers compare and a centre of 0 still has a band. A series too young for a
    centre has its mean so far, and one without sales the mean of all series.
    """
    error = (F.col(D.TARGET) - F.col("centre")) / (F.col("centre") + 1)
    known = rows.where((F.col(D.TIME) < start) & F.col(D.TARGET).isNotNull())
    recent = F.when(F.col(D.TIME) >= F.date_sub(start, YEAR), error)
    own = known.groupBy(*D.KEYS).agg(
        F.avg(D.TARGET).alias("_mean"), F.count(recent).alias("_errors"),
        F.percentile(recent, F.array(*map(F.lit, TAILS))).alias("_own"))
    mean, widths = known.agg(F.avg(D.TARGET), F.percentile_approx(recent, list(TAILS), 10_000)).first()
    width = F.coalesce(F.when(F.col("_errors") >= LEAST_ERRORS, F.col("_own")),
                       F.array(*map(F.lit, widths or (-1.0, 1.0))))
    centre = F.coalesce("centre", F.greatest(F.coalesce("_mean", F.lit(mean or 0.0)), F.lit(0.0)))
    edge = lambda k: centre + width[k] * (centre + 1)
    return rows.where(asked).join(own, D.KEYS, "left").withColumn("lower", edge(0)).withColumn("upper", edge(1)).select(
        *rows.columns, "lower", "upper")


def demand_forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """An 80 percent band for every future row, and for the validation quarter as proof.

    Validation rows (``split`` 'valid') carry their actual sales beside a band
    from sales before that quarter; future rows ('forecast') use all history.
    """
    past = D.calendar_panel(D.history(spark, data_dir)).select(
        F.lit(None).cast("bigint").alias("id"), *D.KEYS, D.TIME, D.TARGET, "filled")
    coming = D.future(spark, data_dir).select("id", *D.KEYS, D.TIME, F.lit(None).cast("double").alias(D.TARGET),
                                              F.lit(False).alias("filled"))
    rows = with_centres(past.withColumn("split", F.lit("valid")).union(
        coming.repartition(*D.KEYS).withColumn("split", F.lit("forecast"))))
    start, end = (F.lit(d).cast("date") for d in (D.VALID_START, D.VALID_END))
    valid = bands_from(rows, start, (F.col("split") == "valid") & F.col(D.TARGET).isNotNull()
                       & (F.col(D.TIME) >= start) & (F.col(D.TIME) < end))
    last = rows.where(F.col("split") == "valid").agg(F.max(D.TIME)).first()[0]
    future = bands_from(rows, F.date_add(F.lit(last).cast("date"), 1), F.col("split") == "forecast")
    return valid.union(future).select(
        "split", "id", *D.KEYS, D.TIME, D.TARGET, "lower", "upper")
