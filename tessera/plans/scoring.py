"""Scores later deliveries of the hospital panel with a model stored earlier.

Training stores three tables under one folder: the boosted trees, the dictionary
of location codes, and with it each location's usual value. Scoring reads them and fits
nothing, and a row's features depend on that row alone, so a delivery may arrive at
once or day by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import calendar_features
from tessera.functions.transforms import log_transform
from tessera.operators.boosting import BoostedTrees, BoostParams, gbt_predict, gbt_train, prepare
from tessera.operators.encoding import label_codes, label_decode, label_encode
from tessera.plans.forecast import (HOSPITAL_COVARIATES, HOSPITAL_PARAMS, HOSPITAL_TARGET, array_in_units,
                                    hospital_daily_panel, in_units)
from tessera.plans.health import KEY
from tessera.session import fresh_path
from tessera.sources.publish import publish, read_published

#: Training uses the days before, the delivery starts here.
DELIVERY_START = "2022-07-01"
#: The last training days choose the number of rounds.
ROUNDS_START = "2022-05-01"
CODE = "location_code"
FEATURES = [CODE, "usual", "month", "day_of_week", "day_of_year", *HOSPITAL_COVARIATES]


def _features(days: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The days with their location's code and usual value, null where the dictionary lacks it."""
    return calendar_features(label_encode(days, KEY, CODE, dictionary), "date")


def train_and_store(days: DataFrame, uri: str, params: BoostParams = HOSPITAL_PARAMS) -> None:
    """Trains on all ``days`` and stores model and dictionary under ``uri``."""
    spark = days.sparkSession
    labelled = days.withColumn("label", log_transform(HOSPITAL_TARGET))
    usual = labelled.groupBy(KEY).agg(F.avg("label").alias("usual"))
    publish(label_codes(days, KEY, CODE).join(usual, KEY), f"{uri}/locations")
    rows = prepare(_features(labelled, read_published(spark, f"{uri}/locations")), FEATURES)
    late = F.col("date") >= F.lit(ROUNDS_START).cast("date")
    rounds = len(gbt_train(rows.where(~late), params, valid=rows.where(late), inverse=array_in_units).trees)
    publish(gbt_train(rows, params, rounds).to_table(spark), f"{uri}/model")


def score_delivery(spark: SparkSession, uri: str, days: DataFrame) -> DataFrame:
    """(``location_key``, ``date``, ``location_code``, ``forecast``) for every row of a delivery.

    Keys are restored from their codes; a location that training did not know
    has no code, keeps its own key and is scored all the same.
    """
    dictionary = read_published(spark, f"{uri}/locations")
    model = BoostedTrees.from_table(read_published(spark, f"{uri}/model"))
    rows = prepare(_features(days.drop(HOSPITAL_TARGET), dictionary), FEATURES)
    scored = gbt_predict(model, rows, "forecast", inverse=in_units).select(
        F.col(KEY).alias("_delivered"), "date", CODE, "forecast")
    return label_decode(scored, CODE, dictionary, KEY).select(
        F.coalesce(KEY, "_delivered").alias(KEY), "date", CODE, "forecast")


def hospital_delivery_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on the panel before July 2022, stores the model, and scores the days since with it."""
    days, start = hospital_daily_panel(spark, data_dir), F.lit(DELIVERY_START).cast("date")
    uri = fresh_path(spark, "hospital-delivery-model")
    train_and_store(days.where(F.col("date") < start), uri)
    return score_delivery(spark, uri, days.where(F.col("date") >= start))
