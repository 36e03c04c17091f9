"""Declared schemas of the three daily public-health feeds.

The feeds are read against these schemas by position, never by inference: a
column whose name drifts upstream still lands in the right slot, and text
counts stay text until a cleaning step converts them on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


def _schema(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_S, _I, _L = StringType(), IntegerType(), LongType()

# Hospital feed: 11 fields; the day is text as dd-MM-yyyy.
HOSPITALIZATIONS_SCHEMA = _schema([
    ("date", _S), ("location_key", _S),
    ("new_hospitalized_patients", _I), ("cumulative_hospitalized_patients", _I),
    ("current_hospitalized_patients", _I),
    ("new_intensive_care_patients", _I), ("cumulative_intensive_care_patients", _I),
    ("current_intensive_care_patients", _I),
    ("new_ventilator_patients", _S), ("cumulative_ventilator_patients", _S),
    ("current_ventilator_patients", _I),
])

_VACCINE_MEASURES = [
    ("new_persons_vaccinated", _I), ("cumulative_persons_vaccinated", _I),
    ("new_persons_fully_vaccinated", _I), ("cumulative_persons_fully_vaccinated", _I),
    ("new_vaccine_doses_administered", _I),
]

# Vaccination feed: 32 fields; the day is text as yyyy-MM-dd. The six main
# measures, the same six per brand for three brands, then six sinovac fields
# of which the last four arrive as text.
VACCINATIONS_SCHEMA = _schema(
    [("date", _S), ("location_key", _S)]
    + _VACCINE_MEASURES + [("cumulative_vaccine_doses_administered", _L)]
    + [(f"{name}_{brand}", _I)
       for brand in ("pfizer", "moderna", "janssen")
       for name, _ in _VACCINE_MEASURES + [("cumulative_vaccine_doses_administered", _I)]]
    + [("new_persons_vaccinated_sinovac", _I), ("total_persons_vaccinated_sinovac", _I),
       ("new_persons_fully_vaccinated_sinovac", _S), ("total_persons_fully_vaccinated_sinovac", _S),
       ("new_vaccine_doses_administered_sinovac", _S), ("total_vaccine_doses_administered_sinovac", _S)]
)

# Case feed: 10 fields; the day is text as yyyy-MM-dd.
EPIDEMIOLOGY_SCHEMA = _schema(
    [("date", _S), ("location_key", _S)]
    + [(f"new_{m}", _I) for m in ("confirmed", "deceased", "recovered", "tested")]
    + [(f"cumulative_{m}", _I) for m in ("confirmed", "deceased", "recovered", "tested")]
)

FEED_SCHEMAS = {
    "hospitalizations": HOSPITALIZATIONS_SCHEMA,
    "vaccinations": VACCINATIONS_SCHEMA,
    "epidemiology": EPIDEMIOLOGY_SCHEMA,
}

# Day-text layout of each feed (Spark datetime pattern).
FEED_DATE_FORMATS = {
    "hospitalizations": "dd-MM-yyyy",
    "vaccinations": "yyyy-MM-dd",
    "epidemiology": "yyyy-MM-dd",
}


def apply_schema_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Give ``df`` the names and types of ``schema``, column by column in order.

    Values that do not fit the declared type become null (``try_cast``)
    instead of failing the job.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, found {len(df.columns)}")
    cols = []
    for source, field in zip(df.columns, schema.fields):
        c = F.col(f"`{source}`")
        if df.schema[source].dataType != field.dataType:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)
