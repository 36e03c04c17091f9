"""Health-side jobs: clean the three daily feeds, join them into panels, total them.

Each job is a function of ``(spark, data_dir)`` that reads the raw tables from
``data_dir`` and returns a DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over the raw tables (registered as views under their
table names); the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_date
from tessera.functions.transforms import whole_number
from tessera.operators.columns import (cast_columns, drop_columns_matching, fill_nulls, impute_mean, melt,
                                       sanitize_column_names)
from tessera.operators.encoding import label_codes, standardize
from tessera.operators.feeds import clean_feed
from tessera.operators.joins import join_lookup
from tessera.operators.profile import boxplot_stats, group_sum
from tessera.operators.windows import previous_null_flag
from tessera.session import fresh_path
from tessera.sources.csv import scan_csv_dates, scan_csv_typed, write_csv
from tessera.sources.schemas import FEED_DATE_FORMATS
from tessera.sources.tables import read_feed, read_table

KEY = "location_key"

HOSPITAL_MEASURES = [
    "new_hospitalized_patients", "cumulative_hospitalized_patients",
    "current_hospitalized_patients", "new_intensive_care_patients",
    "cumulative_intensive_care_patients", "current_intensive_care_patients",
    "current_ventilator_patients",
]
# Hospital counts whose nulls mean "none reported today" and become 0.
HOSPITAL_ZERO_FILL = [
    "new_hospitalized_patients", "current_hospitalized_patients",
    "current_intensive_care_patients", "current_ventilator_patients",
]
VACCINATION_MEASURES = [
    "new_persons_vaccinated", "cumulative_persons_vaccinated",
    "new_persons_fully_vaccinated", "cumulative_persons_fully_vaccinated",
    "new_vaccine_doses_administered", "cumulative_vaccine_doses_administered",
]
VACCINATION_TOTALS = [
    "cumulative_persons_vaccinated", "cumulative_persons_fully_vaccinated",
    "cumulative_vaccine_doses_administered",
]
CASE_MEASURES = [
    "new_confirmed", "new_deceased", "new_recovered", "new_tested",
    "cumulative_confirmed", "cumulative_deceased", "cumulative_recovered", "cumulative_tested",
]
PANEL_MEASURES = HOSPITAL_MEASURES + VACCINATION_MEASURES
YEAR_PANEL_MEASURES = HOSPITAL_MEASURES + VACCINATION_MEASURES + CASE_MEASURES

# The location and year of the single-location panel fed to the autoregression.
PANEL_LOCATION = "XH_AAA"
PANEL_YEAR = 2021


# ---------------------------------------------------------------- cleaning operators

def clean_hospital_feed(raw: DataFrame) -> DataFrame:
    """Parse days (dd-MM-yyyy), zero-fill the daily counts, drop the text ventilator columns.

    Every input row is kept, repeats included; running totals keep their nulls.
    """
    parsed = raw.select(parse_date("date", FEED_DATE_FORMATS["hospitalizations"]).alias("date"),
                        KEY, *HOSPITAL_MEASURES)
    return fill_nulls(parsed, 0, HOSPITAL_ZERO_FILL)


def clean_vaccination_feed(raw: DataFrame) -> DataFrame:
    """Keep the main measures, drop empty rows, carry running totals forward, zero-fill.

    Running totals are carried per location from the latest earlier day that
    reports one (``forward_fill_by_day``); values are never rebuilt from flows.
    Running the cleaning again on its output changes nothing.
    """
    return clean_feed(raw, [KEY], "date", FEED_DATE_FORMATS["vaccinations"],
                      VACCINATION_MEASURES, totals=VACCINATION_TOTALS).select(
        "date", KEY, *VACCINATION_MEASURES)


def clean_case_feed(raw: DataFrame) -> DataFrame:
    """Parse days (yyyy-MM-dd) and zero-fill every count; every row is kept."""
    parsed = raw.withColumn("date", parse_date("date", FEED_DATE_FORMATS["epidemiology"]))
    return fill_nulls(parsed.select("date", KEY, *CASE_MEASURES), 0, CASE_MEASURES)


def join_hospital_vaccination(hosp: DataFrame, vacc: DataFrame) -> DataFrame:
    """Inner join of cleaned feeds on (day, location); repeated keys multiply.

    A null day matches nothing. One day column, no index column.
    """
    return (hosp.join(vacc, ["date", KEY], "inner")
            .select("date", KEY, *HOSPITAL_MEASURES, *VACCINATION_MEASURES))


# ---------------------------------------------------------------- jobs

def clean_hospitalizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hospital feed as the panel job receives it."""
    return clean_hospital_feed(read_feed(spark, data_dir, "hospitalizations"))


def clean_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vaccination feed with totals carried forward and gaps zero-filled."""
    return clean_vaccination_feed(read_feed(spark, data_dir, "vaccinations"))


def clean_epidemiology(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case feed with parsed days and zero-filled counts."""
    return clean_case_feed(read_feed(spark, data_dir, "epidemiology"))


def build_hospital_vaccination_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined panel, not yet exported."""
    return join_hospital_vaccination(clean_hospitalizations(spark, data_dir),
                                     clean_vaccinations(spark, data_dir))


def export_panel(panel: DataFrame, uri: str) -> DataFrame:
    """Writes the panel as headed CSV and returns it as read back from the files."""
    write_csv(panel, uri)
    return scan_csv_typed(panel.sparkSession, uri, panel.schema)


def hospital_vaccination_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel that feeds the hospital forecast, exported as CSV under the work folder."""
    panel = build_hospital_vaccination_panel(spark, data_dir)
    return export_panel(panel, fresh_path(spark, "hospital_vaccination_panel"))


#: Measures of the exported panel that the boosted-tree job does without.
IMPORT_DROPPED = ("cumulative_hospitalized_patients", "new_intensive_care_patients",
                  "cumulative_intensive_care_patients")


def import_panel_csv(spark: SparkSession, uri: str) -> DataFrame:
    """A panel that a notebook exported as CSV, as the boosted-tree job receives it.

    Types come from the file. Columns without a name (a notebook's row numbers)
    and measures that the job does not use are dropped, names keep only letters,
    digits and ``_``, and every measure becomes a whole number.
    """
    panel = sanitize_column_names(drop_columns_matching(scan_csv_dates(spark, uri, {"Date": "yyyy-MM-dd"}), "unnamed"))
    panel = panel.drop(*IMPORT_DROPPED)
    return cast_columns(panel, {c: "string" if c == KEY else "bigint" for c in panel.columns if c != "Date"})


def location_panel(spark: SparkSession, data_dir: str, location: str | None = None,
                   year: int | None = None) -> DataFrame:
    """Three cleaned feeds joined on (day, location), optionally for one location and year.

    Totals are carried over each location's whole history before the year is
    cut, so the day filter stays above the cleaning; the location filter is
    pushed down to the scans by the optimizer.
    """
    hosp = clean_hospitalizations(spark, data_dir)
    vacc = clean_vaccinations(spark, data_dir)
    case = clean_epidemiology(spark, data_dir)
    frames = []
    for f in (hosp, vacc, case):
        if location is not None:
            f = f.where(F.col(KEY) == F.lit(location))
        if year is not None:
            f = f.where(F.col("date").between(F.lit(f"{year}-01-01").cast("date"),
                                              F.lit(f"{year}-12-31").cast("date")))
        frames.append(f)
    joined = frames[0].join(frames[1], ["date", KEY], "inner").join(frames[2], ["date", KEY],
                                                                    "inner")
    return joined.select("date", KEY, *YEAR_PANEL_MEASURES)


def location_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One location's yearly panel of all 21 measures, the autoregression input."""
    return location_panel(spark, data_dir, PANEL_LOCATION, PANEL_YEAR)


def daily_hospital_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """National daily totals of every hospital measure."""
    hosp = clean_hospitalizations(spark, data_dir).where(F.col("date").isNotNull())
    return group_sum(hosp, ["date"], HOSPITAL_MEASURES, cast="bigint")


def daily_panel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of the thirteen panel measures over all locations."""
    panel = build_hospital_vaccination_panel(spark, data_dir)
    return group_sum(panel, ["date"], PANEL_MEASURES, cast="bigint")


def hospital_case_daily_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new hospital patients beside daily new cases, joined on equal days."""
    hosp = (clean_hospitalizations(spark, data_dir).where(F.col("date").isNotNull())
            .groupBy(F.col("date").alias("hosp_date"))
            .agg(F.sum(F.col("new_hospitalized_patients").cast("bigint")).alias("hosp_new")))
    case = (clean_epidemiology(spark, data_dir).where(F.col("date").isNotNull())
            .groupBy(F.col("date").alias("case_date"))
            .agg(F.sum(F.col("new_confirmed").cast("bigint")).alias("cases_new")))
    return hosp.join(case, F.col("hosp_date") == F.col("case_date"), "inner").select(
        "hosp_date", "case_date", "hosp_new", "cases_new")


def economy_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economy measures with each location's country name (left lookup)."""
    econ = read_table(spark, data_dir, "economy")
    names = read_table(spark, data_dir, "location_index").select(KEY, "country_name")
    return join_lookup(econ, names, KEY).select(
        KEY, "gdp_usd", "gdp_per_capita_usd", "human_capital_index", "country_name")


def impute_life_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health table with missing life expectancy replaced by the all-location mean."""
    health = read_table(spark, data_dir, "health")
    return impute_mean(health, ["life_expectancy"]).select(
        KEY, "life_expectancy", "hospital_beds_per_1000", "diabetes_prevalence")


def clean_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economy table with every missing number set to 0, types kept."""
    return fill_nulls(read_table(spark, data_dir, "economy"), 0)


def panel_with_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with country, subregion, GDP per capita and imputed life expectancy."""
    panel = build_hospital_vaccination_panel(spark, data_dir).select(
        "date", KEY, "new_hospitalized_patients", "new_persons_vaccinated")
    index = read_table(spark, data_dir, "location_index").select(
        KEY, "country_name", "subregion1_name")
    econ = read_table(spark, data_dir, "economy").select(KEY, "gdp_per_capita_usd")
    life = impute_life_expectancy(spark, data_dir).select(KEY, "life_expectancy")
    out = join_lookup(join_lookup(join_lookup(panel, index, KEY), econ, KEY), life, KEY)
    return out.select("date", KEY, "new_hospitalized_patients", "new_persons_vaccinated",
                      "country_name", "subregion1_name", "gdp_per_capita_usd", "life_expectancy")


def standardize_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of every measure of the yearly location panel."""
    panel = location_year_panel(spark, data_dir)
    return standardize(panel, YEAR_PANEL_MEASURES).select(
        "date", *[F.col(c).cast("double").alias(c) for c in YEAR_PANEL_MEASURES])


def panel_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly location panel as long (date, variable, value) rows, nulls kept."""
    return melt(location_year_panel(spark, data_dir), ["date"], YEAR_PANEL_MEASURES,
                value_type="bigint")


def panel_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of each yearly panel measure."""
    return boxplot_stats(panel_melt(spark, data_dir))


def location_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based codes of the hospital feed's location keys, in binary order."""
    return label_codes(read_table(spark, data_dir, "hospitalizations"), KEY, "location_code")


def previous_total_null_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-days whose previous reported day lacks a running total of persons vaccinated."""
    raw = read_feed(spark, data_dir, "vaccinations").select(
        KEY, parse_date("date", FEED_DATE_FORMATS["vaccinations"]).alias("date"),
        "cumulative_persons_vaccinated")
    return previous_null_flag(raw, [KEY], "date", "cumulative_persons_vaccinated",
                              "prev_total_null")


# ---------------------------------------------------------------- the same results in SQL

def _sql_day(col: str, layout: str) -> str:
    shape, fmt = {
        "dd-MM-yyyy": (r"\d{2}-\d{2}-\d{4}", "%d-%m-%Y"),
        "yyyy-MM-dd": (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
        "MM/dd/yyyy": (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y"),
    }[layout]
    return (f"CASE WHEN regexp_full_match({col}, '{shape}') "
            f"THEN CAST(try_strptime({col}, '{fmt}') AS DATE) END")


CLEAN_HOSPITALIZATIONS_SQL = f"""
SELECT {_sql_day('date', 'dd-MM-yyyy')} AS date, location_key,
  COALESCE(new_hospitalized_patients, 0) AS new_hospitalized_patients,
  cumulative_hospitalized_patients,
  COALESCE(current_hospitalized_patients, 0) AS current_hospitalized_patients,
  new_intensive_care_patients, cumulative_intensive_care_patients,
  COALESCE(current_intensive_care_patients, 0) AS current_intensive_care_patients,
  COALESCE(current_ventilator_patients, 0) AS current_ventilator_patients
FROM hospitalizations
"""

CLEAN_VACCINATIONS_SQL = f"""
WITH base AS (
  SELECT {_sql_day('date', 'yyyy-MM-dd')} AS date, location_key,
    {', '.join(VACCINATION_MEASURES)}
  FROM vaccinations
  WHERE NOT ({' AND '.join(f'{m} IS NULL' for m in VACCINATION_MEASURES)})
), day AS (
  SELECT location_key, date, {', '.join(f'max({c}) AS m_{c}' for c in VACCINATION_TOTALS)}
  FROM base WHERE date IS NOT NULL GROUP BY location_key, date
), carry AS (
  SELECT location_key, date, {', '.join(
      f'last_value(m_{c} IGNORE NULLS) OVER (PARTITION BY location_key ORDER BY date '
      f'ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k_{c}' for c in VACCINATION_TOTALS)}
  FROM day
)
SELECT b.date, b.location_key,
  COALESCE(b.new_persons_vaccinated, 0)::INTEGER AS new_persons_vaccinated,
  COALESCE(b.cumulative_persons_vaccinated, k.k_cumulative_persons_vaccinated, 0)::INTEGER
    AS cumulative_persons_vaccinated,
  COALESCE(b.new_persons_fully_vaccinated, 0)::INTEGER AS new_persons_fully_vaccinated,
  COALESCE(b.cumulative_persons_fully_vaccinated, k.k_cumulative_persons_fully_vaccinated, 0)::INTEGER
    AS cumulative_persons_fully_vaccinated,
  COALESCE(b.new_vaccine_doses_administered, 0)::INTEGER AS new_vaccine_doses_administered,
  COALESCE(b.cumulative_vaccine_doses_administered,
           k.k_cumulative_vaccine_doses_administered, 0)::BIGINT
    AS cumulative_vaccine_doses_administered
FROM base b LEFT JOIN carry k ON b.location_key = k.location_key AND b.date = k.date
"""

CLEAN_EPIDEMIOLOGY_SQL = f"""
SELECT {_sql_day('date', 'yyyy-MM-dd')} AS date, location_key,
  {', '.join(f'COALESCE({c}, 0) AS {c}' for c in CASE_MEASURES)}
FROM epidemiology
"""

HOSPITAL_VACCINATION_PANEL_SQL = f"""
WITH h AS ({CLEAN_HOSPITALIZATIONS_SQL}), v AS ({CLEAN_VACCINATIONS_SQL})
SELECT h.date, h.location_key, {', '.join(f'h.{c}' for c in HOSPITAL_MEASURES)},
  {', '.join(f'v.{c}' for c in VACCINATION_MEASURES)}
FROM h JOIN v ON h.date = v.date AND h.location_key = v.location_key
"""

LOCATION_YEAR_PANEL_SQL = f"""
WITH h AS ({CLEAN_HOSPITALIZATIONS_SQL}), v AS ({CLEAN_VACCINATIONS_SQL}),
     c AS ({CLEAN_EPIDEMIOLOGY_SQL})
SELECT h.date, h.location_key, {', '.join(f'h.{m}' for m in HOSPITAL_MEASURES)},
  {', '.join(f'v.{m}' for m in VACCINATION_MEASURES)}, {', '.join(f'c.{m}' for m in CASE_MEASURES)}
FROM h JOIN v ON h.date = v.date AND h.location_key = v.location_key
       JOIN c ON h.date = c.date AND h.location_key = c.location_key
WHERE h.location_key = '{PANEL_LOCATION}'
  AND h.date BETWEEN DATE '{PANEL_YEAR}-01-01' AND DATE '{PANEL_YEAR}-12-31'
"""

DAILY_HOSPITAL_TOTALS_SQL = f"""
SELECT date, {', '.join(f'CAST(sum({c}) AS BIGINT) AS {c}' for c in HOSPITAL_MEASURES)}
FROM ({CLEAN_HOSPITALIZATIONS_SQL}) WHERE date IS NOT NULL GROUP BY date
"""

DAILY_PANEL_TOTALS_SQL = f"""
SELECT date, {', '.join(f'CAST(sum({c}) AS BIGINT) AS {c}' for c in PANEL_MEASURES)}
FROM ({HOSPITAL_VACCINATION_PANEL_SQL}) GROUP BY date
"""

HOSPITAL_CASE_DAILY_JOIN_SQL = f"""
WITH h AS (SELECT date AS hosp_date, CAST(sum(new_hospitalized_patients) AS BIGINT) AS hosp_new
           FROM ({CLEAN_HOSPITALIZATIONS_SQL}) WHERE date IS NOT NULL GROUP BY date),
     c AS (SELECT date AS case_date, CAST(sum(new_confirmed) AS BIGINT) AS cases_new
           FROM ({CLEAN_EPIDEMIOLOGY_SQL}) WHERE date IS NOT NULL GROUP BY date)
SELECT hosp_date, case_date, hosp_new, cases_new FROM h JOIN c ON hosp_date = case_date
"""

ECONOMY_WITH_COUNTRY_SQL = """
SELECT e.location_key, e.gdp_usd, e.gdp_per_capita_usd, e.human_capital_index, l.country_name
FROM economy e LEFT JOIN location_index l ON e.location_key = l.location_key
"""

IMPUTE_LIFE_EXPECTANCY_SQL = """
SELECT location_key,
  COALESCE(life_expectancy, (SELECT avg(life_expectancy) FROM health)) AS life_expectancy,
  hospital_beds_per_1000, diabetes_prevalence
FROM health
"""

CLEAN_ECONOMY_SQL = """
SELECT location_key, COALESCE(gdp_usd, 0) AS gdp_usd,
  COALESCE(gdp_per_capita_usd, 0) AS gdp_per_capita_usd,
  COALESCE(human_capital_index, 0) AS human_capital_index
FROM economy
"""

PANEL_WITH_LOCATIONS_SQL = f"""
SELECT p.date, p.location_key, p.new_hospitalized_patients, p.new_persons_vaccinated,
  l.country_name, l.subregion1_name, e.gdp_per_capita_usd, h.life_expectancy
FROM ({HOSPITAL_VACCINATION_PANEL_SQL}) p
LEFT JOIN location_index l ON p.location_key = l.location_key
LEFT JOIN economy e ON p.location_key = e.location_key
LEFT JOIN ({IMPUTE_LIFE_EXPECTANCY_SQL}) h ON p.location_key = h.location_key
"""

STANDARDIZE_PANEL_SQL = f"""
WITH p AS ({LOCATION_YEAR_PANEL_SQL}),
s AS (SELECT {', '.join(f'avg({c}::DOUBLE) AS mu_{c}, stddev_pop({c}::DOUBLE) AS sd_{c}'
                        for c in YEAR_PANEL_MEASURES)} FROM p)
SELECT p.date, {', '.join(
    f'CASE WHEN p.{c} IS NULL THEN NULL WHEN s.sd_{c} = 0 THEN 0.0 '
    f'ELSE (p.{c} - s.mu_{c}) / s.sd_{c} END AS {c}' for c in YEAR_PANEL_MEASURES)}
FROM p, s
"""

PANEL_MELT_SQL = f"""
WITH p AS (SELECT date, {', '.join(f'CAST({c} AS BIGINT) AS {c}' for c in YEAR_PANEL_MEASURES)}
           FROM ({LOCATION_YEAR_PANEL_SQL}))
SELECT date, variable, CAST(value AS BIGINT) AS value
FROM p UNPIVOT INCLUDE NULLS (value FOR variable IN ({', '.join(YEAR_PANEL_MEASURES)}))
"""

PANEL_BOXPLOT_STATS_SQL = f"""
WITH m AS (SELECT variable, value::DOUBLE AS v FROM ({PANEL_MELT_SQL}) WHERE value IS NOT NULL),
q AS (SELECT variable, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM m GROUP BY variable),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.variable, f.q1, f.median, f.q3,
  min(CASE WHEN m.v >= f.lo THEN m.v END) AS lower_whisker,
  max(CASE WHEN m.v <= f.hi THEN m.v END) AS upper_whisker,
  count(*) FILTER (WHERE m.v < f.lo OR m.v > f.hi) AS n_outliers
FROM f JOIN m USING (variable)
GROUP BY f.variable, f.q1, f.median, f.q3
"""

LOCATION_LABEL_CODES_SQL = """
SELECT location_key,
  CAST(dense_rank() OVER (ORDER BY location_key COLLATE "binary") - 1 AS INTEGER) AS location_code
FROM (SELECT DISTINCT location_key FROM hospitalizations WHERE location_key IS NOT NULL)
"""

PREVIOUS_TOTAL_NULL_FLAG_SQL = f"""
WITH d AS (
  SELECT location_key, {_sql_day('date', 'yyyy-MM-dd')} AS date,
    cumulative_persons_vaccinated AS c FROM vaccinations
), day AS (
  SELECT location_key, date, max(c) AS m FROM d WHERE date IS NOT NULL GROUP BY 1, 2
)
SELECT location_key, date,
  (lag(m) OVER (PARTITION BY location_key ORDER BY date)) IS NULL AS prev_total_null
FROM day
"""


def location_measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean, median and deviation of new patients and new vaccinations per location."""
    measures = ("new_hospitalized_patients", "new_persons_vaccinated")
    return build_hospital_vaccination_panel(spark, data_dir).groupBy(KEY).agg(*[
        column for m in measures for column in (
            F.sum(m).cast("bigint").alias(f"{m}_sum"), F.avg(m).alias(f"{m}_mean"),
            F.median(m).alias(f"{m}_median"), F.stddev_samp(m).alias(f"{m}_std"))])


BRANDS = ("pfizer", "moderna", "janssen", "sinovac")
#: Brand measures by their short names; the columns carry the brand as a suffix.
BRAND_MEASURES = {"persons": "new_persons_vaccinated", "fully": "new_persons_fully_vaccinated",
                  "doses": "new_vaccine_doses_administered"}


def vaccination_brand_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccinations per location, month and brand, and the brand's share of the month's doses.

    Some brands report counts as text; text that is no whole number counts as
    missing. Of a repeated day the largest value of each column counts, once.
    Sums skip missing values, and brands without any value in a month have no row.
    """
    raw = read_feed(spark, data_dir, "vaccinations")
    columns = {f"{m}_{b}": f"{source}_{b}" for b in BRANDS for m, source in BRAND_MEASURES.items()}
    days = (raw.withColumn("date", parse_date("date", FEED_DATE_FORMATS["vaccinations"]))
            .where(F.col("date").isNotNull()).groupBy(KEY, "date")
            .agg(*[F.max(whole_number(source)).alias(name) for name, source in columns.items()]))
    months = days.groupBy(KEY, F.trunc("date", "month").alias("month")).agg(
        *[F.sum(name).alias(name) for name in columns])
    total = sum((F.coalesce(F.col(f"doses_{b}"), F.lit(0)) for b in BRANDS), F.lit(0))
    brands = F.array(*[F.struct(F.lit(b).alias("brand"), *[F.col(f"{m}_{b}").alias(m) for m in BRAND_MEASURES])
                       for b in BRANDS])
    return (months.select(KEY, "month", total.alias("total"), F.inline(brands))
            .where(F.coalesce(*BRAND_MEASURES).isNotNull())
            .select(KEY, "month", "brand", *BRAND_MEASURES,
                    F.try_divide("doses", "total").alias("dose_share")))


def _whole_number_sql(column: str) -> str:
    text = f"CAST({column} AS VARCHAR)"
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({text}) AS BIGINT) END"


_BRAND_DAYS_SQL = " UNION ALL ".join(
    f"SELECT location_key, {_sql_day('date', 'yyyy-MM-dd')} AS date, '{brand}' AS brand, "
    + ", ".join(f"max({_whole_number_sql(f'{source}_{brand}')}) AS {m}" for m, source in BRAND_MEASURES.items())
    + " FROM vaccinations GROUP BY ALL" for brand in BRANDS)

VACCINATION_BRAND_MONTHS_SQL = f"""
WITH brand_days AS ({_BRAND_DAYS_SQL}),
sums AS (
  SELECT location_key, date_trunc('month', date)::DATE AS month, brand,
    sum(persons)::BIGINT AS persons, sum(fully)::BIGINT AS fully, sum(doses)::BIGINT AS doses
  FROM brand_days WHERE date IS NOT NULL GROUP BY ALL)
SELECT *, doses / nullif(sum(doses) OVER (PARTITION BY location_key, month), 0) AS dose_share
FROM sums QUALIFY coalesce(persons, fully, doses) IS NOT NULL
"""

LOCATION_MEASURE_STATS_SQL = f"""
WITH panel AS ({HOSPITAL_VACCINATION_PANEL_SQL})
SELECT location_key,
       sum(new_hospitalized_patients)::bigint AS new_hospitalized_patients_sum,
       avg(new_hospitalized_patients) AS new_hospitalized_patients_mean,
       median(new_hospitalized_patients) AS new_hospitalized_patients_median,
       stddev_samp(new_hospitalized_patients) AS new_hospitalized_patients_std,
       sum(new_persons_vaccinated)::bigint AS new_persons_vaccinated_sum,
       avg(new_persons_vaccinated) AS new_persons_vaccinated_mean,
       median(new_persons_vaccinated) AS new_persons_vaccinated_median,
       stddev_samp(new_persons_vaccinated) AS new_persons_vaccinated_std
FROM panel GROUP BY location_key
"""
