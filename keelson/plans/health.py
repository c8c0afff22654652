"""Patient reports over the ``health/`` landing feed.

Patient rows come from the CSV lines of the daily drops (see
:mod:`keelson.sources.landing`): 6-field lines only, empty fields NULL, age
typed when it is a whole number, gender exactly as written.  A returning
patient is a new row.  Every report is one aggregate over those rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import text_to_date
from keelson.operators.quality import null_profile, type_errors
from keelson.operators.ranking import top_k
from keelson.session import prepare
from keelson.sources.landing import HEALTH_FIELDS, patient_rows
from keelson.sources.tables import read_table

DIAGNOSIS = ["diagnosis_code", "diagnosis_description"]

# Age bands as (lower bound inclusive, upper bound exclusive or None, label).
# The labels are the established report labels: 30-39 is "30-40", 40-49 is
# "41-50", 50-59 is "51-60" and 60 and over is "61+".  Under 30 has no band.
AGE_BANDS = [(30, 40, "30-40"), (40, 50, "41-50"), (50, 60, "51-60"), (60, None, "61+")]


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return patient_rows(read_table(spark, data_dir, "landing_files"))


def health_gender_ratio(p: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per diagnosis: female and male row counts (NULL, not 0, when absent)
    and males / females."""
    counts = p.groupBy(*keys, *DIAGNOSIS).agg(
        F.nullif(F.count_if(F.col("gender") == "F"), F.lit(0)).alias("F_Females"),
        F.nullif(F.count_if(F.col("gender") == "M"), F.lit(0)).alias("M_Males"))
    return counts.withColumn("Gender_Ratio", F.try_divide(F.col("M_Males").cast("double"),
                                                          F.col("F_Females").cast("double")))


def health_top_diagnoses(p: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most common diagnoses, numbered without ties."""
    counts = p.groupBy(*DIAGNOSIS).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col("_n").desc(), F.col("diagnosis_code").asc_nulls_last(),
             F.col("diagnosis_description").asc_nulls_last()]
    top = top_k(counts, order, k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("Rank"), *DIAGNOSIS)


def age_band(age, bands=AGE_BANDS):
    """The band label of ``age``; NULL below the first band or for NULL age."""
    a = F.col(age) if isinstance(age, str) else age
    expr = None
    for lo, hi, label in bands:
        cond = (a >= lo) if hi is None else ((a >= lo) & (a < hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def health_age_distribution(p: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Patients per diagnosis and age band, with ``code_band`` keys."""
    banded = p.withColumn("age_category", age_band("age"))
    counts = banded.groupBy(*keys, *DIAGNOSIS, "age_category").agg(
        F.count(F.lit(1)).alias("patient_count"))
    return counts.withColumn("code_age_category",
                             F.concat("diagnosis_code", F.lit("_"), "age_category"))


def health_senior_flag(p: DataFrame, age: int = 60) -> DataFrame:
    """Each patient row flagged ``Y`` at ``age`` or over, else ``N`` (NULL age too)."""
    return p.select("patient_id", "age",
                    F.when(F.col("age") >= age, "Y").otherwise("N").alias("senior_citizen_flag"))


def patient_null_profile(p: DataFrame) -> DataFrame:
    """One row with the count of empty raw fields per patient column."""
    raw = p.select(*[F.col("age_raw").alias("age") if c == "age" else F.col(c)
                     for c in HEALTH_FIELDS])
    return null_profile(raw, HEALTH_FIELDS)


def patient_type_check(p: DataFrame) -> DataFrame:
    """One row counting values that fail their declared type."""
    return type_errors(p, {
        "age_type_errors": F.col("age_raw").isNotNull() & F.col("age").isNull(),
        "diagnosis_date_type_errors": (F.col("diagnosis_date").isNotNull()
                                       & text_to_date("diagnosis_date").isNull()),
    })


def run_health_gender_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_gender_ratio(patients(spark, data_dir))


def run_health_top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_top_diagnoses(patients(spark, data_dir))


def run_health_age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_age_distribution(patients(spark, data_dir))


def run_health_senior_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_senior_flag(patients(spark, data_dir))


def run_patient_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_null_profile(patients(spark, data_dir))


def run_patient_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_type_check(patients(spark, data_dir))


def patient_drop_profile(p: DataFrame) -> DataFrame:
    """Per daily drop: rows, empty values per column and type errors.

    The drop date is the date carried in the file name.  This is the
    profile the daily patient job writes before it refreshes its reports.
    """
    digits = F.regexp_replace(F.regexp_extract("file_name", r"(\d{4}_?\d{2}_?\d{2})", 1), "_", "")
    dated = p.withColumn("drop_date", F.try_to_date(digits, "yyyyMMdd"))
    return dated.groupBy("drop_date").agg(
        F.count(F.lit(1)).alias("patient_rows"),
        *[F.count_if(F.col("age_raw" if c == "age" else c).isNull()).alias(f"{c}_null_count")
          for c in HEALTH_FIELDS],
        F.count_if(F.col("age_raw").isNotNull() & F.col("age").isNull()).alias("age_type_errors"),
        F.count_if(F.col("diagnosis_date").isNotNull()
                   & text_to_date("diagnosis_date").isNull()).alias("diagnosis_date_type_errors"))


def run_patient_drop_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_drop_profile(patients(spark, data_dir))


def patient_readmissions(p: DataFrame, days: int = 30) -> DataFrame:
    """Per diagnosis, visits and those followed within ``days`` days by another
    visit of the same patient, for whatever diagnosis.

    A patient's rows of one date are one visit.
    """
    diagnosed = (p.withColumn("visit", F.unix_date(text_to_date("diagnosis_date")))
                 .where(F.col("patient_id").isNotNull() & F.col("visit").isNotNull())
                 .select("patient_id", "visit", *DIAGNOSIS).distinct())
    later = Window.partitionBy("patient_id").orderBy("visit").rangeBetween(1, days)
    followed = diagnosed.withColumn("followed", F.count(F.lit(1)).over(later) > 0)
    return followed.groupBy(*DIAGNOSIS).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("followed").alias("readmitted"),
        (F.count_if("followed") / F.count(F.lit(1))).alias("readmission_rate"))


def run_patient_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_readmissions(patients(spark, data_dir))


# DuckDB statements of what the patient reports return, over a view per
# table.  Lines are split with a regular expression: every field follows a
# comma (one is put in front of the line), a field is either double-quoted
# (doubled quotes inside) or runs to the next comma.
PATIENT_ROWS_SQL = r"""
WITH l AS (SELECT file_name, line_number, line FROM landing_files
           WHERE starts_with(file_name, 'health/') AND line_number > 1),
s AS (SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f FROM l),
u AS (SELECT *, list_transform(f, lambda x: CASE
                  WHEN x = '' THEN NULL
                  WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                    THEN NULLIF(replace(substring(x, 2, length(x) - 2), '""', '"'), '')
                  ELSE x END) AS g
      FROM s WHERE len(f) = 6),
p AS (SELECT file_name, g[1] AS patient_id, g[2] AS age_raw,
             CASE WHEN regexp_full_match(g[2], '[+-]?[0-9]+') THEN TRY_CAST(g[2] AS INTEGER) END
               AS age,
             g[3] AS gender, g[4] AS diagnosis_code, g[5] AS diagnosis_description,
             g[6] AS diagnosis_date,
             CASE WHEN regexp_full_match(g[6], '\d{4}-\d{2}-\d{2}')
                  THEN CAST(TRY_STRPTIME(g[6], '%Y-%m-%d') AS DATE) END AS diagnosis_day,
             CAST(TRY_STRPTIME(regexp_extract(file_name, '(\d{8})', 1), '%Y%m%d') AS DATE)
               AS drop_date
      FROM u)
"""

_RATIO = """NULLIF(COUNT(*) FILTER (WHERE gender = 'F'), 0) AS F_Females,
       NULLIF(COUNT(*) FILTER (WHERE gender = 'M'), 0) AS M_Males,
       NULLIF(COUNT(*) FILTER (WHERE gender = 'M'), 0)::DOUBLE
         / NULLIF(COUNT(*) FILTER (WHERE gender = 'F'), 0) AS Gender_Ratio"""

GENDER_RATIO_SQL = PATIENT_ROWS_SQL + f"""
SELECT diagnosis_code, diagnosis_description, {_RATIO}
FROM p GROUP BY diagnosis_code, diagnosis_description
"""

DAILY_GENDER_RATIO_SQL = PATIENT_ROWS_SQL + f"""
SELECT drop_date, diagnosis_code, diagnosis_description, {_RATIO}
FROM p GROUP BY drop_date, diagnosis_code, diagnosis_description
"""

TOP_DIAGNOSES_SQL = PATIENT_ROWS_SQL + """
, c AS (SELECT diagnosis_code, diagnosis_description, COUNT(*) AS n FROM p GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY n DESC, diagnosis_code ASC NULLS LAST,
                                   diagnosis_description ASC NULLS LAST) AS Rank FROM c)
SELECT Rank, diagnosis_code, diagnosis_description FROM r WHERE Rank <= 3
"""

AGE_DISTRIBUTION_SQL = PATIENT_ROWS_SQL + """
, b AS (SELECT *, CASE WHEN age >= 30 AND age < 40 THEN '30-40'
                       WHEN age >= 40 AND age < 50 THEN '41-50'
                       WHEN age >= 50 AND age < 60 THEN '51-60'
                       WHEN age >= 60 THEN '61+' END AS age_category FROM p)
SELECT diagnosis_code, diagnosis_description, age_category, COUNT(*) AS patient_count,
       diagnosis_code || '_' || age_category AS code_age_category
FROM b GROUP BY diagnosis_code, diagnosis_description, age_category
"""

SENIOR_FLAG_SQL = PATIENT_ROWS_SQL + """
SELECT patient_id, age, CASE WHEN age >= 60 THEN 'Y' ELSE 'N' END AS senior_citizen_flag FROM p
"""

NULL_PROFILE_SQL = PATIENT_ROWS_SQL + """
SELECT COUNT(*) FILTER (WHERE patient_id IS NULL) AS patient_id_null_count,
       COUNT(*) FILTER (WHERE age_raw IS NULL) AS age_null_count,
       COUNT(*) FILTER (WHERE gender IS NULL) AS gender_null_count,
       COUNT(*) FILTER (WHERE diagnosis_code IS NULL) AS diagnosis_code_null_count,
       COUNT(*) FILTER (WHERE diagnosis_description IS NULL) AS diagnosis_description_null_count,
       COUNT(*) FILTER (WHERE diagnosis_date IS NULL) AS diagnosis_date_null_count
FROM p
"""

TYPE_CHECK_SQL = PATIENT_ROWS_SQL + """
SELECT COUNT(*) FILTER (WHERE age_raw IS NOT NULL AND age IS NULL) AS age_type_errors,
       COUNT(*) FILTER (WHERE diagnosis_date IS NOT NULL AND diagnosis_day IS NULL)
         AS diagnosis_date_type_errors
FROM p
"""

DROP_PROFILE_SQL = PATIENT_ROWS_SQL + """
SELECT drop_date, COUNT(*) AS patient_rows,
       COUNT(*) FILTER (WHERE patient_id IS NULL) AS patient_id_null_count,
       COUNT(*) FILTER (WHERE age_raw IS NULL) AS age_null_count,
       COUNT(*) FILTER (WHERE gender IS NULL) AS gender_null_count,
       COUNT(*) FILTER (WHERE diagnosis_code IS NULL) AS diagnosis_code_null_count,
       COUNT(*) FILTER (WHERE diagnosis_description IS NULL) AS diagnosis_description_null_count,
       COUNT(*) FILTER (WHERE diagnosis_date IS NULL) AS diagnosis_date_null_count,
       COUNT(*) FILTER (WHERE age_raw IS NOT NULL AND age IS NULL) AS age_type_errors,
       COUNT(*) FILTER (WHERE diagnosis_date IS NOT NULL AND diagnosis_day IS NULL)
         AS diagnosis_date_type_errors
FROM p GROUP BY drop_date
"""

READMISSIONS_SQL = PATIENT_ROWS_SQL + """
, v AS (SELECT DISTINCT patient_id, diagnosis_day, diagnosis_code, diagnosis_description FROM p
        WHERE patient_id IS NOT NULL AND diagnosis_day IS NOT NULL),
f AS (SELECT *, EXISTS (SELECT 1 FROM v w WHERE w.patient_id = v.patient_id
                        AND w.diagnosis_day > v.diagnosis_day
                        AND w.diagnosis_day <= v.diagnosis_day + 30) AS followed FROM v)
SELECT diagnosis_code, diagnosis_description, COUNT(*) AS visits,
       COUNT(*) FILTER (WHERE followed) AS readmitted,
       COUNT(*) FILTER (WHERE followed) / COUNT(*)::DOUBLE AS readmission_rate
FROM f GROUP BY diagnosis_code, diagnosis_description
"""
