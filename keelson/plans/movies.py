"""Movie-ratings quality gate and the queries run over the loaded rows.

Two rules guard the load: the rating must be present, and it must lie
between 8.5 and 10.3.  Whether the bounds are inside the range is a choice
the caller makes (``inclusive``); the load uses exclusive bounds.  Rows that
pass both rules are loaded with the warehouse types: rating DECIMAL(10,2),
meta score and votes INT.  Repeated rows are evaluated and loaded
separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import whole_number
from keelson.operators.quality import (
    between, failed_rows, is_complete, passing_rows, row_outcomes, rule_outcomes,
)
from keelson.session import prepare
from keelson.sources.tables import read_table

MOVIE_COLUMNS = ["poster_link", "series_title", "released_year", "certificate", "runtime",
                 "genre", "imdb_rating", "overview", "meta_score", "director", "star1", "star2",
                 "star3", "star4", "no_of_votes", "gross"]

# Warehouse types of the loaded table: (source column, target column, type).
LOAD_MAPPING = [(c, c, {"imdb_rating": "decimal(10,2)", "meta_score": "int",
                        "no_of_votes": "int"}.get(c, "string")) for c in MOVIE_COLUMNS]


def rating_rules(inclusive: bool = False, lo: float = 8.5, hi: float = 10.3):
    return [is_complete("imdb_rating"), between("imdb_rating", lo, hi, inclusive)]


def movies_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "movies").select(*MOVIE_COLUMNS)


def apply_mapping(df: DataFrame, mapping) -> DataFrame:
    """Select, rename and cast in one projection; unlisted columns vanish.

    Casts are ``try_cast`` so one bad value becomes NULL instead of failing
    the whole load.
    """
    return df.select([F.col(src).try_cast(t).alias(dst) for src, dst, t in mapping])


def loaded_movies(raw: DataFrame, inclusive: bool = False) -> DataFrame:
    """Rows passing both rules, cast to the warehouse types."""
    return apply_mapping(passing_rows(raw, rating_rules(inclusive)), LOAD_MAPPING)


def movie_count(movies: DataFrame) -> DataFrame:
    return movies.agg(F.count(F.lit(1)).alias("movie_count"))


def movie_by_certificate(movies: DataFrame, certificate: str = "A") -> DataFrame:
    return movies.where(F.col("certificate") == certificate)


def movie_avg_votes(movies: DataFrame) -> DataFrame:
    return movies.groupBy("released_year").agg(
        F.avg(F.col("no_of_votes").cast("double")).alias("avg_votes"))


def run_movie_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_movies(movies_raw(spark, data_dir))


def run_movie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_count(loaded_movies(movies_raw(spark, data_dir)))


def run_movie_by_certificate(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_by_certificate(loaded_movies(movies_raw(spark, data_dir)))


def run_movie_avg_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_avg_votes(loaded_movies(movies_raw(spark, data_dir)))


def run_movie_rule_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_outcomes(movies_raw(spark, data_dir), rating_rules())


def run_movie_rating_check_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_outcomes(movies_raw(spark, data_dir), rating_rules(inclusive=True))


def run_movie_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_outcomes(movies_raw(spark, data_dir), rating_rules())


def run_movie_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return failed_rows(movies_raw(spark, data_dir), rating_rules())


def movie_people_careers(movies: DataFrame) -> DataFrame:
    """The films, years, ratings and gross of everyone who directed or starred, and the
    ``partner`` who is named in most of their films (ties go to the smallest name).

    Repeated rows are one film.  A film names five people at most, so the pairs of people
    grow with the films alone and are counted before they are shuffled.
    """
    stars = [F.trim(c) for c in ("star1", "star2", "star3", "star4")]
    year = F.when(F.col("released_year").rlike(r"\A[0-9]{4}\z"), F.col("released_year").cast("int"))
    named = movies.distinct().select(
        F.trim("director").alias("director"), F.array(*stars).alias("stars"), year.alias("year"),
        "imdb_rating", F.coalesce(whole_number(F.replace("gross", F.lit(","), F.lit("")), "bigint"), F.lit(0)).alias("gross"))
    people = F.filter(F.array_distinct(F.concat(F.array("director"), "stars")), lambda name: name != "")
    roles = (named.withColumn("people", people).select("*", F.explode("people").alias("person")))
    careers = roles.groupBy("person").agg(
        F.count(F.lit(1)).alias("films"), F.count_if(F.col("director") == F.col("person")).alias("directed"),
        F.count_if(F.exists("stars", lambda name: name.eqNullSafe(F.col("person")))).alias("starred"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.avg("imdb_rating").alias("avg_rating"),
        F.sum("gross").alias("total_gross"))
    pairs = (roles.select("person", F.explode("people").alias("partner")).where("person != partner")
             .groupBy("person", "partner").agg(F.count(F.lit(1)).alias("together")))
    closest = pairs.groupBy("person").agg(F.min(F.struct((-F.col("together")).alias("less"), "partner")).alias("best"))
    return careers.join(closest, "person", "left").select(
        *careers.columns, F.col("best.partner").alias("partner"), (-F.col("best.less")).alias("films_together"))


def run_movie_people_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_people_careers(movies_raw(spark, data_dir))


# DuckDB statements of what each query returns, over a view per table.
_RULE1 = 'IsComplete "imdb_rating"'
_RULE2 = 'ColumnValues "imdb_rating" between 8.5 and 10.3'

_LOADED = """
WITH loaded AS (
  SELECT poster_link, series_title, released_year, certificate, runtime, genre,
         CAST(imdb_rating AS DECIMAL(10,2)) AS imdb_rating, overview,
         TRY_CAST(meta_score AS INTEGER) AS meta_score, director, star1, star2, star3, star4,
         TRY_CAST(no_of_votes AS INTEGER) AS no_of_votes, gross
  FROM movies WHERE imdb_rating > 8.5 AND imdb_rating < 10.3)
"""

MOVIE_SCAN_SQL = _LOADED + "SELECT * FROM loaded"
MOVIE_COUNT_SQL = _LOADED + "SELECT COUNT(*) AS movie_count FROM loaded"
MOVIE_BY_CERTIFICATE_SQL = _LOADED + "SELECT * FROM loaded WHERE certificate = 'A'"
MOVIE_AVG_VOTES_SQL = _LOADED + """
SELECT released_year, AVG(no_of_votes::DOUBLE) AS avg_votes FROM loaded GROUP BY released_year
"""


def _rule_outcomes_sql(lo_op: str, hi_op: str) -> str:
    fail2 = f"NOT COALESCE(imdb_rating {lo_op} 8.5 AND imdb_rating {hi_op} 10.3, FALSE)"
    return f"""
WITH c AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE imdb_rating IS NULL) AS f1,
                  COUNT(*) FILTER (WHERE {fail2}) AS f2 FROM movies)
SELECT '{_RULE1}' AS rule, CASE WHEN f1 = 0 THEN 'Passed' ELSE 'Failed' END AS outcome,
       n AS rows_checked, f1 AS rows_failed FROM c
UNION ALL
SELECT '{_RULE2}', CASE WHEN f2 = 0 THEN 'Passed' ELSE 'Failed' END, n, f2 FROM c
"""


RULE_OUTCOMES_SQL = _rule_outcomes_sql(">", "<")
RATING_CHECK_INCLUSIVE_SQL = _rule_outcomes_sql(">=", "<=")

_OUTCOMES = f"""
WITH o AS (SELECT *, list_filter([
             CASE WHEN imdb_rating IS NULL THEN '{_RULE1}' END,
             CASE WHEN NOT COALESCE(imdb_rating > 8.5 AND imdb_rating < 10.3, FALSE)
                  THEN '{_RULE2}' END], lambda x: x IS NOT NULL) AS DataQualityRulesFail
           FROM movies)
"""

ROW_OUTCOMES_SQL = _OUTCOMES + """
SELECT *, CASE WHEN len(DataQualityRulesFail) > 0 THEN 'Failed' ELSE 'Passed' END
            AS DataQualityEvaluationResult FROM o
"""

FAILED_ROWS_SQL = _OUTCOMES + """
SELECT *, 'Failed' AS DataQualityEvaluationResult FROM o WHERE len(DataQualityRulesFail) > 0
"""

PEOPLE_CAREERS_SQL = r"""
WITH f AS (SELECT *, row_number() OVER () AS film FROM (SELECT DISTINCT * FROM movies)),
named AS (SELECT film, 'director' AS role, trim(director, ' ') AS person FROM f
          UNION ALL SELECT film, 'star', trim(unnest([star1, star2, star3, star4]), ' ') FROM f),
r AS (SELECT film, person, bool_or(role = 'director') AS directs, bool_or(role = 'star') AS stars
      FROM named WHERE person <> '' GROUP BY film, person),
pairs AS (SELECT a.person, b.person AS partner, COUNT(*) AS together
          FROM r a JOIN r b ON a.film = b.film AND a.person <> b.person GROUP BY 1, 2),
best AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY together DESC, partner) AS place FROM pairs),
careers AS (
  SELECT person, COUNT(*) AS films, COUNT(*) FILTER (WHERE directs) AS directed,
         COUNT(*) FILTER (WHERE stars) AS starred,
         MIN(CASE WHEN regexp_full_match(released_year, '[0-9]{4}') THEN released_year::INTEGER END) AS first_year,
         MAX(CASE WHEN regexp_full_match(released_year, '[0-9]{4}') THEN released_year::INTEGER END) AS last_year,
         AVG(imdb_rating) AS avg_rating,
         SUM(CASE WHEN regexp_full_match(replace(gross, ',', ''), '[+-]?[0-9]+')
                  THEN replace(gross, ',', '')::BIGINT ELSE 0 END) AS total_gross
  FROM r JOIN f USING (film) GROUP BY person)
SELECT careers.*, partner, together AS films_together
FROM careers LEFT JOIN best ON best.person = careers.person AND place = 1
"""
