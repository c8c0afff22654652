"""Olympic medal reports over ``athlete_events`` joined to ``athletes``.

Events join athletes on ``athlete_id = id`` (inner; events without an
athlete drop out).  Every event row counts, repeated rows included.  Only
``Gold``, ``Silver`` and ``Bronze`` are medals; the text ``NA`` and NULL are
none.

Scale notes: counts are conditional aggregates (``count_if``) in one pass;
per-group maxima are aggregated and joined back instead of ranking raw rows;
the athletes side is joined after the events are reduced where possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.ranking import first_per_group, max_equal
from keelson.session import prepare
from keelson.sources.tables import read_table

GOLD, SILVER, BRONZE = "Gold", "Silver", "Bronze"


def medal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows with their athlete's ``name`` and ``team``."""
    prepare(spark)
    events = read_table(spark, data_dir, "athlete_events")
    athletes = read_table(spark, data_dir, "athletes").select("id", "name", "team")
    return events.join(athletes, events["athlete_id"] == athletes["id"], "inner").drop("athlete_id")


def _medal_counts(m: DataFrame, keys: list[str]) -> DataFrame:
    return m.groupBy(*keys).agg(
        F.count_if(F.col("medal") == GOLD).alias("gold_medal_count"),
        F.count_if(F.col("medal") == SILVER).alias("silver_medal_count"),
        F.count_if(F.col("medal") == BRONZE).alias("bronze_medal_count"))


def medals_top_gold_team(m: DataFrame) -> DataFrame:
    """The team with the most gold rows (ties broken by team)."""
    gold = m.where(F.col("medal") == GOLD).groupBy("team").agg(F.count(F.lit(1)).alias("gold_cnt"))
    return gold.orderBy(F.col("gold_cnt").desc(), F.col("team").asc_nulls_last()).limit(1)


def medals_silver_summary(m: DataFrame) -> DataFrame:
    """Per team: silver medals as distinct events per year, summed, and the
    year with the most (latest on a tie)."""
    per_year = (m.where(F.col("medal") == SILVER).groupBy("team", "year")
                .agg(F.count_distinct("event").alias("n")))
    return per_year.groupBy("team").agg(
        F.sum("n").alias("total_silver_medals"),
        F.max_by("year", F.struct("n", "year")).alias("year_of_max_silver"))


def medals_gold_only_leader(m: DataFrame) -> DataFrame:
    """Most golds among athletes with no silver and no bronze, ties kept."""
    counts = _medal_counts(m, ["id", "name"])
    clean = counts.where((F.col("silver_medal_count") == 0) & (F.col("bronze_medal_count") == 0))
    return max_equal(clean, "gold_medal_count").withColumn("max_gold_rnk", F.lit(1))


def medals_yearly_leaders(m: DataFrame) -> DataFrame:
    """Per games year, the athletes with the most gold rows, names joined
    with ',' in ascending id order (NULL names skipped)."""
    golds = (m.where(F.col("medal") == GOLD).groupBy("year", "id", "name")
             .agg(F.count(F.lit(1)).alias("golds")))
    leaders = max_equal(golds, "golds", ["year"])
    names = F.transform(F.array_sort(F.collect_list(F.struct("id", "name"))), lambda x: x["name"])
    joined = leaders.groupBy("year").agg(F.max("golds").alias("no_of_golds"), names.alias("_n"))
    return joined.select(
        F.col("year").alias("g_year"), "no_of_golds",
        F.when(F.size(F.filter("_n", lambda x: x.isNotNull())) > 0,
               F.array_join("_n", ",")).alias("player_names"))


def medals_first_by_type(m: DataFrame, team: str = "India") -> DataFrame:
    """A team's earliest medal of each type (ties by sport, event, athlete id)."""
    won = m.where((F.col("team") == team) & F.col("medal").isin(GOLD, SILVER, BRONZE))
    first = first_per_group(won, ["medal"], [
        F.col("year").asc_nulls_last(), F.col("sport").asc_nulls_last(),
        F.col("event").asc_nulls_last(), F.col("id").asc()])
    return first.select("medal", F.col("year").alias("g_year"), "sport",
                        F.col("event").alias("g_event"), F.lit(1).alias("first_medal_year_rnk"))


def medals_both_seasons(m: DataFrame) -> DataFrame:
    """Athletes with at least one Summer and one Winter gold row."""
    c = m.where(F.col("medal") == GOLD).groupBy("id", "name").agg(
        F.count_if(F.col("season") == "Summer").alias("summer_gold_count"),
        F.count_if(F.col("season") == "Winter").alias("winter_gold_count"))
    return c.where((F.col("summer_gold_count") >= 1) & (F.col("winter_gold_count") >= 1)).select(
        F.col("id").alias("player_id"), F.col("name").alias("player_name"),
        "summer_gold_count", "winter_gold_count")


def medals_full_set(m: DataFrame) -> DataFrame:
    """Athletes with gold, silver and bronze in one games year and season."""
    won = m.where(F.col("medal").isin("Gold", "Silver", "Bronze"))
    c = _medal_counts(won, ["id", "name", "year", "season"])
    return c.where((F.col("gold_medal_count") >= 1) & (F.col("silver_medal_count") >= 1)
                   & (F.col("bronze_medal_count") >= 1)).select(
        F.col("id").alias("player_id"), F.col("name").alias("player_name"),
        F.col("year").alias("g_year"), "gold_medal_count", "silver_medal_count",
        "bronze_medal_count")


def _summer_golds(m: DataFrame, since: int) -> DataFrame:
    return m.where((F.col("medal") == GOLD) & (F.col("season") == "Summer")
                   & (F.col("year") >= since))


def medals_third_gold(m: DataFrame, since: int = 2000, n: int = 3) -> DataFrame:
    """Rows of an athlete's ``n``-th distinct gold year in one Summer event
    (years need not be consecutive).

    The rank is taken over the distinct gold years of each athlete and event
    (a handful of rows per group, however many event rows an athlete has),
    and the event rows of the chosen year are joined back.
    """
    g = _summer_golds(m, since)
    keys = ["id", "name", "event"]
    years = g.select(*keys, "year").distinct()
    nth = (years.withColumn("same_event_consecutive_yr_rnk", F.row_number().over(
        Window.partitionBy(*keys).orderBy("year")))
           .where(F.col("same_event_consecutive_yr_rnk") == n))
    cond = [g[k].eqNullSafe(nth[k]) for k in [*keys, "year"]]
    hit = g.join(nth, cond, "inner").select(g["*"], nth["same_event_consecutive_yr_rnk"])
    return hit.select(
        F.col("id").alias("player_id"), F.col("name").alias("player_name"), "season",
        F.col("event").alias("g_event"), "medal", "same_event_consecutive_yr_rnk")


def medals_third_gold_consecutive(m: DataFrame, since: int = 2000, n: int = 3) -> DataFrame:
    """Athlete, event and year Y with golds at Y, Y-4, ..., Y-4(n-1).

    Distinct gold years are split by ``year mod 4``; inside one residue a
    range frame of ``4(n-1)`` years holds exactly the candidate years, so
    counting them is enough.
    """
    years = _summer_golds(m, since).select("id", "name", "event", "year").distinct()
    w = (Window.partitionBy("id", "name", "event", F.pmod("year", F.lit(4)))
         .orderBy("year").rangeBetween(-4 * (n - 1), 0))
    counted = years.withColumn("_k", F.count(F.lit(1)).over(w))
    return counted.where(F.col("_k") == n).select(
        F.col("id").alias("player_id"), F.col("name").alias("player_name"),
        F.col("event").alias("g_event"), F.col("year").alias("g_year"))


def medals_games_table(m: DataFrame) -> DataFrame:
    """Each team's medals and place in every games.

    A team event counts as one medal, however many members won it.  Teams equal
    in gold, silver and bronze share a place, and the next places are skipped.
    """
    games = ["year", "season"]
    won = (m.where(F.col("medal").isin(GOLD, SILVER, BRONZE))
           .select(*games, "team", "medal", "event").distinct())
    table = won.groupBy(*games, "team").agg(*[
        F.count_if(F.col("medal") == medal).alias(medal.lower()) for medal in (GOLD, SILVER, BRONZE)])
    best = [F.col(medal.lower()).desc() for medal in (GOLD, SILVER, BRONZE)]
    place = F.rank().over(Window.partitionBy(*games).orderBy(*best))
    return table.select(*games, "team", place.alias("place"), "gold", "silver", "bronze")


def run_medals_games_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals_games_table(medal_rows(spark, data_dir))


def run_medals_top_gold_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals_top_gold_team(medal_rows(spark, data_dir))


def run_medals_silver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals_silver_summary(medal_rows(spark, data_dir))


def run_medals_gold_only_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals_gold_only_leader(medal_rows(spark, data_dir))


def run_medals_yearly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals_yearly_leaders(medal_rows(spark, data_dir))


def run_medals_first_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals_first_by_type(medal_rows(spark, data_dir))


def run_medals_both_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals_both_seasons(medal_rows(spark, data_dir))


def run_medals_full_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals_full_set(medal_rows(spark, data_dir))


def run_medals_third_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals_third_gold(medal_rows(spark, data_dir))


def run_medals_third_gold_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals_third_gold_consecutive(medal_rows(spark, data_dir))



# DuckDB statements of what each report returns, over a view per table.
_MEDAL_ROWS = """
WITH m AS (SELECT e.*, a.id, a.name, a.team
           FROM athlete_events e JOIN athletes a ON e.athlete_id = a.id)
"""

TOP_GOLD_TEAM_SQL = _MEDAL_ROWS + """
SELECT team, COUNT(*) AS gold_cnt FROM m WHERE medal = 'Gold' GROUP BY team
ORDER BY gold_cnt DESC, team ASC NULLS LAST LIMIT 1
"""

SILVER_SUMMARY_SQL = _MEDAL_ROWS + """
, s AS (SELECT team, year, COUNT(DISTINCT event) AS n FROM m WHERE medal = 'Silver' GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY team ORDER BY n DESC, year DESC) AS rk FROM s)
SELECT team, SUM(n) AS total_silver_medals, MAX(CASE WHEN rk = 1 THEN year END) AS year_of_max_silver
FROM r GROUP BY team
"""

GOLD_ONLY_LEADER_SQL = _MEDAL_ROWS + """
, c AS (SELECT id, name, COUNT(*) FILTER (WHERE medal = 'Gold') AS gold_medal_count,
               COUNT(*) FILTER (WHERE medal = 'Silver') AS silver_medal_count,
               COUNT(*) FILTER (WHERE medal = 'Bronze') AS bronze_medal_count
        FROM m GROUP BY id, name),
r AS (SELECT *, DENSE_RANK() OVER (ORDER BY gold_medal_count DESC) AS max_gold_rnk
      FROM c WHERE silver_medal_count = 0 AND bronze_medal_count = 0)
SELECT * FROM r WHERE max_gold_rnk = 1
"""

YEARLY_LEADERS_SQL = _MEDAL_ROWS + """
, g AS (SELECT year, id, name, COUNT(*) AS golds FROM m WHERE medal = 'Gold' GROUP BY 1, 2, 3),
r AS (SELECT *, DENSE_RANK() OVER (PARTITION BY year ORDER BY golds DESC) AS rk FROM g)
SELECT year AS g_year, MAX(golds) AS no_of_golds, string_agg(name, ',' ORDER BY id) AS player_names
FROM r WHERE rk = 1 GROUP BY year
"""

FIRST_BY_TYPE_SQL = _MEDAL_ROWS + """
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY medal ORDER BY year ASC NULLS LAST,
                                     sport ASC NULLS LAST, event ASC NULLS LAST, id) AS rn
        FROM m WHERE team = 'India' AND medal IN ('Gold', 'Silver', 'Bronze'))
SELECT medal, year AS g_year, sport, event AS g_event, rn AS first_medal_year_rnk FROM r WHERE rn = 1
"""

BOTH_SEASONS_SQL = _MEDAL_ROWS + """
, c AS (SELECT id, name,
               COUNT(*) FILTER (WHERE medal = 'Gold' AND season = 'Summer') AS summer_gold_count,
               COUNT(*) FILTER (WHERE medal = 'Gold' AND season = 'Winter') AS winter_gold_count
        FROM m GROUP BY id, name)
SELECT id AS player_id, name AS player_name, summer_gold_count, winter_gold_count
FROM c WHERE summer_gold_count >= 1 AND winter_gold_count >= 1
"""

FULL_SET_SQL = _MEDAL_ROWS + """
, c AS (SELECT id, name, year, season,
               COUNT(*) FILTER (WHERE medal = 'Gold') AS gold_medal_count,
               COUNT(*) FILTER (WHERE medal = 'Silver') AS silver_medal_count,
               COUNT(*) FILTER (WHERE medal = 'Bronze') AS bronze_medal_count
        FROM m GROUP BY id, name, year, season)
SELECT id AS player_id, name AS player_name, year AS g_year, gold_medal_count,
       silver_medal_count, bronze_medal_count
FROM c WHERE gold_medal_count >= 1 AND silver_medal_count >= 1 AND bronze_medal_count >= 1
"""

THIRD_GOLD_SQL = _MEDAL_ROWS + """
, r AS (SELECT *, DENSE_RANK() OVER (PARTITION BY id, name, event ORDER BY year) AS rk
        FROM m WHERE medal = 'Gold' AND season = 'Summer' AND year >= 2000)
SELECT id AS player_id, name AS player_name, season, event AS g_event, medal,
       rk AS same_event_consecutive_yr_rnk
FROM r WHERE rk = 3
"""

THIRD_GOLD_CONSECUTIVE_SQL = _MEDAL_ROWS + """
, y AS (SELECT DISTINCT id, name, event, year FROM m
        WHERE medal = 'Gold' AND season = 'Summer' AND year >= 2000)
SELECT a.id AS player_id, a.name AS player_name, a.event AS g_event, a.year AS g_year FROM y a
WHERE EXISTS (SELECT 1 FROM y b WHERE b.id = a.id AND b.event IS NOT DISTINCT FROM a.event
                                  AND b.year = a.year - 4)
  AND EXISTS (SELECT 1 FROM y c WHERE c.id = a.id AND c.event IS NOT DISTINCT FROM a.event
                                  AND c.year = a.year - 8)
"""

GAMES_TABLE_SQL = """
WITH won AS (SELECT DISTINCT e.year, e.season, a.team, e.medal, e.event
             FROM athlete_events e JOIN athletes a ON e.athlete_id = a.id
             WHERE e.medal IN ('Gold', 'Silver', 'Bronze')),
t AS (SELECT year, season, team, COUNT(*) FILTER (WHERE medal = 'Gold') AS gold,
             COUNT(*) FILTER (WHERE medal = 'Silver') AS silver,
             COUNT(*) FILTER (WHERE medal = 'Bronze') AS bronze
      FROM won GROUP BY year, season, team)
SELECT year, season, team, RANK() OVER (PARTITION BY year, season
                                        ORDER BY gold DESC, silver DESC, bronze DESC) AS place,
       gold, silver, bronze
FROM t
"""
