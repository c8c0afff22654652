"""Package-tracking table built from the daily ``tracking/`` drops.

Each drop file is one merge run, applied in order of arrival (``landed_at``,
then file name).  A run reduces its valid rows to one per ``tracking_num``
(latest update time, then latest line) and upserts them; nothing is ever
deleted.  Because a later run always replaces a key, the table after all
runs is simply, per key, the greatest row by
``(landed_at, file_name, last_update_timestamp, line_number)``; that is one
partial aggregate (``max_by``), with no sequential replay and no per-key sort.
The streaming loader in :mod:`keelson.streaming.landing_jobs` maintains the same
table file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.merge import latest_per_key
from keelson.session import prepare
from keelson.functions import text_to_date, text_to_timestamp, whole_number
from keelson.sources.landing import TRACKING_FIELDS, feed_lines, split_feed, tracking_rows
from keelson.sources.tables import read_table

TARGET_COLUMNS = ["order_num", "tracking_num", "pck_recieved_date", "package_deliver_date",
                  "status", "address", "last_update_timestamp"]
# Order in which runs replace each other, and rows within a run.
RUN_ORDER = ["landed_at", "file_name", "last_update_timestamp", "line_number"]
# "Newer only": a row replaces another only if its update time is later.
NEWER_ORDER = ["last_update_timestamp", "landed_at", "file_name", "line_number"]


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "landing_files")


def valid_tracking(lines: DataFrame) -> DataFrame:
    return tracking_rows(lines).where("valid")


def tracking_final(lines: DataFrame, newer_only: bool = False) -> DataFrame:
    """The merged tracking table after every drop: one row per tracking_num."""
    rows = valid_tracking(lines).select(*TARGET_COLUMNS, "landed_at", "file_name", "line_number")
    latest = latest_per_key(rows, ["tracking_num"], NEWER_ORDER if newer_only else RUN_ORDER)
    return latest.select(*TARGET_COLUMNS)


def tracking_status_counts(lines: DataFrame) -> DataFrame:
    """Packages per status in the merged table (NULL is a status)."""
    return tracking_final(lines).groupBy("status").agg(F.count(F.lit(1)).alias("packages"))


def tracking_merge_sizes(lines: DataFrame) -> DataFrame:
    """Target size after each drop file, header-only files included.

    A key enters the target at the first run that carries it, so the size
    after run r is the number of keys whose first run is at or before r: a
    count per file of first appearances, then a running sum over files in
    landing order.  The running sum is split into the keys of earlier
    landing days (one row per day) plus a running sum within the day, so no
    single task orders every file.
    """
    t = lines.where(F.col("file_name").startswith("tracking/"))
    files = t.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    first_run = (valid_tracking(lines).groupBy("tracking_num")
                 .agg(F.min(F.struct("landed_at", "file_name")).alias("_first"))
                 .groupBy(F.col("_first.file_name").alias("file_name"))
                 .agg(F.count(F.lit(1)).alias("_new")))
    per_file = (files.join(first_run, "file_name", "left").fillna(0, ["_new"])
                .withColumn("_day", F.to_date("landed_at")))
    per_day = per_file.groupBy("_day").agg(F.sum("_new").alias("_n"))
    before = per_day.select("_day", F.coalesce(F.sum("_n").over(
        Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_b"))
    in_day = (Window.partitionBy("_day").orderBy("landed_at", "file_name")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (per_file.withColumn("_in", F.sum("_new").over(in_day)).join(before, "_day")
            .select("file_name", "landed_at",
                    (F.col("_b") + F.col("_in")).cast("bigint").alias("target_rows")))


def run_tracking_daily_merge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking_final(landing_lines(spark, data_dir))


def run_tracking_merge_newer_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking_final(landing_lines(spark, data_dir), newer_only=True)


def run_tracking_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking_status_counts(landing_lines(spark, data_dir))


def run_tracking_merge_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking_merge_sizes(landing_lines(spark, data_dir))


def tracking_quarantine(lines: DataFrame) -> DataFrame:
    """The tracking lines the loader sets aside, with every reason that applies.

    Reasons, in this order: ``field_count`` (not 7 fields), ``order_num`` (not
    a whole number), ``tracking_num`` (empty), ``last_update_timestamp`` (not
    ``yyyy-MM-dd HH:mm:ss``), ``pck_recieved_date`` / ``package_deliver_date``
    (given but not a real ``yyyy-MM-dd`` date).  Typed checks only apply to
    lines of the right width.
    """
    raw = split_feed(feed_lines(lines, "tracking/"), TRACKING_FIELDS)
    width_ok = F.col("field_count") == 7

    def bad_date(c):
        return width_ok & F.col(c).isNotNull() & text_to_date(c).isNull()

    checks = [
        ("field_count", ~width_ok),
        ("order_num", width_ok & whole_number("order_num").isNull()),
        ("tracking_num", width_ok & F.col("tracking_num").isNull()),
        ("last_update_timestamp", width_ok & text_to_timestamp("last_update_timestamp").isNull()),
        ("pck_recieved_date", bad_date("pck_recieved_date")),
        ("package_deliver_date", bad_date("package_deliver_date")),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda x: x.isNotNull())
    return (raw.select("file_name", "line_number", "line", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def run_tracking_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking_quarantine(landing_lines(spark, data_dir))


def tracking_delivery_times(lines: DataFrame) -> DataFrame:
    """Days from receipt to delivery in the merged table, per path of statuses that
    packages took and week of receipt.

    A path holds a package's statuses by update time, each change once.
    """
    rows = valid_tracking(lines)
    changed = Window.partitionBy("tracking_num").orderBy(*NEWER_ORDER)
    steps = (rows.where(F.col("status").isNotNull())
             .withColumn("_before", F.lag("status").over(changed))
             .where(~F.col("status").eqNullSafe(F.col("_before"))))
    in_order = F.array_sort(F.collect_list(F.struct(*NEWER_ORDER, "status")))
    paths = steps.groupBy("tracking_num").agg(
        F.array_join(in_order.getField("status"), " > ").alias("status_path"))
    days = F.datediff("package_deliver_date", "pck_recieved_date")
    return (tracking_final(lines).join(paths, "tracking_num", "left")
            .groupBy(F.coalesce("status_path", F.lit("")).alias("status_path"),
                     F.date_trunc("week", "pck_recieved_date").cast("date").alias("received_week"))
            .agg(F.count(F.lit(1)).alias("packages"), F.avg(days).alias("avg_days"),
                 F.min(days).alias("min_days"), F.max(days).alias("max_days")))


def run_tracking_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking_delivery_times(landing_lines(spark, data_dir))


def tracking_backlog_by_day(lines: DataFrame, stuck_days: int = 7,
                            finished: tuple[str, ...] = ("Delivered", "Returned")) -> DataFrame:
    """Packages still under way at the end of each day that has updates, by status, and
    how many of them had no update for more than ``stuck_days`` days.

    A package stands as in its latest row of the day until its next row.  Each such stay
    adds one to its status on its first day and takes it away on the day of the next row, so
    only one change for each status and day is summed up, however many packages there are.
    """
    rows = valid_tracking(lines).select(
        "tracking_num", "status", F.to_date("last_update_timestamp").alias("day"), *NEWER_ORDER)
    standing = latest_per_key(rows, ["tracking_num", "day"], NEWER_ORDER)
    stays = standing.select("day", "status", F.lead("day").over(
        Window.partitionBy("tracking_num").orderBy("day")).alias("until"))
    under_way = stays.where(F.col("status").isNull() | ~F.col("status").isin(*finished))

    def change(day, packages: int, stuck: int):
        return F.struct(day.alias("day"), F.lit(packages).alias("packages"), F.lit(stuck).alias("stuck"))

    stuck_from = F.date_add("day", stuck_days + 1)
    stays_stuck = F.coalesce(stuck_from < F.col("until"), F.lit(True))
    changes = F.array(change(F.col("day"), 1, 0), change(F.col("until"), -1, 0),
                      change(F.when(stays_stuck, stuck_from), 0, 1), change(F.when(stays_stuck, F.col("until")), 0, -1))
    daily = (under_way.select("status", F.explode(changes).alias("c")).where("c.day IS NOT NULL")
             .groupBy("status", "c.day").agg(F.sum("c.packages").alias("packages"), F.sum("c.stuck").alias("stuck")))
    in_order = Window.partitionBy("status").orderBy("day")
    levels = daily.select("status", "day", F.lead("day").over(in_order).alias("until"),
                          F.sum("packages").over(in_order).alias("packages"), F.sum("stuck").over(in_order).alias("stuck"))
    days = rows.select("day").distinct()
    last = days.agg(F.max("day")).scalar()
    held = levels.where("packages > 0").withColumn("to", F.least(F.date_sub("until", 1), last)).where("day <= to")
    return held.select(F.explode(F.sequence("day", "to")).alias("day"), "status", "packages", "stuck").join(
        days, "day", "left_semi")


def run_tracking_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking_backlog_by_day(landing_lines(spark, data_dir))


# DuckDB statements of what the tracking reports return, over a view per
# table (lines split as in the patient statements).
_VALID_TRACKING = r"""
WITH l AS (SELECT file_name, line_number, line, landed_at FROM landing_files
           WHERE starts_with(file_name, 'tracking/') AND line_number > 1),
s AS (SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f FROM l),
u AS (SELECT *, list_transform(f, lambda x: CASE
                  WHEN x = '' THEN NULL
                  WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                    THEN NULLIF(replace(substring(x, 2, length(x) - 2), '""', '"'), '')
                  ELSE x END) AS g
      FROM s WHERE len(f) = 7),
t AS (SELECT file_name, line_number, landed_at,
             CASE WHEN regexp_full_match(g[1], '[+-]?[0-9]+') THEN TRY_CAST(g[1] AS INTEGER) END
               AS order_num,
             g[2] AS tracking_num,
             CASE WHEN regexp_full_match(g[3], '\d{4}-\d{2}-\d{2}')
                  THEN CAST(TRY_STRPTIME(g[3], '%Y-%m-%d') AS DATE) END AS pck_recieved_date,
             CASE WHEN regexp_full_match(g[4], '\d{4}-\d{2}-\d{2}')
                  THEN CAST(TRY_STRPTIME(g[4], '%Y-%m-%d') AS DATE) END AS package_deliver_date,
             g[5] AS status, g[6] AS address,
             CASE WHEN regexp_full_match(g[7], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                  THEN TRY_STRPTIME(g[7], '%Y-%m-%d %H:%M:%S') END AS last_update_timestamp,
             g[3] AS raw_received, g[4] AS raw_delivered
      FROM u),
v AS (SELECT * FROM t
      WHERE order_num IS NOT NULL AND tracking_num IS NOT NULL
        AND last_update_timestamp IS NOT NULL
        AND (raw_received IS NULL OR pck_recieved_date IS NOT NULL)
        AND (raw_delivered IS NULL OR package_deliver_date IS NOT NULL))
"""

_TARGET = """order_num, tracking_num, pck_recieved_date, package_deliver_date, status, address,
       last_update_timestamp"""

DAILY_MERGE_SQL = _VALID_TRACKING + f"""
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY tracking_num ORDER BY landed_at DESC,
                  file_name DESC, last_update_timestamp DESC, line_number DESC) AS rn FROM v)
SELECT {_TARGET} FROM r WHERE rn = 1
"""

NEWER_ONLY_SQL = _VALID_TRACKING + f"""
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY tracking_num ORDER BY last_update_timestamp DESC,
                  landed_at DESC, file_name DESC, line_number DESC) AS rn FROM v)
SELECT {_TARGET} FROM r WHERE rn = 1
"""

STATUS_COUNTS_SQL = _VALID_TRACKING + """
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY tracking_num ORDER BY landed_at DESC,
                  file_name DESC, last_update_timestamp DESC, line_number DESC) AS rn FROM v)
SELECT status, COUNT(*) AS packages FROM r WHERE rn = 1 GROUP BY status
"""

MERGE_SIZES_SQL = _VALID_TRACKING + """
, files AS (SELECT file_name, MIN(landed_at) AS landed_at FROM landing_files
            WHERE starts_with(file_name, 'tracking/') GROUP BY file_name)
SELECT f.file_name, f.landed_at,
       (SELECT COUNT(DISTINCT v.tracking_num) FROM v
        WHERE v.landed_at < f.landed_at
           OR (v.landed_at = f.landed_at AND v.file_name <= f.file_name)) AS target_rows
FROM files f
"""

QUARANTINE_SQL = r"""
WITH l AS (SELECT file_name, line_number, line FROM landing_files
           WHERE starts_with(file_name, 'tracking/') AND line_number > 1),
s AS (SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f FROM l),
u AS (SELECT *, len(f) AS n, list_transform(f, lambda x: CASE
                  WHEN x = '' THEN NULL
                  WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                    THEN NULLIF(replace(substring(x, 2, length(x) - 2), '""', '"'), '')
                  ELSE x END) AS g
      FROM s),
r AS (SELECT file_name, line_number, line, list_filter([
        CASE WHEN n <> 7 THEN 'field_count' END,
        CASE WHEN n = 7 AND NOT COALESCE(regexp_full_match(g[1], '[+-]?[0-9]+')
                                         AND TRY_CAST(g[1] AS INTEGER) IS NOT NULL, FALSE)
             THEN 'order_num' END,
        CASE WHEN n = 7 AND g[2] IS NULL THEN 'tracking_num' END,
        CASE WHEN n = 7 AND NOT COALESCE(regexp_full_match(g[7], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                         AND TRY_STRPTIME(g[7], '%Y-%m-%d %H:%M:%S') IS NOT NULL, FALSE)
             THEN 'last_update_timestamp' END,
        CASE WHEN n = 7 AND g[3] IS NOT NULL
                  AND NOT COALESCE(regexp_full_match(g[3], '\d{4}-\d{2}-\d{2}')
                                   AND TRY_STRPTIME(g[3], '%Y-%m-%d') IS NOT NULL, FALSE)
             THEN 'pck_recieved_date' END,
        CASE WHEN n = 7 AND g[4] IS NOT NULL
                  AND NOT COALESCE(regexp_full_match(g[4], '\d{4}-\d{2}-\d{2}')
                                   AND TRY_STRPTIME(g[4], '%Y-%m-%d') IS NOT NULL, FALSE)
             THEN 'package_deliver_date' END], lambda x: x IS NOT NULL) AS reasons
      FROM u)
SELECT * FROM r WHERE len(reasons) > 0
"""

DELIVERY_TIMES_SQL = _VALID_TRACKING + """
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY tracking_num ORDER BY landed_at DESC,
                  file_name DESC, last_update_timestamp DESC, line_number DESC) AS rn FROM v),
steps AS (SELECT *, LAG(status) OVER (PARTITION BY tracking_num ORDER BY last_update_timestamp,
                  landed_at, file_name, line_number) AS earlier FROM v WHERE status IS NOT NULL),
paths AS (SELECT tracking_num, string_agg(status, ' > ' ORDER BY last_update_timestamp, landed_at,
                                      file_name, line_number) AS path
      FROM steps WHERE status IS DISTINCT FROM earlier GROUP BY tracking_num)
SELECT COALESCE(path, '') AS status_path,
       CAST(date_trunc('week', pck_recieved_date) AS DATE) AS received_week, COUNT(*) AS packages,
       AVG(package_deliver_date - pck_recieved_date) AS avg_days,
       MIN(package_deliver_date - pck_recieved_date) AS min_days,
       MAX(package_deliver_date - pck_recieved_date) AS max_days
FROM r LEFT JOIN paths USING (tracking_num) WHERE rn = 1 GROUP BY 1, 2
"""

BACKLOG_BY_DAY_SQL = _VALID_TRACKING + """
, days AS (SELECT DISTINCT CAST(last_update_timestamp AS DATE) AS day FROM v),
r AS (SELECT day, status, CAST(last_update_timestamp AS DATE) AS dated,
             ROW_NUMBER() OVER (PARTITION BY day, tracking_num ORDER BY last_update_timestamp DESC,
                  landed_at DESC, file_name DESC, line_number DESC) AS rn
      FROM days JOIN v ON CAST(last_update_timestamp AS DATE) <= day)
SELECT day, status, COUNT(*) AS packages, COUNT(*) FILTER (WHERE day - dated > 7) AS stuck
FROM r WHERE rn = 1 AND (status IS NULL OR status NOT IN ('Delivered', 'Returned')) GROUP BY day, status
"""
