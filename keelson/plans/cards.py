"""Card-spend reports over ``card_transactions``.

Conventions shared by every report: text keys are compared exactly as
stored (case and trailing spaces matter) and a NULL key is its own group, so
joins between aggregates use null-safe equality.  Sums skip NULL amounts and
include refunds (negative amounts).

Scale notes: one city may hold a large share of all rows.  Every report
aggregates before it ranks (partial aggregation on the map side collapses a
hot city to one row per task), ranks over the small aggregates, and attaches
grand totals from one-row broadcasts.  The two order-dependent reports
(threshold crossing, n-th transaction) avoid a per-card or per-city sort of
raw rows: they work from per-day aggregates and sort only within a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import month_name, ratio_percent_half_up
from keelson.operators.ranking import rank_filter, with_grand_total
from keelson.session import prepare
from keelson.sources.tables import read_table

TX_COLUMNS = ["transaction_id", "city", "transaction_date", "card_type", "exp_type", "gender",
              "amount"]


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "card_transactions")


def _ns_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL = NULL, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def card_top_cities(tx: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` cities by spend, ties kept, with their share of all spend."""
    by_city = tx.groupBy("city").agg(F.sum("amount").alias("spends"))
    with_total = with_grand_total(by_city, "spends", "total_spends")
    ranked = rank_filter(with_total, [F.col("spends").desc_nulls_last()], k)
    return ranked.select(
        "city", "spends", "total_spends",
        ratio_percent_half_up("spends", "total_spends").alias("percentage_contribution"))


def card_peak_month(tx: DataFrame) -> DataFrame:
    """Per card type, the calendar month(s) with the highest spend."""
    monthly = (tx.groupBy("card_type", F.year("transaction_date").alias("yo"),
                          F.month("transaction_date").alias("_m"))
               .agg(F.sum("amount").alias("monthly_expense")))
    top = rank_filter(monthly, [F.col("monthly_expense").desc_nulls_last()], 1,
                      ["card_type"], "rank", "rn")
    return top.select("card_type", "yo",
                      month_name(F.make_date("yo", "_m", F.lit(1))).alias("mo"),
                      "monthly_expense", "rn")


def card_threshold_crossing(tx: DataFrame, threshold: int = 1_000_000,
                            id_range: int = 1 << 20) -> DataFrame:
    """Per card type, the transaction(s) where running spend (by date, then id)
    first reaches ``threshold``: the smallest running total at or above it.

    The running total of a row is split into three parts: the spend of all
    earlier days (a running sum over per-day totals), the spend of earlier
    id ranges of the same day (a running sum over per-range totals; ranges
    are ``transaction_id div id_range``, which keeps id order), and a running
    sum inside the row's own range.  Raw rows are therefore only sorted within
    one card type, day and id range, so a busy day is spread over many tasks.
    The smallest qualifying total of each range is found in that same
    partition (no further shuffle); only those candidates are ranked per card.
    """
    amount = F.coalesce(F.col("amount"), F.lit(0))
    rows = tx.withColumn("_r", F.expr(f"transaction_id div {int(id_range)}"))
    per_range = rows.groupBy("card_type", "transaction_date", "_r").agg(F.sum(amount).alias("_s"))
    per_day = per_range.groupBy("card_type", "transaction_date").agg(F.sum("_s").alias("_d"))
    earlier_days = (Window.partitionBy("card_type")
                    .orderBy(F.col("transaction_date").asc_nulls_first())
                    .rowsBetween(Window.unboundedPreceding, -1))
    day_offset = per_day.select("card_type", "transaction_date",
                                F.coalesce(F.sum("_d").over(earlier_days), F.lit(0)).alias("_od"))
    earlier_ranges = (Window.partitionBy("card_type", "transaction_date").orderBy("_r")
                      .rowsBetween(Window.unboundedPreceding, -1))
    range_offset = per_range.select(
        "card_type", "transaction_date", "_r",
        F.coalesce(F.sum("_s").over(earlier_ranges), F.lit(0)).alias("_or"))
    offsets = _ns_join(range_offset, day_offset, ["card_type", "transaction_date"]).select(
        "card_type", "transaction_date", "_r", (F.col("_od") + F.col("_or")).alias("_before"))
    part = Window.partitionBy("card_type", "transaction_date", "_r")
    in_range = part.orderBy("transaction_id").rowsBetween(Window.unboundedPreceding,
                                                          Window.currentRow)
    running = (_ns_join(rows.withColumn("_in", F.sum(amount).over(in_range)), offsets,
                        ["card_type", "transaction_date", "_r"])
               .withColumn("running_total_spends", F.col("_before") + F.col("_in"))
               .where(F.col("running_total_spends") >= threshold))
    candidates = (running.withColumn("_min", F.min("running_total_spends").over(part))
                  .where(F.col("running_total_spends") == F.col("_min")))
    hit = rank_filter(candidates, [F.col("running_total_spends")], 1, ["card_type"], "rank", "rnk")
    return hit.select(*TX_COLUMNS, "running_total_spends", "rnk")


def card_lowest_share_city(tx: DataFrame, card_type: str = "Gold") -> DataFrame:
    """The one city where ``card_type`` has the lowest share of the city's spend."""
    per_city = tx.groupBy("city").agg(
        F.sum("amount").alias("total_spend"),
        F.coalesce(F.sum(F.when(F.col("card_type") == card_type, F.col("amount"))),
                   F.lit(0)).alias("gold_spend"))
    share = per_city.where(F.col("gold_spend") > 0).withColumn(
        "gold_contribution",
        F.try_divide(F.col("gold_spend").cast("double"), F.col("total_spend").cast("double")))
    return (share.orderBy(F.col("gold_contribution").asc_nulls_last(), F.col("city").asc_nulls_last())
            .limit(1).select("city", "total_spend", "gold_spend", "gold_contribution"))


def card_expense_extremes(tx: DataFrame) -> DataFrame:
    """Per city, every pairing of a highest-spend and a lowest-spend expense type."""
    totals = tx.groupBy("city", "exp_type").agg(F.sum("amount").alias("total"))
    high = rank_filter(totals, [F.col("total").desc_nulls_last()], 1, ["city"], "rank", "_r")
    low = rank_filter(totals, [F.col("total").asc_nulls_last()], 1, ["city"], "rank", "_r")
    h = high.select("city", F.col("exp_type").alias("highest_expense_type"))
    lo = low.select("city", F.col("exp_type").alias("lowest_expense_type"))
    return _ns_join(h, lo, ["city"]).select("city", "highest_expense_type", "lowest_expense_type")


def card_gender_share(tx: DataFrame, gender: str = "F") -> DataFrame:
    """Per expense type, the share of spend made by ``gender``, ascending."""
    per_type = tx.groupBy("exp_type").agg(
        F.sum("amount").alias("total_spend"),
        F.coalesce(F.sum(F.when(F.col("gender") == gender, F.col("amount"))),
                   F.lit(0)).alias("female_spend"))
    return (per_type
            .withColumn("female_contribution",
                        F.try_divide(F.col("female_spend").cast("double"),
                                     F.col("total_spend").cast("double")))
            .orderBy(F.col("female_contribution").asc_nulls_last())
            .select("exp_type", "total_spend", "female_spend", "female_contribution"))


def card_mom_growth(tx: DataFrame, month: str = "201401") -> DataFrame:
    """Card and expense type pair(s) with the largest rise from the previous
    month to ``month`` (``yyyyMM``).

    Only the two months are read: the filter is a date range, which Parquet
    can prune, and both months are summed in one conditional aggregate.
    """
    first = dt.date(int(month[:4]), int(month[4:]), 1)
    prev = (first - dt.timedelta(days=1)).replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    d = F.col("transaction_date")
    two = tx.where((d >= F.lit(prev)) & (d < F.lit(nxt)))
    this_m, prev_m = d >= F.lit(first), d < F.lit(first)
    pairs = two.groupBy("card_type", "exp_type").agg(
        F.count_if(this_m).alias("_n"),
        F.sum(F.when(this_m, F.col("amount"))).alias("spends"),
        F.sum(F.when(prev_m, F.col("amount"))).alias("prev_spend"))
    pairs = pairs.where(F.col("_n") > 0).withColumn(
        "mom_growth", F.col("spends") - F.col("prev_spend"))
    top = rank_filter(pairs, [F.col("mom_growth").desc_nulls_last()], 1)
    return top.select("card_type", "exp_type", F.lit(month).alias("yr_mth"), "spends",
                      "prev_spend", "mom_growth", "rnk")


def card_weekend_ratio(tx: DataFrame) -> DataFrame:
    """City with the highest weekend spend per weekend transaction (integer
    ratio truncated toward zero), ties kept."""
    weekend = tx.where(F.dayofweek("transaction_date").isin(1, 7))
    per_city = weekend.groupBy("city").agg(
        F.sum("amount").alias("total_spend"),
        F.count(F.lit(1)).alias("total_transaction_count"))
    per_city = per_city.withColumn(
        "ratio", F.expr("total_spend div total_transaction_count").cast("bigint"))
    return rank_filter(per_city, [F.col("ratio").desc_nulls_last()], 1).select(
        "city", "total_spend", "total_transaction_count", "ratio", "rnk")


def card_fastest_to_nth(tx: DataFrame, n: int = 500) -> DataFrame:
    """City that took the fewest days from its first to its ``n``-th
    transaction (by date, then id); ties kept.

    The ``n``-th row's date is the first day on which the city's running
    count of transactions reaches ``n``, so only per-day counts are ranked;
    raw rows are never sorted per city.
    """
    per_day = tx.groupBy("city", "transaction_date").agg(F.count(F.lit(1)).alias("_c"))
    w = (Window.partitionBy("city").orderBy(F.col("transaction_date").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = per_day.withColumn("_cum", F.sum("_c").over(w))
    per_city = cum.groupBy("city").agg(
        F.min(F.when(F.col("_cum") - F.col("_c") < 1, F.struct("transaction_date"))).alias("_first"),
        F.min(F.when(F.col("_cum") >= n, F.struct("transaction_date"))).alias("_nth"))
    reached = per_city.where(F.col("_nth").isNotNull()).select(
        "city",
        F.col("_first.transaction_date").alias("first_transaction_date"),
        F.col("_nth.transaction_date").alias("last_transaction_date"),
        F.lit(n).cast("int").alias("t_rnk"))
    reached = reached.withColumn(
        "no_of_days", F.datediff("last_transaction_date", "first_transaction_date"))
    return rank_filter(reached, [F.col("no_of_days").asc_nulls_last()], 1,
                       method="rank", out="l_rnk").select(
        "city", "first_transaction_date", "last_transaction_date", "t_rnk", "no_of_days", "l_rnk")


def card_unusual_transactions(tx: DataFrame, factor: int = 3) -> DataFrame:
    """Transactions far above what is usual for their city and expense type.

    The limit of a group is its third quartile plus ``factor`` times the
    distance between its quartiles; quartiles are amounts that occur.  First,
    amounts are counted by ranges, each about a tenth wider than the one before.
    That tells which ranges hold the quartiles, and what the limit is at least.
    Only rows in those ranges or above that are ranked, so rows move once, and
    the bulk of a busy group is never ranked in one task.
    """
    group = ["city", "exp_type"]
    spend = tx.where(F.col("amount") > 0)
    whole = Window.partitionBy(*group)
    ranges = (spend.groupBy(*group, F.floor(F.log2("amount") * 8).alias("range"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("amount").alias("low"), F.max("amount").alias("high"))
              .withColumn("upto", F.sum("n").over(whole.orderBy("range")))
              .withColumn("total", F.sum("n").over(whole)))

    def holding(quarters: int, value: str) -> Column:
        before = F.col("upto") - F.col("n")
        held = (4 * before < quarters * F.col("total")) & (4 * F.col("upto") >= quarters * F.col("total"))
        return F.min(F.when(held, before if value == "before" else F.col(value))).alias(f"{value}_{quarters}")

    bounds = ranges.groupBy(*group).agg(
        F.min("total").alias("total"), *[holding(q, value) for q in (1, 3) for value in ("low", "high", "before")])

    def inside(quarters: int) -> Column:
        return F.col("amount").between(F.col(f"low_{quarters}"), F.col(f"high_{quarters}"))

    def quartile(quarters: int) -> Column:
        return F.min(F.when(inside(quarters) & (4 * F.col(f"upto_{quarters}") >= quarters * F.col("total")),
                            F.col("amount"))).over(whole)

    distance = F.col("low_3") - F.col("high_1") if factor >= 0 else F.col("high_3") - F.col("low_1")
    least_limit = F.col("low_3") + factor * distance
    near = _ns_join(spend, bounds, group).where(inside(1) | inside(3) | (F.col("amount") > least_limit))
    counted = near.withColumns({f"upto_{q}": F.col(f"before_{q}") + F.count_if(inside(q)).over(whole.orderBy("amount"))
                                for q in (1, 3)})
    return (counted.withColumn("upper_limit", quartile(3) + factor * (quartile(3) - quartile(1)))
            .where(F.col("amount") > F.col("upper_limit")).select(*TX_COLUMNS, "upper_limit"))


def run_card_unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_unusual_transactions(transactions(spark, data_dir))


def run_card_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_top_cities(transactions(spark, data_dir))


def run_card_peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_peak_month(transactions(spark, data_dir))


def run_card_threshold_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_threshold_crossing(transactions(spark, data_dir))


def run_card_lowest_share_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_lowest_share_city(transactions(spark, data_dir))


def run_card_expense_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_expense_extremes(transactions(spark, data_dir))


def run_card_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_gender_share(transactions(spark, data_dir))


def run_card_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_mom_growth(transactions(spark, data_dir))


def run_card_weekend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_weekend_ratio(transactions(spark, data_dir))


def run_card_fastest_to_nth(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_fastest_to_nth(transactions(spark, data_dir))


def card_spend_forecast(tx: DataFrame, test_months: int = 6) -> DataFrame:
    """Expected spend of each card and expense type for the latest month, which is still
    open, and for the ``test_months`` before it next to what was spent.

    Candidates are the previous month, the same month a year before, and the mean spend a
    day over the last 3, 6 or 12 months.  Each month takes the candidate with the smallest
    error over all pairs in the months before it, so a forecast knows nothing of its own
    month or later ones.  Rows are summed by month first; the rest works on those sums.
    """
    pair = ["card_type", "exp_type"]
    spend = (tx.where(F.col("transaction_date").isNotNull())
             .groupBy(*pair, F.trunc("transaction_date", "month").alias("month"))
             .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("spend")))
    calendar = spend.agg(F.sort_array(F.collect_set("month"))).scalar()
    grid = spend.select(*pair).distinct().withColumn("months", calendar).select(
        *pair, F.size("months").alias("n"), F.posexplode("months").alias("at", "month"))
    full = _ns_join(grid, spend, [*pair, "month"], "left").withColumn("actual", F.coalesce("spend", F.lit(0)))

    days = F.dayofmonth(F.last_day("month"))
    history = Window.partitionBy(*pair).orderBy("month")

    def daily_mean(months: int):
        recent = history.rowsBetween(-months, -1)
        return F.sum("actual").over(recent) / F.sum(days).over(recent) * days

    previous = F.lag("actual").over(history).cast("double")
    year_before = F.coalesce(F.lag("actual", 12).over(history).cast("double"), previous)
    candidates = [daily_mean(12), daily_mean(6), daily_mean(3), previous, year_before]
    tried = full.select(*pair, "month", "at", "n", "actual", F.array(*candidates).alias("candidates"))

    errors = tried.groupBy("month").agg(*[
        F.coalesce(F.sum(F.abs(F.col("candidates")[i] - F.col("actual"))), F.lit(0.0)).alias(f"e{i}")
        for i in range(len(candidates))])
    # One row a month.
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    totals = F.array(*[F.struct(F.coalesce(F.sum(f"e{i}").over(earlier), F.lit(0.0)).alias("error"), F.lit(i).alias("i"))
                       for i in range(len(candidates))])
    chosen = errors.select("month", F.array_min(totals).getField("i").alias("best"))
    is_open = F.col("at") == F.col("n") - 1
    tested = (F.col("at") > 0) & (F.col("at") >= F.col("n") - 1 - test_months)
    return tried.where(is_open | tested).join(chosen, "month").select(
        *pair, "month", F.coalesce(F.get("candidates", F.col("best")), F.lit(0.0)).alias("forecast"),
        F.when(~is_open, F.col("actual")).alias("actual"))


def run_card_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_spend_forecast(transactions(spark, data_dir))


# DuckDB statements of what each report returns, over a view per table.
# They are written the direct way (window over raw rows, lag over months),
# so they check the scalable plans above rather than repeat them.

TOP_CITIES_SQL = """
WITH c AS (SELECT city, SUM(amount) AS spends FROM card_transactions GROUP BY city),
t AS (SELECT SUM(spends) AS total_spends FROM c),
r AS (SELECT c.city, c.spends, t.total_spends,
             RANK() OVER (ORDER BY c.spends DESC NULLS LAST) AS rk FROM c CROSS JOIN t)
SELECT city, spends, total_spends,
       SIGN(spends) * SIGN(total_spends)
         * ((ABS(CAST(spends AS HUGEINT)) * 20000 + ABS(total_spends)) // (2 * ABS(total_spends)))
         / 100.0 AS percentage_contribution
FROM r WHERE rk <= 5
"""

PEAK_MONTH_SQL = """
WITH m AS (SELECT card_type, YEAR(transaction_date) AS yo, MONTH(transaction_date) AS mn,
                  SUM(amount) AS monthly_expense
           FROM card_transactions GROUP BY 1, 2, 3),
r AS (SELECT *, RANK() OVER (PARTITION BY card_type ORDER BY monthly_expense DESC NULLS LAST) AS rn
      FROM m)
SELECT card_type, yo, monthname(make_date(yo, mn, 1)) AS mo, monthly_expense, rn FROM r WHERE rn = 1
"""

THRESHOLD_CROSSING_SQL = """
WITH r AS (SELECT *, SUM(COALESCE(amount, 0)) OVER (
             PARTITION BY card_type ORDER BY transaction_date ASC NULLS FIRST, transaction_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total_spends
           FROM card_transactions),
k AS (SELECT *, RANK() OVER (PARTITION BY card_type ORDER BY running_total_spends) AS rnk
      FROM r WHERE running_total_spends >= 1000000)
SELECT transaction_id, city, transaction_date, card_type, exp_type, gender, amount,
       running_total_spends, rnk
FROM k WHERE rnk = 1
"""

LOWEST_SHARE_CITY_SQL = """
WITH c AS (SELECT city, SUM(amount) AS total_spend,
                  COALESCE(SUM(CASE WHEN card_type = 'Gold' THEN amount END), 0) AS gold_spend
           FROM card_transactions GROUP BY city)
SELECT city, total_spend, gold_spend,
       CASE WHEN total_spend = 0 THEN NULL ELSE gold_spend::DOUBLE / total_spend::DOUBLE END
         AS gold_contribution
FROM c WHERE gold_spend > 0
ORDER BY gold_contribution ASC NULLS LAST, city ASC NULLS LAST LIMIT 1
"""

EXPENSE_EXTREMES_SQL = """
WITH t AS (SELECT city, exp_type, SUM(amount) AS total FROM card_transactions GROUP BY 1, 2),
r AS (SELECT *, RANK() OVER (PARTITION BY city ORDER BY total DESC NULLS LAST) AS hi,
                RANK() OVER (PARTITION BY city ORDER BY total ASC NULLS LAST) AS lo FROM t)
SELECT a.city, a.exp_type AS highest_expense_type, b.exp_type AS lowest_expense_type
FROM r a JOIN r b ON a.city IS NOT DISTINCT FROM b.city
WHERE a.hi = 1 AND b.lo = 1
"""

GENDER_SHARE_SQL = """
WITH g AS (SELECT exp_type, SUM(amount) AS total_spend,
                  COALESCE(SUM(CASE WHEN gender = 'F' THEN amount END), 0) AS female_spend
           FROM card_transactions GROUP BY exp_type)
SELECT exp_type, total_spend, female_spend,
       CASE WHEN total_spend = 0 THEN NULL ELSE female_spend::DOUBLE / total_spend::DOUBLE END
         AS female_contribution
FROM g
"""

MOM_GROWTH_SQL = """
WITH m AS (SELECT card_type, exp_type, strftime(transaction_date, '%Y%m') AS yr_mth,
                  SUM(amount) AS spends
           FROM card_transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2, 3),
j AS (SELECT cur.card_type, cur.exp_type, cur.yr_mth, cur.spends, prev.spends AS prev_spend,
             cur.spends - prev.spends AS mom_growth
      FROM (SELECT * FROM m WHERE yr_mth = '201401') cur
      LEFT JOIN (SELECT * FROM m WHERE yr_mth = '201312') prev
        ON cur.card_type IS NOT DISTINCT FROM prev.card_type
       AND cur.exp_type IS NOT DISTINCT FROM prev.exp_type),
r AS (SELECT *, RANK() OVER (ORDER BY mom_growth DESC NULLS LAST) AS rnk FROM j)
SELECT * FROM r WHERE rnk = 1
"""

WEEKEND_RATIO_SQL = """
WITH w AS (SELECT city, SUM(amount) AS total_spend, COUNT(*) AS total_transaction_count
           FROM card_transactions WHERE dayofweek(transaction_date) IN (0, 6) GROUP BY city),
r AS (SELECT *, CAST(trunc(total_spend::DOUBLE / total_transaction_count) AS BIGINT) AS ratio FROM w),
k AS (SELECT *, RANK() OVER (ORDER BY ratio DESC NULLS LAST) AS rnk FROM r)
SELECT city, total_spend, total_transaction_count, ratio, rnk FROM k WHERE rnk = 1
"""

FASTEST_TO_NTH_SQL = """
WITH r AS (SELECT city, transaction_date,
                  ROW_NUMBER() OVER (PARTITION BY city
                                     ORDER BY transaction_date ASC NULLS FIRST, transaction_id) AS rn
           FROM card_transactions),
f AS (SELECT city, MAX(CASE WHEN rn = 1 THEN transaction_date END) AS d1,
             MAX(CASE WHEN rn = 500 THEN transaction_date END) AS dn, MAX(rn) AS cnt
      FROM r GROUP BY city),
q AS (SELECT city, d1 AS first_transaction_date, dn AS last_transaction_date, 500 AS t_rnk,
             datediff('day', d1, dn) AS no_of_days FROM f WHERE cnt >= 500),
k AS (SELECT *, RANK() OVER (ORDER BY no_of_days ASC NULLS LAST) AS l_rnk FROM q)
SELECT * FROM k WHERE l_rnk = 1
"""

UNUSUAL_TRANSACTIONS_SQL = """
WITH r AS (SELECT *, COUNT(*) OVER (PARTITION BY city, exp_type ORDER BY amount) AS upto,
                  COUNT(*) OVER (PARTITION BY city, exp_type) AS total
           FROM card_transactions WHERE amount > 0),
q AS (SELECT city, exp_type, MIN(amount) FILTER (WHERE 4 * upto >= total) AS q1,
             MIN(amount) FILTER (WHERE 4 * upto >= 3 * total) AS q3
      FROM r GROUP BY city, exp_type)
SELECT r.transaction_id, r.city, r.transaction_date, r.card_type, r.exp_type, r.gender, r.amount,
       q3 + 3 * (q3 - q1) AS upper_limit
FROM r JOIN q ON r.city IS NOT DISTINCT FROM q.city AND r.exp_type IS NOT DISTINCT FROM q.exp_type
WHERE r.amount > q3 + 3 * (q3 - q1)
"""
