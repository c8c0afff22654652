"""Reports over broker messages: ad metrics, call records, orders and
payments, user profiles, and the quarantine of unusable messages.

Every report first counts each ``(topic, partition, offset)`` once and
parses the topic's JSON with text fields typed afterwards (see
:mod:`keelson.sources.messages`).  Windowed ad metrics are plain
``groupBy(window(...))`` aggregates, so a hot ad is pre-aggregated on each
map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import last_four
from keelson.operators import reconcile
from keelson.operators.history import first_crossing, slice_sums, version_history
from keelson.operators.linking import linked_groups
from keelson.session import prepare
from keelson.sources.messages import (
    CALL_COLUMNS, CALL_FIELDS, ORDER_COLUMNS, PROFILE_COLUMNS, parse_ad_costs, parse_ad_figures, parse_ads,
    parse_calls, parse_orders, parse_payments, parse_profiles, quarantine, topic_messages,
)
from keelson.sources.tables import read_table


def broker(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "broker_messages")


# ---------------------------------------------------------------- ad events

def ad_events(msgs: DataFrame) -> DataFrame:
    return parse_ads(topic_messages(msgs, "ad_events"))


def _ad_totals():
    total_cost = F.sum(F.col("cost").cast("double"))
    views = F.sum("views")
    return [F.sum("clicks").cast("bigint").alias("total_clicks"),
            views.cast("bigint").alias("total_views"),
            total_cost.alias("total_cost"),
            F.try_divide(total_cost, views.cast("double")).alias("avg_cost_per_view")]


def ad_window_metrics(ads: DataFrame, size: str = "1 minute", slide: str = "30 seconds") -> DataFrame:
    """Per ad and event-time window: clicks, views, cost and cost per view.

    With ``slide < size`` every event lands in ``size / slide`` windows.
    """
    w = F.window("event_time", size, slide)
    agg = ads.groupBy("ad_id", w.alias("w")).agg(*_ad_totals())
    return agg.select("ad_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "total_clicks", "total_views",
                      "total_cost", "avg_cost_per_view")


def ad_lifetime_totals(ads: DataFrame) -> DataFrame:
    """Per ad, totals over all of its events (each event counted once)."""
    return ads.groupBy("ad_id").agg(*_ad_totals())


def ad_late_events(ads: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Per ad and hour of event time: events, those that arrived more than
    ``late_seconds`` after they happened, and the longest delay in seconds among
    these.  It tells how long a watermark has to wait."""
    delay = F.unix_seconds("ts") - F.unix_seconds("event_time")
    late = delay > late_seconds
    return ads.groupBy("ad_id", F.date_trunc("hour", "event_time").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late_events"),
        F.max(F.when(late, delay)).alias("max_late_seconds"))


def budget_report(costs: DataFrame, minutes: DataFrame, budget: int = 1000) -> DataFrame:
    """Per ad whose cost reached ``budget``: when, what it had cost then, and the number
    and cost of its later events.  ``minutes`` has the sums of ``costs`` by minute."""
    return first_crossing(costs, minutes, "ad_id", "cost", ["ts", "partition", "offset"], budget).select(
        "ad_id", F.col("ts").alias("exhausted_at"), F.col("reached").alias("cost_then"), "events_after",
        F.col("sum_after").alias("cost_after"))


def ledger_entries(figures: DataFrame, grace: str = "10 minutes") -> DataFrame:
    """Each ad's events by hour and the time ``booked_at`` which they are booked.

    What arrives until ``grace`` after the hour is in its closing entry; later events
    are in one correction for each clock hour of arrival.
    """
    hour = F.date_trunc("hour", "event_time")
    closing = hour + F.expr(f"INTERVAL '1' HOUR + INTERVAL {grace}")
    next_hour = F.date_trunc("hour", "ts") + F.expr("INTERVAL '1' HOUR")
    booked = figures.select("ad_id", hour.alias("hour"), F.when(F.col("ts") <= closing, closing).otherwise(
        next_hour).alias("booked_at"), F.lit(1).alias("events"), "clicks", "views", "cost")
    return add_entries(booked)


def add_entries(entries: DataFrame) -> DataFrame:
    """Entries of the same ad, hour and booking time as one."""
    return entries.groupBy("ad_id", "hour", "booked_at").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("events", "clicks", "views")],
        F.sum("cost").cast("decimal(38,2)").alias("cost"))


def run_ad_hourly_ledger_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_entries(parse_ad_figures(topic_messages(broker(spark, data_dir), "ad_events")))


def run_ad_budget_table(spark: SparkSession, data_dir: str) -> DataFrame:
    costs = parse_ad_costs(topic_messages(broker(spark, data_dir), "ad_events"))
    return budget_report(costs, slice_sums(costs, "ad_id", "cost", "ts"))


def run_ad_window_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_window_metrics(ad_events(broker(spark, data_dir)))


def run_ad_tumbling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_window_metrics(ad_events(broker(spark, data_dir)), "1 minute", "1 minute")


def run_ad_lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_lifetime_totals(ad_events(broker(spark, data_dir)))


def run_ad_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_late_events(ad_events(broker(spark, data_dir)))


# ------------------------------------------------------------- call records

def call_records(msgs: DataFrame) -> DataFrame:
    return parse_calls(topic_messages(msgs, "call_records"))


def keep_valid_calls(calls: DataFrame) -> DataFrame:
    """Calls with a positive duration (NULL durations drop too)."""
    return calls.where(F.col("call_duration") > 0)


def call_record_load(calls: DataFrame) -> DataFrame:
    return keep_valid_calls(calls).select(*CALL_COLUMNS)


def call_record_dedupe(calls: DataFrame) -> DataFrame:
    """Valid calls with re-sent records (all nine raw fields equal) once."""
    raw = [f"raw_{f}" for f in CALL_FIELDS]
    return keep_valid_calls(calls).dropDuplicates(raw).select(*CALL_COLUMNS)


def call_charge(calls: DataFrame, rate_per_minute: str = "0.05") -> DataFrame:
    """End time and charge from start and duration at a per-minute rate.

    The charge is exact decimal arithmetic rounded to cents with ties to
    even; negative durations give negative charges.
    """
    c = calls.where(F.col("call_duration").isNotNull() & F.col("start_datetime").isNotNull())
    charge = F.bround(F.col("call_duration").cast("decimal(20,0)")
                      * F.lit(rate_per_minute).cast("decimal(10,4)") / F.lit(60), 2)
    return c.select(
        "partition", "offset", "caller_id", "receiver_id", "start_datetime", "call_duration",
        F.timestamp_add("SECOND", F.col("call_duration"), F.col("start_datetime")).alias("end_time"),
        charge.cast("decimal(10,2)").alias("charge"))


def call_peak_concurrency(calls: DataFrame) -> DataFrame:
    """The most calls each network provider carried at one moment, per day, and
    the first moment of that day when it did.

    Calls are cut at midnight and their starts and ends summed per second, so a
    provider's day has at most 86,400 rows to run through, however many calls.
    """
    raw = [f"raw_{f}" for f in CALL_FIELDS]
    spans = (keep_valid_calls(calls).where(F.col("start_datetime").isNotNull()).dropDuplicates(raw)
             .select("network_provider", F.unix_seconds("start_datetime").alias("start"),
                     (F.unix_seconds("start_datetime") + F.col("call_duration")).alias("end")))
    day = 86400
    daily = spans.select("*", F.explode(F.sequence(
        F.floor(F.col("start") / day), F.floor((F.col("end") - 1) / day))).alias("day"))
    begins = F.struct(F.greatest("start", F.col("day") * day).alias("at"), F.lit(1).alias("change"))
    # An end at midnight or later falls outside the day.
    ends = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    changes = (daily.select("network_provider", "day", F.explode(F.array(begins, ends)).alias("c"))
               .where(F.col("c.at") < (F.col("day") + 1) * day)
               .groupBy("network_provider", "day", "c.at").agg(F.sum("c.change").alias("change")))
    running = Window.partitionBy("network_provider", "day").orderBy("at")
    busy = changes.withColumn("calls", F.sum("change").over(running))
    return (busy.groupBy("network_provider", "day")
            .agg(F.max(F.struct("calls", (-F.col("at")).alias("back"))).alias("peak"))
            .select("network_provider", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
                    F.col("peak.calls").alias("peak_calls"),
                    F.timestamp_seconds(-F.col("peak.back")).alias("peak_at")))


def run_call_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    return call_peak_concurrency(call_records(broker(spark, data_dir)))


def run_call_record_load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return call_record_load(call_records(broker(spark, data_dir)))


def run_call_record_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return call_record_dedupe(call_records(broker(spark, data_dir)))


def run_call_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    return call_charge(call_records(broker(spark, data_dir)))


# ---------------------------------------------------------- orders/payments

def orders(msgs: DataFrame) -> DataFrame:
    return parse_orders(topic_messages(msgs, "orders"))


def payments(msgs: DataFrame) -> DataFrame:
    return parse_payments(topic_messages(msgs, "payments"))


def payment_card_last_four(msgs: DataFrame) -> DataFrame:
    """Card digits normalised to exactly four characters."""
    p = parse_payments(topic_messages(msgs, "payments"), require="payment_id")
    return p.select("partition", "offset", "payment_id", "card_last_four",
                    last_four("card_last_four").alias("card_last_four_norm"))


def order_history(changes: DataFrame) -> DataFrame:
    """Every version of each order with the time it was valid, by order of arrival."""
    fields = [c for c in ORDER_COLUMNS if c != "order_id"]
    return version_history(changes, ["order_id"], ["ts", "partition", "offset"], fields, "ts")


def run_order_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_history(orders(broker(spark, data_dir)))


def run_order_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.order_latest_state(orders(broker(spark, data_dir)))


def run_order_payment_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    m = broker(spark, data_dir)
    return reconcile.order_payment_fact(orders(m), payments(m))


def run_order_payment_fact_keep_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    m = broker(spark, data_dir)
    return reconcile.order_payment_fact(orders(m), payments(m), keep_payment=True)


def run_payment_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    m = broker(spark, data_dir)
    return reconcile.payment_dead_letters(orders(m), payments(m))


def run_payment_card_last_four(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_card_last_four(broker(spark, data_dir))


def run_order_payment_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    m = broker(spark, data_dir)
    return reconcile.payment_discrepancies(orders(m), payments(m))


# ------------------------------------------------------------ user profiles

def profiles(msgs: DataFrame) -> DataFrame:
    return parse_profiles(topic_messages(msgs, "user_profiles"))


def profile_flatten(p: DataFrame) -> DataFrame:
    """One flat record per distinct payload id, date of birth included."""
    return p.dropDuplicates(["id"]).select(*PROFILE_COLUMNS, "dob")


def profile_table(p: DataFrame) -> DataFrame:
    """The keyed profile table (eleven text columns, one row per id)."""
    return p.dropDuplicates(["id"]).select(*PROFILE_COLUMNS)


def run_profile_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_flatten(profiles(broker(spark, data_dir)))


def run_user_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_table(profiles(broker(spark, data_dir)))


def profile_people(p: DataFrame) -> DataFrame:
    """Which profiles belong to one person: those linked by an e-mail address or phone
    number, over any number of profiles.  ``person_id`` is the smallest of their ids."""
    ids = p.select("id", "email", "phone").distinct()
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    contacts = F.array(F.when(email != "", F.concat(F.lit("email "), email)),
                       F.when(digits != "", F.concat(F.lit("phone "), digits)))
    people = linked_groups(ids.select("id", F.explode(contacts).alias("contact")), "id", "contact")
    sizes = people.groupBy("group").agg(F.count(F.lit(1)).alias("profiles"))
    return people.join(sizes, "group").select("id", F.col("group").alias("person_id"), "profiles")


def run_user_profile_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_people(profiles(broker(spark, data_dir)))


# --------------------------------------------------------------- quarantine

def message_quarantine(msgs: DataFrame) -> DataFrame:
    return quarantine(topic_messages(msgs))


def run_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_quarantine(broker(spark, data_dir))


def run_order_dead_letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = broker(spark, data_dir)
    return reconcile.dead_letter_counts(orders(m), payments(m))


# DuckDB statements of what some reports return, over a view per table.
_AD_EVENTS = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", ts, "key", "value"
           FROM broker_messages WHERE topic = 'ad_events'),
o AS (SELECT "value" AS v FROM m WHERE TRY(json_type("value")) = 'OBJECT'),
e AS (SELECT json_extract_string(v, '$.ad_id') AS ad_id,
             TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMP) AS event_time,
             TRY_CAST(json_extract_string(v, '$.clicks') AS BIGINT) AS clicks,
             TRY_CAST(json_extract_string(v, '$.views') AS BIGINT) AS views,
             CAST(TRY_CAST(json_extract_string(v, '$.cost') AS FLOAT) AS DOUBLE) AS cost
      FROM o),
ads AS (SELECT * FROM e WHERE ad_id IS NOT NULL AND event_time IS NOT NULL)
"""

_AD_TOTALS = """SUM(clicks) AS total_clicks, SUM(views) AS total_views, SUM(cost) AS total_cost,
       CASE WHEN SUM(views) = 0 THEN NULL ELSE SUM(cost) / SUM(views) END AS avg_cost_per_view"""

AD_LIFETIME_TOTALS_SQL = _AD_EVENTS + f"""
SELECT ad_id, {_AD_TOTALS} FROM ads GROUP BY ad_id
"""

AD_TUMBLING_METRICS_SQL = _AD_EVENTS + f"""
, w AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start FROM ads)
SELECT ad_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end, {_AD_TOTALS}
FROM w GROUP BY ad_id, window_start
"""

AD_WINDOW_METRICS_SQL = _AD_EVENTS + f"""
, w AS (SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start FROM ads
        UNION ALL
        SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) - INTERVAL 30 SECOND FROM ads)
SELECT ad_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end, {_AD_TOTALS}
FROM w GROUP BY ad_id, window_start
"""

CARD_LAST_FOUR_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", ts, "key", "value"
           FROM broker_messages WHERE topic = 'payments'),
o AS (SELECT "partition", "offset", "value" AS v FROM m WHERE TRY(json_type("value")) = 'OBJECT')
SELECT "partition", "offset",
       TRY_CAST(json_extract_string(v, '$.payment_id') AS BIGINT) AS payment_id,
       json_extract_string(v, '$.card_last_four') AS card_last_four,
       right('0000' || json_extract_string(v, '$.card_last_four'), 4) AS card_last_four_norm
FROM o WHERE json_extract_string(v, '$.payment_id') IS NOT NULL
"""

ORDER_LATEST_STATE_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", ts, "key", "value"
           FROM broker_messages WHERE topic = 'orders'),
o AS (SELECT "partition", "offset", ts, "value" AS v FROM m
      WHERE TRY(json_type("value")) = 'OBJECT'),
t AS (SELECT TRY_CAST(json_extract_string(v, '$.order_id') AS BIGINT) AS order_id,
             TRY_CAST(json_extract_string(v, '$.customer_id') AS BIGINT) AS customer_id,
             json_extract_string(v, '$.item') AS item,
             TRY_CAST(json_extract_string(v, '$.quantity') AS BIGINT) AS quantity,
             TRY_CAST(json_extract_string(v, '$.price') AS DOUBLE) AS price,
             json_extract_string(v, '$.shipping_address') AS shipping_address,
             json_extract_string(v, '$.order_status') AS order_status,
             json_extract_string(v, '$.creation_date') AS creation_date,
             ROW_NUMBER() OVER (PARTITION BY TRY_CAST(json_extract_string(v, '$.order_id') AS BIGINT)
                                ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
      FROM o)
SELECT order_id, customer_id, item, quantity, price, shipping_address, order_status, creation_date
FROM t WHERE rn = 1 AND order_id IS NOT NULL
"""

_ORDERS_AND_PAYMENTS = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", ts, "key", "value"
           FROM broker_messages WHERE topic IN ('orders', 'payments')),
j AS (SELECT topic, "partition", "offset", ts, "value" AS v FROM m
      WHERE TRY(json_type("value")) = 'OBJECT'),
orders AS (
  SELECT "partition", "offset", ts,
         TRY_CAST(json_extract_string(v, '$.order_id') AS BIGINT) AS order_id,
         TRY_CAST(json_extract_string(v, '$.customer_id') AS BIGINT) AS customer_id,
         json_extract_string(v, '$.item') AS item,
         TRY_CAST(json_extract_string(v, '$.quantity') AS BIGINT) AS quantity,
         TRY_CAST(json_extract_string(v, '$.price') AS DOUBLE) AS price,
         json_extract_string(v, '$.shipping_address') AS shipping_address,
         json_extract_string(v, '$.order_status') AS order_status,
         json_extract_string(v, '$.creation_date') AS creation_date
  FROM j WHERE topic = 'orders'
    AND TRY_CAST(json_extract_string(v, '$.order_id') AS BIGINT) IS NOT NULL),
pays AS (
  SELECT "partition", "offset", ts, v AS "value",
         TRY_CAST(json_extract_string(v, '$.order_id') AS BIGINT) AS order_id,
         TRY_CAST(json_extract_string(v, '$.payment_id') AS BIGINT) AS payment_id,
         json_extract_string(v, '$.payment_method') AS payment_method,
         json_extract_string(v, '$.card_last_four') AS card_last_four,
         json_extract_string(v, '$.payment_status') AS payment_status,
         json_extract_string(v, '$.payment_datetime') AS payment_datetime
  FROM j WHERE topic = 'payments'
    AND TRY_CAST(json_extract_string(v, '$.order_id') AS BIGINT) IS NOT NULL),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id
                                        ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS last_rn,
                     ROW_NUMBER() OVER (PARTITION BY order_id
                                        ORDER BY ts, "partition", "offset") AS first_rn
           FROM orders)
"""


def _fact_sql(anchor: str) -> str:
    # A payment arrives after an order when its ts is later, or equal (orders
    # come first on a tie).
    return _ORDERS_AND_PAYMENTS + f"""
, anchor AS (SELECT order_id, ts AS anchor_ts FROM ranked WHERE {anchor} = 1),
paid AS (SELECT p.*, ROW_NUMBER() OVER (PARTITION BY p.order_id
                                         ORDER BY p.ts DESC, p."partition" DESC, p."offset" DESC) AS rn
         FROM pays p JOIN anchor a ON p.order_id = a.order_id WHERE p.ts >= a.anchor_ts)
SELECT o.order_id, o.customer_id, o.item, o.quantity, o.price, o.shipping_address,
       o.order_status, o.creation_date, p.payment_id, p.payment_method, p.card_last_four,
       p.payment_status, p.payment_datetime
FROM ranked o LEFT JOIN paid p ON p.order_id = o.order_id AND p.rn = 1
WHERE o.last_rn = 1
"""


ORDER_PAYMENT_FACT_SQL = _fact_sql("last_rn")
ORDER_PAYMENT_FACT_KEEP_PAYMENT_SQL = _fact_sql("first_rn")

PAYMENT_DEAD_LETTERS_SQL = _ORDERS_AND_PAYMENTS + """
SELECT p."partition", p."offset", p.ts, p."value" FROM pays p
WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_id = p.order_id AND o.ts <= p.ts)
"""

_CALLS = r"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", ts, "key", "value"
           FROM broker_messages WHERE topic = 'call_records'),
j AS (SELECT "partition", "offset", "value" AS v FROM m WHERE TRY(json_type("value")) = 'OBJECT'),
raw AS (SELECT "partition", "offset",
               json_extract_string(v, '$.caller_name') AS caller_name,
               json_extract_string(v, '$.receiver_name') AS receiver_name,
               json_extract_string(v, '$.caller_id') AS caller_id,
               json_extract_string(v, '$.receiver_id') AS receiver_id,
               json_extract_string(v, '$.start_datetime') AS s,
               json_extract_string(v, '$.end_datetime') AS e,
               json_extract_string(v, '$.call_duration') AS d,
               json_extract_string(v, '$.network_provider') AS network_provider,
               json_extract_string(v, '$.total_amount') AS a
        FROM j),
calls AS (
  SELECT "partition", "offset", caller_name, receiver_name, caller_id, receiver_id,
         CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_STRPTIME(s, '%Y-%m-%d %H:%M:%S') END AS start_datetime,
         CASE WHEN regexp_full_match(e, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_STRPTIME(e, '%Y-%m-%d %H:%M:%S') END AS end_datetime,
         CASE WHEN regexp_full_match(d, '[+-]?[0-9]+') THEN TRY_CAST(d AS INTEGER) END
           AS call_duration,
         network_provider, TRY_CAST(a AS DECIMAL(5,2)) AS total_amount
  FROM raw)
"""

CALL_RECORD_LOAD_SQL = _CALLS + """
SELECT caller_name, receiver_name, caller_id, receiver_id, start_datetime, end_datetime,
       call_duration, network_provider, total_amount
FROM calls WHERE call_duration > 0
"""

# At 0.05 a minute a call costs duration / 12 cents; ties go to the even cent.
CALL_CHARGE_SQL = _CALLS + """
SELECT "partition", "offset", caller_id, receiver_id, start_datetime, call_duration,
       start_datetime + to_seconds(call_duration) AS end_time,
       CAST(round_even(call_duration / 12.0, 0) AS DECIMAL(18, 0)) * 0.01 AS charge
FROM calls WHERE call_duration IS NOT NULL AND start_datetime IS NOT NULL
"""

MESSAGE_QUARANTINE_SQL = r"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", ts, "key", "value" FROM broker_messages),
c AS (SELECT *, COALESCE(TRY(json_type("value")) = 'OBJECT', FALSE) AS is_object FROM m),
k AS (SELECT *,
             CASE WHEN is_object THEN json_extract_string("value", '$.ad_id') END AS ad_id,
             CASE WHEN is_object THEN json_extract_string("value", '$.timestamp') END AS t,
             CASE WHEN is_object THEN json_extract_string("value", '$.order_id') END AS oid,
             CASE WHEN is_object THEN TRY(json_type("value", '$.results[0]')) END AS first_type
      FROM c),
ok AS (SELECT *, is_object AND CASE
         WHEN topic = 'ad_events' THEN ad_id IS NOT NULL AND TRY_CAST(t AS TIMESTAMP) IS NOT NULL
         WHEN topic IN ('orders', 'payments')
           THEN COALESCE(regexp_full_match(oid, '[+-]?[0-9]+')
                         AND TRY_CAST(oid AS BIGINT) IS NOT NULL, FALSE)
         WHEN topic = 'user_profiles' THEN COALESCE(first_type = 'OBJECT', FALSE)
         ELSE TRUE END AS passes
       FROM k)
SELECT topic, "partition", "offset", ts, "value" FROM ok WHERE NOT COALESCE(passes, FALSE)
"""

_PROFILES = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", ts, "key", "value"
           FROM broker_messages WHERE topic = 'user_profiles'),
j AS (SELECT "value" AS v FROM m
      WHERE TRY(json_type("value")) = 'OBJECT'
        AND TRY(json_type("value", '$.results[0]')) = 'OBJECT'),
p AS (SELECT sha256(v) AS id,
             json_extract_string(v, '$.results[0].name.first') AS first_name,
             json_extract_string(v, '$.results[0].name.last') AS last_name,
             json_extract_string(v, '$.results[0].gender') AS gender,
             json_extract_string(v, '$.results[0].location.street.number') || ' '
               || json_extract_string(v, '$.results[0].location.street.name') || ', '
               || json_extract_string(v, '$.results[0].location.city') || ', '
               || json_extract_string(v, '$.results[0].location.state') || ', '
               || json_extract_string(v, '$.results[0].location.country') AS address,
             json_extract_string(v, '$.results[0].location.postcode') AS post_code,
             json_extract_string(v, '$.results[0].email') AS email,
             json_extract_string(v, '$.results[0].login.username') AS username,
             json_extract_string(v, '$.results[0].registered.date') AS registered_date,
             json_extract_string(v, '$.results[0].phone') AS phone,
             json_extract_string(v, '$.results[0].picture.medium') AS picture,
             json_extract_string(v, '$.results[0].dob.date') AS dob
      FROM j)
"""

PROFILE_FLATTEN_SQL = _PROFILES + "SELECT DISTINCT * FROM p"
USER_PROFILE_TABLE_SQL = _PROFILES + """
SELECT DISTINCT id, first_name, last_name, gender, address, post_code, email, username,
       registered_date, phone, picture FROM p
"""

DEAD_LETTER_COUNTS_SQL = _ORDERS_AND_PAYMENTS + """
, firsts AS (SELECT order_id, MIN(ts) AS first_ts FROM orders GROUP BY order_id)
SELECT CAST(p.ts AS DATE) AS arrival_date, COUNT(*) AS payments,
       COUNT(*) FILTER (WHERE f.first_ts <= p.ts) AS matched,
       COUNT(*) FILTER (WHERE f.first_ts > p.ts) AS dead_order_later,
       COUNT(*) FILTER (WHERE f.first_ts IS NULL) AS dead_no_order
FROM pays p LEFT JOIN firsts f ON p.order_id = f.order_id
GROUP BY 1
"""

AD_LATE_EVENTS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", ts, "key", "value"
           FROM broker_messages WHERE topic = 'ad_events'),
o AS (SELECT ts, "value" AS v FROM m WHERE TRY(json_type("value")) = 'OBJECT'),
e AS (SELECT ts, json_extract_string(v, '$.ad_id') AS ad_id,
             TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMP) AS event_time
      FROM o),
d AS (SELECT *, floor(epoch(ts)) - floor(epoch(event_time)) AS delay FROM e
      WHERE ad_id IS NOT NULL AND event_time IS NOT NULL)
SELECT ad_id, date_trunc('hour', event_time) AS event_hour, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE delay > 600) AS late_events,
       MAX(delay) FILTER (WHERE delay > 600) AS max_late_seconds
FROM d GROUP BY 1, 2
"""

# Concurrency only rises when a call starts, or at midnight for calls that go on.
PEAK_CONCURRENCY_SQL = _CALLS + r"""
, k AS (SELECT DISTINCT caller_name, receiver_name, caller_id, receiver_id, s, e, d,
                        network_provider, a FROM raw),
c AS (SELECT network_provider AS np, TRY_STRPTIME(s, '%Y-%m-%d %H:%M:%S') AS s,
             TRY_STRPTIME(s, '%Y-%m-%d %H:%M:%S') + to_seconds(TRY_CAST(d AS INTEGER)) AS e
      FROM k WHERE regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
               AND regexp_full_match(d, '[+-]?[0-9]+') AND TRY_CAST(d AS INTEGER) > 0),
moments AS (SELECT np, s AS t FROM c WHERE s IS NOT NULL UNION
            SELECT np, unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY,
                                              e - INTERVAL 1 SECOND, INTERVAL 1 DAY)) FROM c),
n AS (SELECT m.np, m.t, COUNT(*) AS calls FROM moments m
      JOIN c ON c.np IS NOT DISTINCT FROM m.np AND c.s <= m.t AND m.t < c.e GROUP BY m.np, m.t),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY np, CAST(t AS DATE) ORDER BY calls DESC, t) AS rn FROM n)
SELECT np AS network_provider, CAST(t AS DATE) AS day, calls AS peak_calls, t AS peak_at
FROM r WHERE rn = 1
"""

AD_BUDGET_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", ts, "key", "value"
           FROM broker_messages WHERE topic = 'ad_events'),
o AS (SELECT "partition" AS p, "offset" AS o, ts, "value" AS v FROM m WHERE TRY(json_type("value")) = 'OBJECT'),
e AS (SELECT json_extract_string(v, '$.ad_id') AS ad_id, ts, p, o,
             CASE WHEN json_type(v, '$.cost') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  THEN CAST(json_extract_string(v, '$.cost') AS DECIMAL(38, 2)) ELSE 0 END AS cost
      FROM o WHERE json_extract_string(v, '$.ad_id') IS NOT NULL
               AND TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMP) IS NOT NULL),
r AS (SELECT *, SUM(cost) OVER w AS spent, ROW_NUMBER() OVER w AS n,
             SUM(cost) OVER (PARTITION BY ad_id) AS total, COUNT(*) OVER (PARTITION BY ad_id) AS events
      FROM e WINDOW w AS (PARTITION BY ad_id ORDER BY ts, p, o ROWS UNBOUNDED PRECEDING))
SELECT ad_id, ts AS exhausted_at, spent AS cost_then, events - n AS events_after, total - spent AS cost_after
FROM r WHERE spent >= 1000 QUALIFY ROW_NUMBER() OVER (PARTITION BY ad_id ORDER BY n) = 1
"""

ORDER_HISTORY_SQL = _ORDERS_AND_PAYMENTS + """
, s AS (SELECT order_id, customer_id, item, quantity, price, shipping_address, order_status, creation_date,
               ts, "partition" AS p, "offset" AS o,
               row(customer_id, item, quantity, price, shipping_address, order_status, creation_date) AS state
        FROM orders WHERE order_id IS NOT NULL),
c AS (SELECT * FROM s WINDOW w AS (PARTITION BY order_id ORDER BY ts, p, o)
      QUALIFY ROW_NUMBER() OVER w = 1 OR state IS DISTINCT FROM LAG(state) OVER w)
SELECT order_id, ROW_NUMBER() OVER w AS version, customer_id, item, quantity, price, shipping_address, order_status,
       creation_date, ts AS valid_from, LEAD(ts) OVER w AS valid_to
FROM c WINDOW w AS (PARTITION BY order_id ORDER BY ts, p, o)
"""

PAYMENT_DISCREPANCIES_SQL = _ORDERS_AND_PAYMENTS + """
, paid AS (SELECT order_id, list(payment_id ORDER BY payment_id) AS ids FROM (
             SELECT *, ROW_NUMBER() OVER (PARTITION BY payment_id
                                          ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
             FROM pays WHERE payment_id IS NOT NULL)
           WHERE rn = 1 AND payment_status = 'Completed' GROUP BY order_id),
b AS (SELECT COALESCE(o.order_id, p.order_id) AS order_id, o.order_id IS NOT NULL AS known, o.customer_id,
             o.order_status, COALESCE(p.ids, []) AS payment_ids
      FROM (SELECT * FROM ranked WHERE last_rn = 1) o FULL JOIN paid p ON p.order_id = o.order_id)
SELECT order_id, problem, customer_id, order_status, payment_ids FROM (
  SELECT *, 'no order' AS problem FROM b WHERE NOT known
  UNION ALL SELECT *, 'unpaid' FROM b WHERE order_status IN ('Shipped', 'Delivered') AND len(payment_ids) = 0
  UNION ALL SELECT *, 'cancelled' FROM b WHERE order_status = 'Cancelled' AND len(payment_ids) > 0
  UNION ALL SELECT *, 'overpaid' FROM b WHERE known AND len(payment_ids) > 1)
"""

PROFILE_PEOPLE_SQL = r"""
WITH RECURSIVE p AS (
  SELECT DISTINCT sha256("value") AS id, json_extract_string("value", '$.results[0].email') AS email,
         json_extract_string("value", '$.results[0].phone') AS phone
  FROM broker_messages
  WHERE topic = 'user_profiles' AND TRY(json_type("value", '$.results[0]')) = 'OBJECT'),
k AS (SELECT id, 'e' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS contact FROM p
      UNION SELECT id, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') FROM p),
links AS (SELECT DISTINCT a.id, b.id AS other FROM k a JOIN k b ON a.contact = b.contact AND length(a.contact) > 1),
reach AS (SELECT id, id AS other FROM p
          UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other)
SELECT id, MIN(other) AS person_id, COUNT(*) AS profiles FROM reach GROUP BY id
"""

AD_HOURLY_LEDGER_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", ts, "key", "value"
           FROM broker_messages WHERE topic = 'ad_events'),
o AS (SELECT ts, "value" AS v FROM m WHERE TRY(json_type("value")) = 'OBJECT'),
e AS (SELECT json_extract_string(v, '$.ad_id') AS ad_id, ts,
             date_trunc('hour', TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMP)) AS hour,
             CASE WHEN json_type(v, '$.clicks') IN ('BIGINT', 'UBIGINT')
                  THEN CAST(json_extract_string(v, '$.clicks') AS BIGINT) ELSE 0 END AS clicks,
             CASE WHEN json_type(v, '$.views') IN ('BIGINT', 'UBIGINT')
                  THEN CAST(json_extract_string(v, '$.views') AS BIGINT) ELSE 0 END AS views,
             CASE WHEN json_type(v, '$.cost') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  THEN CAST(json_extract_string(v, '$.cost') AS DECIMAL(38, 2)) ELSE 0 END AS cost
      FROM o)
SELECT ad_id, hour, CASE WHEN ts <= hour + INTERVAL 70 MINUTE THEN hour + INTERVAL 70 MINUTE
                         ELSE date_trunc('hour', ts) + INTERVAL 1 HOUR END AS booked_at,
       COUNT(*) AS events, SUM(clicks) AS clicks, SUM(views) AS views, SUM(cost) AS cost
FROM e WHERE ad_id IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2, 3
"""
