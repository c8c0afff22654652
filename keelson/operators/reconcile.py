"""Order/payment reconciliation over an explicit arrival order.

Orders and payments arrive on two topics; the order fact is keyed by
``order_id``.  The result is defined by arrival order, not by how messages
happen to be batched:

* the fact row of an order id is its **last** order message;
* its payment is the last payment with that id arriving **after** that
  last order (a re-sent order clears the payment), or, with
  ``keep_payment=True``, after its **first** order;
* a payment with no order of its id arriving before it is dead-lettered,
  unchanged.

The fact is one aggregate per ``order_id``; dead letters take an equi-join on
it.  Arrival keys are compared as structs ``(ts, topic rank, partition, offset)`` with
orders ranked before payments on equal ``ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.merge import latest_per_key
from keelson.sources.messages import ORDER_COLUMNS, PAYMENT_COLUMNS


def arrival(rank: int) -> Column:
    return F.struct(F.col("ts"), F.lit(rank).alias("r"), F.col("partition"), F.col("offset"))


ORDER_RANK, PAYMENT_RANK = 0, 1


def order_latest_state(orders: DataFrame) -> DataFrame:
    """One row per order id: the fields of its last order message."""
    o = orders.select(*ORDER_COLUMNS, arrival(ORDER_RANK).alias("_k"))
    last = o.groupBy("order_id").agg(
        F.max_by(F.struct(*[c for c in ORDER_COLUMNS if c != "order_id"]), "_k").alias("_o"))
    return last.select("order_id", *[F.col(f"_o.{c}").alias(c) for c in ORDER_COLUMNS
                                     if c != "order_id"])


def order_bounds(orders: DataFrame) -> DataFrame:
    o = orders.select("order_id", arrival(ORDER_RANK).alias("_k"))
    return o.groupBy("order_id").agg(F.min("_k").alias("_first"), F.max("_k").alias("_last"))


def order_states(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order id that has a message: its last order with the arrival
    of its first and last order, and its last payment with that arrival.

    States of several sets of messages merge with :func:`merge_states`.
    """
    order = F.struct(*[c for c in ORDER_COLUMNS if c != "order_id"])
    o = orders.select("order_id", order.alias("order"), arrival(ORDER_RANK).alias("first"),
                      arrival(ORDER_RANK).alias("last"))
    p = payments.select("order_id", F.struct(*PAYMENT_COLUMNS).alias("payment"),
                        arrival(PAYMENT_RANK).alias("paid"))
    return merge_states(o.unionByName(p, allowMissingColumns=True))


def merge_states(states: DataFrame) -> DataFrame:
    """States of the same order id as one, whatever order they came in."""
    return states.groupBy("order_id").agg(
        F.max_by("order", "last").alias("order"), F.min("first").alias("first"),
        F.max("last").alias("last"), F.max_by("payment", "paid").alias("payment"),
        F.max("paid").alias("paid"))


def fact_of_states(states: DataFrame, keep_payment: bool = False) -> DataFrame:
    """The 13-column order fact.  If any payment qualifies, the last one does."""
    qualifies = F.col("paid") > F.col("first" if keep_payment else "last")
    return states.where(F.col("last").isNotNull()).select(
        "order_id", *[F.col(f"order.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"],
        *[F.when(qualifies, F.col(f"payment.{c}")).alias(c) for c in PAYMENT_COLUMNS])


def order_payment_fact(orders: DataFrame, payments: DataFrame, keep_payment: bool = False) -> DataFrame:
    """The 13-column order fact: last order plus its qualifying payment."""
    return fact_of_states(order_states(orders, payments), keep_payment)


def without_earlier_order(payments: DataFrame, states: DataFrame) -> DataFrame:
    """Payments that came before the first order of their id in ``states``, or
    whose id has none."""
    first = states.select("order_id", "first")
    early = F.col("first").isNull() | (arrival(PAYMENT_RANK) < F.col("first"))
    return payments.join(first, "order_id", "left").where(early).select(
        "order_id", "partition", "offset", "ts", "value")


def order_starts(orders: DataFrame) -> DataFrame:
    """The arrival of each order id's first order, as ``first``."""
    return order_bounds(orders).select("order_id", F.col("_first").alias("first"))


def payment_dead_letters(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments with no order of the same id arriving before them, unchanged."""
    return without_earlier_order(payments, order_starts(orders)).drop("order_id")


def dead_letter_counts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per UTC day of arrival: payments received, matched to an earlier order,
    dead-lettered because their order came later, and dead-lettered because
    no order with their id ever came."""
    bounds = order_bounds(orders).select("order_id", "_first")
    p = payments.select("order_id", "ts", arrival(PAYMENT_RANK).alias("_k"))
    joined = p.join(bounds, "order_id", "left")
    early = F.col("_first").isNotNull() & (F.col("_k") < F.col("_first"))
    return joined.groupBy(F.to_date("ts").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("_first").isNotNull() & (F.col("_k") > F.col("_first"))).alias("matched"),
        F.count_if(early).alias("dead_order_later"),
        F.count_if(F.col("_first").isNull()).alias("dead_no_order"))


def payment_discrepancies(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose completed payments don't fit them, one row for each ``problem``:
    ``no order``, ``unpaid`` (shipped or delivered), ``cancelled`` (but paid) and ``overpaid``.

    The last message of an order or payment id counts, whichever came first.
    """
    last = ["ts", "partition", "offset"]
    paid = (latest_per_key(payments.where(F.col("payment_id").isNotNull())
                           .select("payment_id", "order_id", "payment_status", *last), ["payment_id"], last)
            .where(F.col("payment_status") == "Completed")
            .groupBy("order_id").agg(F.sort_array(F.collect_list("payment_id")).alias("payment_ids")))
    current = order_latest_state(orders).select("order_id", "customer_id", "order_status", F.lit(True).alias("known"))
    both = current.join(paid, "order_id", "full").withColumn(
        "payment_ids", F.coalesce("payment_ids", F.array().cast("array<bigint>")))
    times, status = F.size("payment_ids"), F.col("order_status")
    problems = F.array_compact(F.array(
        F.when(F.col("known").isNull(), "no order"),
        F.when(status.isin("Shipped", "Delivered") & (times == 0), "unpaid"),
        F.when((status == "Cancelled") & (times > 0), "cancelled"),
        F.when(F.col("known") & (times > 1), "overpaid")))
    return both.select("order_id", F.explode(problems).alias("problem"), "customer_id", "order_status", "payment_ids")
