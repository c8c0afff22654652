"""Broker messages: one row per message ``(topic, partition, offset, ts, key, value)``.

The same layout comes from a live Kafka subscription (``value`` cast to
text) or from a dump of one; :func:`read_messages` builds either.  Each topic
carries UTF-8 JSON objects.  Parsers here read every JSON field as text and
type it afterwards, so one malformed field never blanks out a whole record,
and a JSON number sent in a text field keeps its digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions import iso_time_text, text_to_timestamp, whole_number

MESSAGE_KEY = ["topic", "partition", "offset"]

AD_FIELDS = ["ad_id", "timestamp", "clicks", "views", "cost"]
CALL_FIELDS = ["caller_name", "receiver_name", "caller_id", "receiver_id", "start_datetime",
               "end_datetime", "call_duration", "network_provider", "total_amount"]
ORDER_FIELDS = ["order_id", "customer_id", "item", "quantity", "price", "shipping_address",
                "order_status", "creation_date"]
PAYMENT_FIELDS = ["payment_id", "order_id", "payment_method", "card_last_four",
                  "payment_status", "payment_datetime"]

# The raw profile response: only the first element of ``results`` is used.
PROFILE_SCHEMA = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("gender", T.StringType()),
        T.StructField("name", T.StructType([T.StructField("title", T.StringType()),
                                            T.StructField("first", T.StringType()),
                                            T.StructField("last", T.StringType())])),
        T.StructField("location", T.StructType([
            T.StructField("street", T.StructType([T.StructField("number", T.StringType()),
                                                  T.StructField("name", T.StringType())])),
            T.StructField("city", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("country", T.StringType()),
            T.StructField("postcode", T.StringType())])),
        T.StructField("email", T.StringType()),
        T.StructField("login", T.StructType([T.StructField("uuid", T.StringType()),
                                             T.StructField("username", T.StringType())])),
        T.StructField("dob", T.StructType([T.StructField("date", T.StringType())])),
        T.StructField("registered", T.StructType([T.StructField("date", T.StringType())])),
        T.StructField("phone", T.StringType()),
        T.StructField("picture", T.StructType([T.StructField("medium", T.StringType())])),
    ])))])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def read_messages(spark: SparkSession, fmt: str, options: dict, stream: bool = True) -> DataFrame:
    """Subscribe to topics and normalise to the message layout.

    ``fmt="kafka"`` reads a broker (``subscribe``, ``startingOffsets`` ...
    come from ``options``); any file format reads a dump in the same layout.
    """
    reader = spark.readStream if stream else spark.read
    if fmt == "kafka":
        df = reader.format("kafka").options(**options).load()
        return df.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                         F.col("key").cast("string").alias("key"),
                         F.col("value").cast("string").alias("value"))
    path = options.get("path")
    rest = {k: v for k, v in options.items() if k != "path"}
    return reader.format(fmt).schema(MESSAGE_SCHEMA).options(**rest).load(path)


def topic_messages(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Messages of one topic (all when ``topic`` is None), each counted once.

    A dump can repeat a message row; ``(topic, partition, offset)``
    identifies it and repeats are exact copies, so a ``distinct`` over the
    columns collapses them (a hash aggregate, partial on each map task).  A
    value re-sent under a new offset is a new message and stays.  The topic
    filter is pushed to the scan.
    """
    df = messages if topic is None else messages.where(F.col("topic") == topic)
    return df.select("topic", "partition", "offset", "ts", "key", "value").distinct()


def json_text_fields(value: Column | str, fields: list[str]) -> Column:
    """Parse a JSON object into a struct with every field as text."""
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    v = F.col(value) if isinstance(value, str) else value
    return F.when(_is_one_value(v), F.from_json(v, schema, {"mode": "PERMISSIVE"}))


def _is_one_value(value: Column) -> Column:
    """True when the text is one JSON value with nothing after it, which Spark's
    parsers would ignore."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1, F.lit(False))


def is_json_object(value: Column | str) -> Column:
    """True when the text is one valid JSON object."""
    v = F.col(value) if isinstance(value, str) else value
    return _is_one_value(v) & F.coalesce(F.json_object_keys(v).isNotNull(), F.lit(False))


def parse_ads(msgs: DataFrame) -> DataFrame:
    """Ad events with typed columns; events lacking ad_id or a valid time drop."""
    j = json_text_fields("value", AD_FIELDS)
    parsed = msgs.select("partition", "offset", "ts", j.alias("j"))
    typed = parsed.select(
        "partition", "offset", "ts",
        F.col("j.ad_id").alias("ad_id"),
        F.col("j.timestamp").try_cast("timestamp").alias("event_time"),
        whole_number("j.clicks").alias("clicks"),
        whole_number("j.views").alias("views"),
        F.col("j.cost").try_cast("float").alias("cost"))
    return typed.where(F.col("ad_id").isNotNull() & F.col("event_time").isNotNull())


def parse_ad_costs(msgs: DataFrame) -> DataFrame:
    """The events of :func:`parse_ads` with their exact ``cost``: the JSON number
    rounded to cents, 0 where there is none."""
    cost = F.try_variant_get(F.try_parse_json("value"), "$.cost", "variant")
    number = F.schema_of_variant(cost).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    exact = F.when(number, F.try_variant_get(cost, "$", "decimal(38,2)"))
    event = json_text_fields("value", ["ad_id", "timestamp"])
    return msgs.select(event.alias("event"), "ts", "partition", "offset",
                       F.coalesce(exact, F.lit(0)).cast("decimal(38,2)").alias("cost")).where(
        F.col("event.ad_id").isNotNull() & F.col("event.timestamp").try_cast("timestamp").isNotNull()).select(
        F.col("event.ad_id").alias("ad_id"), "ts", "partition", "offset", "cost")


def parse_ad_figures(msgs: DataFrame) -> DataFrame:
    """The events of :func:`parse_ads` with the figures to bill: ``clicks`` and ``views``
    where they are JSON integers, ``cost`` in cents where it is a JSON number, else 0."""
    parsed = msgs.select(json_text_fields("value", ["ad_id", "timestamp"]).alias("event"), "ts", "partition", "offset",
                         F.try_parse_json("value").alias("json"))

    def figure(name: str, kinds: str, type_name: str):
        value = F.try_variant_get("json", f"$.{name}", "variant")
        sent = F.when(F.schema_of_variant(value).rlike(kinds), F.try_variant_get(value, "$", type_name))
        return F.coalesce(sent, F.lit(0)).cast(type_name).alias(name)

    return parsed.select(
        F.col("event.ad_id").alias("ad_id"), F.col("event.timestamp").try_cast("timestamp").alias("event_time"),
        "ts", "partition", "offset", figure("clicks", "^BIGINT", "bigint"), figure("views", "^BIGINT", "bigint"),
        figure("cost", "^(BIGINT|DECIMAL|DOUBLE|FLOAT)", "decimal(38,2)")).where(
        "ad_id IS NOT NULL AND event_time IS NOT NULL")


def parse_calls(msgs: DataFrame) -> DataFrame:
    """Call records: raw text fields plus the nine typed columns.

    ``raw_*`` columns keep the sent text (for exact duplicate detection).
    """
    j = json_text_fields("value", CALL_FIELDS)
    parsed = msgs.select("partition", "offset", "ts", "value", j.alias("j"))
    parsed = parsed.where(F.col("j").isNotNull() & F.col("value").isNotNull()
                          & F.json_object_keys("value").isNotNull())
    return parsed.select(
        "partition", "offset", "ts",
        *[F.col(f"j.{f}").alias(f"raw_{f}") for f in CALL_FIELDS],
        F.col("j.caller_name").alias("caller_name"),
        F.col("j.receiver_name").alias("receiver_name"),
        F.col("j.caller_id").alias("caller_id"),
        F.col("j.receiver_id").alias("receiver_id"),
        text_to_timestamp("j.start_datetime").alias("start_datetime"),
        text_to_timestamp("j.end_datetime").alias("end_datetime"),
        whole_number("j.call_duration").alias("call_duration"),
        F.col("j.network_provider").alias("network_provider"),
        F.col("j.total_amount").try_cast("decimal(5,2)").alias("total_amount"))


CALL_COLUMNS = ["caller_name", "receiver_name", "caller_id", "receiver_id", "start_datetime",
                "end_datetime", "call_duration", "network_provider", "total_amount"]


def parse_orders(msgs: DataFrame) -> DataFrame:
    """Order messages with a non-null integer order_id, typed."""
    j = json_text_fields("value", ORDER_FIELDS)
    parsed = msgs.select("partition", "offset", "ts", "value", j.alias("j"))
    typed = parsed.select(
        "partition", "offset", "ts", "value",
        whole_number("j.order_id", "bigint").alias("order_id"),
        whole_number("j.customer_id", "bigint").alias("customer_id"),
        F.col("j.item").alias("item"),
        whole_number("j.quantity", "bigint").alias("quantity"),
        F.col("j.price").try_cast("double").alias("price"),
        F.col("j.shipping_address").alias("shipping_address"),
        F.col("j.order_status").alias("order_status"),
        F.col("j.creation_date").alias("creation_date"))
    return typed.where(F.col("order_id").isNotNull())


ORDER_COLUMNS = ["order_id", "customer_id", "item", "quantity", "price", "shipping_address",
                 "order_status", "creation_date"]
PAYMENT_COLUMNS = ["payment_id", "payment_method", "card_last_four", "payment_status",
                   "payment_datetime"]


def parse_payments(msgs: DataFrame, require: str = "order_id") -> DataFrame:
    """Payment messages, typed.

    ``require="order_id"`` keeps messages with an integer order_id (the key
    the order fact matches on); ``require="payment_id"`` keeps messages whose
    payment_id is present and not NULL (typed as BIGINT, NULL when it is not
    an integer).  Times stay text (some are invalid); a numeric
    card_last_four keeps its digits.
    """
    j = json_text_fields("value", PAYMENT_FIELDS)
    parsed = msgs.select("partition", "offset", "ts", "value", j.alias("j"))
    if require == "payment_id":
        parsed = parsed.where(F.col("j.payment_id").isNotNull())
    typed = parsed.select(
        "partition", "offset", "ts", "value",
        whole_number("j.payment_id", "bigint").alias("payment_id"),
        whole_number("j.order_id", "bigint").alias("order_id"),
        F.col("j.payment_method").alias("payment_method"),
        F.col("j.card_last_four").alias("card_last_four"),
        F.col("j.payment_status").alias("payment_status"),
        F.col("j.payment_datetime").alias("payment_datetime"))
    return typed if require == "payment_id" else typed.where(F.col(require).isNotNull())


def parse_profiles(msgs: DataFrame) -> DataFrame:
    """Profile responses whose ``results[0]`` is an object, flattened.

    ``id`` is the SHA-256 of the payload, so a replayed payload maps to the
    same row.  ``address`` is NULL when any of its parts is missing.
    """
    p = F.when(_is_one_value(F.col("value")), F.from_json("value", PROFILE_SCHEMA, {"mode": "PERMISSIVE"}))
    parsed = msgs.select("partition", "offset", "ts", "value",
                         F.get(p.getField("results"), 0).alias("r"))
    parsed = parsed.where(F.col("r").isNotNull()
                          & F.get_json_object("value", "$.results[0]").startswith("{"))
    loc = F.col("r.location")
    return parsed.select(
        "partition", "offset", "ts",
        F.sha2(F.col("value"), 256).alias("id"),
        F.col("r.name.first").alias("first_name"),
        F.col("r.name.last").alias("last_name"),
        F.col("r.gender").alias("gender"),
        F.concat(loc.getField("street").getField("number"), F.lit(" "),
                 loc.getField("street").getField("name"), F.lit(", "),
                 loc.getField("city"), F.lit(", "), loc.getField("state"), F.lit(", "),
                 loc.getField("country")).alias("address"),
        loc.getField("postcode").alias("post_code"),
        F.col("r.email").alias("email"),
        F.col("r.login.username").alias("username"),
        F.col("r.registered.date").alias("registered_date"),
        F.col("r.phone").alias("phone"),
        F.col("r.picture.medium").alias("picture"),
        F.col("r.dob.date").alias("dob"))


PROFILE_COLUMNS = ["id", "first_name", "last_name", "gender", "address", "post_code", "email",
                   "username", "registered_date", "phone", "picture"]


def quarantine(msgs: DataFrame) -> DataFrame:
    """Messages that cannot be parsed or lack their key fields.

    Not a JSON object, or: an ad event without ad_id or a valid timestamp;
    an order or payment without an integer order_id; a profile response
    without a ``results[0]`` object.  Other topics need only valid JSON.
    """
    ad = json_text_fields("value", ["ad_id", "timestamp"])
    oid = F.get_json_object("value", "$.order_id")
    first_result = F.get_json_object("value", "$.results[0]")
    topic = F.col("topic")
    ok = (is_json_object("value")
          & F.when(topic == "ad_events",
                   ad.getField("ad_id").isNotNull()
                   & ad.getField("timestamp").try_cast("timestamp").isNotNull())
           .when(topic.isin("orders", "payments"), whole_number(oid, "bigint").isNotNull())
           .when(topic == "user_profiles", F.coalesce(first_result.startswith("{"), F.lit(False)))
           .otherwise(F.lit(True)))
    return msgs.where(~F.coalesce(ok, F.lit(False))).select(
        "topic", "partition", "offset", "ts", "value")


def publish_messages(df: DataFrame, key: str | None = None) -> DataFrame:
    """Rows as messages: ``key`` (the column as text, or NULL) and ``value``,
    the whole row as one JSON object.  Write the result with the ``kafka``
    sink, or as JSON lines where no broker is available.

    Times are ISO-8601 local time, with milliseconds or, where they have more
    digits, microseconds."""
    def as_sent(name: str, kind: str) -> Column:
        return iso_time_text(name).alias(name) if kind.startswith("timestamp") else F.col(name)

    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), F.to_json(F.struct(*[as_sent(*c) for c in df.dtypes])).alias("value"))
