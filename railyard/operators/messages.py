"""Raw topic messages: JSON decoding with strict field types, validation and arrival keys.

A message is UTF-8 text (invalid bytes become U+FFFD) holding one JSON object.
String fields must hold JSON strings, coordinates JSON numbers and the time an
integral JSON number of epoch seconds; a field of another JSON type reads as
null, and a text that is not one JSON object gives all nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.operators.enrich import MAX_ROUTE_ID, MAX_STATUS, MAX_STOP_ID, MAX_TRAIN_ID

STRING_FIELDS = ("train_id", "route_id", "current_status", "current_stop_id")
NUMBER_FIELDS = ("latitude", "longitude")
JSON_NUMBER = r"^\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)\s*$"
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _type_of(v: Column, key: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))


def _is_number(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def allow_repeated_keys(df: DataFrame) -> None:
    """Let the session read JSON objects that repeat a key; the last value counts."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_object(text: Column) -> Column:
    """``text`` as a variant if it is exactly one JSON object, else null.

    The parser stops after the first value, so the text is also parsed inside
    an array and inside an object whose last key must be reached.
    """
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":0}')))
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    value = F.try_variant_get(inside, "$.v", "variant")
    ended = F.try_variant_get(inside, "$.end", "int").isNotNull()
    return F.when(alone & ended & F.schema_of_variant(value).startswith("OBJECT"), value)


MESSAGE_KEY = ["topic_partition", "msg_offset"]


def decode_messages(messages: DataFrame, unique: bool = True) -> DataFrame:
    """One row per distinct (topic_partition, msg_offset) with the parsed event fields.

    Adds ``is_object`` and the event columns train_id, route_id, latitude,
    longitude, current_status, current_stop_id and event_epoch. With ``unique``
    off, repeated messages stay, for callers that drop them after filtering.
    """
    allow_repeated_keys(messages)
    distinct = messages.dropDuplicates(MESSAGE_KEY) if unique else messages
    text = F.make_valid_utf8(F.col("value").cast("string"))
    parsed = distinct.withColumn("_text", text).withColumn("_v", json_object(F.col("_text")))
    v = F.col("_v")
    is_object = v.isNotNull()
    cols = {"is_object": is_object}
    for k in STRING_FIELDS:
        cols[k] = F.when(is_object & (_type_of(v, k) == "STRING"), F.variant_get(v, f"$.{k}", "string"))
    for k in NUMBER_FIELDS:
        cols[k] = F.when(is_object & _is_number(_type_of(v, k)), F.variant_get(v, f"$.{k}", "double"))
    # The JSON reader's long type accepts integer literals only (no fraction, exponent or quotes).
    integral = F.from_json("_text", "timestamp long")["timestamp"]
    cols["event_epoch"] = F.when(is_object & _type_of(v, "timestamp").isin(*INTEGER_TYPES), integral)
    return parsed.withColumns(cols).drop("_text", "_v")


def repair_messages(messages: DataFrame) -> DataFrame:
    """As ``decode_messages`` without dropping copies, but forgiving faults that leave the meaning clear.

    An array of exactly one object stands for the object. A coordinate or time
    may be a quoted number, a time may have a fraction, which is cut off, and a
    missing or null coordinate is 0.0, which means absent.
    """
    allow_repeated_keys(messages)
    text = F.make_valid_utf8(F.col("value").cast("string"))
    parsed = messages.withColumn("_text", text).withColumn("_inner", F.regexp_extract(
        "_text", r"(?s)^\s*\[(.*)\]\s*$", 1)).withColumn(
        "_v", F.coalesce(json_object(F.col("_text")), json_object(F.col("_inner"))))
    v = F.col("_v")
    is_object = v.isNotNull()
    cols = {"is_object": is_object}
    for k in STRING_FIELDS:
        cols[k] = F.when(is_object & (_type_of(v, k) == "STRING"), F.variant_get(v, f"$.{k}", "string"))
    for k in (*NUMBER_FIELDS, "timestamp"):
        kind, raw = _type_of(v, k), F.variant_get(v, f"$.{k}", "string")
        cols[f"_{k}"] = F.when(is_object, F.when(_is_number(kind), raw).when(
            kind == "STRING", F.nullif(F.regexp_extract(raw, JSON_NUMBER, 1), F.lit(""))).when(
            kind.isNull() | (kind == "VOID"), F.lit("0.0" if k in NUMBER_FIELDS else None)))
    found = parsed.withColumns(cols)
    return found.withColumns({k: F.col(f"_{k}").try_cast("double") for k in NUMBER_FIELDS}).withColumn(
        "event_epoch", F.col("_timestamp").try_cast("decimal(38,9)").try_cast("long")).drop(
        "_text", "_inner", "_v", "_timestamp", *[f"_{k}" for k in NUMBER_FIELDS])


def quarantine_reason() -> Column:
    """First rule a decoded message breaks, or null."""
    too_long = (
        (F.length("train_id") > MAX_TRAIN_ID) | (F.length("route_id") > MAX_ROUTE_ID)
        | (F.length("current_status") > MAX_STATUS) | (F.length("current_stop_id") > MAX_STOP_ID)
    )
    return (F.when(~F.col("is_object"), "not_object")
            .when(F.col("train_id").isNull(), "null_train")
            .when(F.col("event_epoch").isNull(), "null_time")
            .when(F.coalesce(too_long, F.lit(False)), "too_long"))


def as_positions(decoded: DataFrame) -> DataFrame:
    """Decoded messages in vehicle-position layout.

    ``batch_ts`` is the broker time and ``seq`` the struct (topic_partition,
    msg_offset), so arrival order (received_at, partition, offset) is
    (batch_ts, seq) as for vehicle positions.
    """
    return decoded.select(
        F.struct("topic_partition", "msg_offset").alias("seq"),
        F.col("received_at").alias("batch_ts"),
        "train_id", "route_id", "latitude", "longitude", "current_status", "current_stop_id", "event_epoch",
    )
