"""Decoding of topic records: published messages and raw post payloads.

Records have the shape Spark's Kafka source returns (topic, partition, offset,
timestamp, binary key and value), so the same code runs on a live topic and on
landed copies of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of a raw post payload. Leaves are read as text, so a member
# of an unexpected JSON type never voids the rest of the record; each member's
# JSON type is checked separately before it is used.
POST_PAYLOAD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("id", T.StringType()),
                                        T.StructField("screen_name", T.StringType())])),
    T.StructField("retweet_count", T.StringType()),
])

# Integer JSON values, as the variant parser types them.
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# The only accepted form of created_at: UTC with milliseconds.
CREATED_AT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
CREATED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def utf8(col) -> Column:
    """Binary decoded as UTF-8 text (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def decode_messages(records: DataFrame) -> DataFrame:
    """Messages with ``text`` (the key) and ``label`` (the value) as text."""
    return records.withColumns({"text": utf8("key"), "label": utf8("value")})


def _member_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _typed(v: Column, path: str, value: Column, types: list[str]) -> Column:
    """``value`` where the JSON member at ``path`` has one of ``types``, else null."""
    return F.when(_member_type(v, path).isin(*types), value)


def decode_post_payload(records: DataFrame) -> DataFrame:
    """Parse each record's value as a JSON post.

    Adds ``is_object`` (the value is valid UTF-8 holding one JSON object and no
    other text),
    ``post_id``, ``created_at``, ``user_id``, ``lang``, ``text`` (typed, null
    where absent or of another JSON type) and ``reason`` (why the record is
    not a valid post, null when it is).
    """
    raw = utf8("value")
    valid_utf8 = F.coalesce(F.is_valid_utf8(raw), F.lit(False))
    text_json = F.when(valid_utf8, raw)
    # The parser stops after the first value it finds. Text that follows the value could close
    # the object or the array put around it here, but not both.
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text_json, F.lit("}")))
    in_array = F.try_parse_json(F.concat(F.lit("["), text_json, F.lit("]")))
    with_v = records.withColumns({"_v": F.when(in_array.isNotNull(), F.try_variant_get(in_object, "$.v", "variant")),
                                  "_p": F.from_json(text_json, POST_PAYLOAD, {"mode": "PERMISSIVE"})})
    vv, pp = F.col("_v"), F.col("_p")
    is_object = F.coalesce(F.startswith(F.schema_of_variant(vv), F.lit("OBJECT")), F.lit(False))
    created_raw = _typed(vv, "$.created_at", pp["created_at"], ["STRING"])
    created_ok = F.coalesce(F.regexp_like(created_raw, F.lit(CREATED_AT_PATTERN)), F.lit(False))
    created_at = F.when(created_ok, F.try_to_timestamp(created_raw, F.lit(CREATED_AT_FORMAT)))
    post_id = _typed(vv, "$.id", pp["id"].try_cast("bigint"), _INTEGER_TYPES)
    out = with_v.withColumns({
        "is_object": is_object,
        "post_id": F.when(is_object, post_id),
        "created_at": F.when(is_object, created_at),
        "user_id": F.when(is_object, _typed(vv, "$.user.id", pp["user"]["id"].try_cast("bigint"), _INTEGER_TYPES)),
        "lang": F.when(is_object, _typed(vv, "$.lang", pp["lang"], ["STRING"])),
        "text": F.when(is_object, _typed(vv, "$.text", pp["text"], ["STRING"])),
    })
    reason = (F.when(~valid_utf8, F.lit("value is not valid UTF-8"))
              .when(~F.col("is_object"), F.lit("value is not a JSON object"))
              .when(F.col("post_id").isNull(), F.lit("id is missing or not an integer"))
              .when(F.col("created_at").isNull(), F.lit("created_at is missing or malformed")))
    return out.withColumn("reason", reason).drop("_v", "_p")


def topic_stream(spark, bootstrap_servers: str, topics: str, max_offsets_per_trigger: int | None = None):
    """Records of live topics through Spark's Kafka source (needs its connector).

    The result has the same columns as the landed topic tables, so every job
    over ``post_feed`` or ``messages`` runs on a live topic unchanged.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select("topic", "partition", "offset", "timestamp", "key", "value")
