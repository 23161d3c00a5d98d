"""Message-topic records -> typed chat messages, plus a reject stream.

A record is valid when its value is a JSON object whose ``channel`` and
``message`` are JSON strings and whose ``time`` is a string of the exact form
``yyyy-MM-dd HH:mm:ss`` naming a real UTC instant. The JSON is parsed once per
record into a VARIANT, and the field types are read from it, so a number in
``channel`` is rejected instead of silently stringified. Everything here is a
narrow projection, so it runs unchanged on a batch or a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import parse_seconds

POSITION = ["topic_partition", "topic_offset"]
MESSAGE_COLUMNS = ("received_at", "channel", "username", "message", "ts")

# Reject reasons, in the order they are tested.
NOT_JSON = "not_json"
BAD_CHANNEL = "bad_channel"
BAD_MESSAGE = "bad_message"
BAD_TIME = "bad_time"


def _field_type(field: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '$.{field}', 'variant'))")


def _field_string(field: str) -> Column:
    return F.expr(f"try_variant_get(_v, '$.{field}', 'string')")


def classify_records(records: DataFrame) -> DataFrame:
    """Every record with its decoded fields and ``reason`` (null when valid)."""
    # Within brackets, text after the object makes the value invalid or a second element.
    parsed = (records.withColumn("_all", F.expr("try_parse_json(concat('[', value, ']'))"))
              .withColumn("_v", F.expr("if(variant_get(_all, '$[1]', 'variant') is null, "
                                       "variant_get(_all, '$[0]', 'variant'), null)")))
    is_object = F.expr("schema_of_variant(_v)").startswith("OBJECT")
    time_text = F.when(_field_type("time") == "STRING", _field_string("time"))
    ts = parse_seconds(time_text)
    reason = (F.when(~F.coalesce(is_object, F.lit(False)), F.lit(NOT_JSON))
              .when(F.coalesce(_field_type("channel") != "STRING", F.lit(True)), F.lit(BAD_CHANNEL))
              .when(F.coalesce(_field_type("message") != "STRING", F.lit(True)), F.lit(BAD_MESSAGE))
              .when(ts.isNull(), F.lit(BAD_TIME)))
    classified = parsed.select(
        *POSITION, "received_at", "value",
        _field_string("channel").alias("channel"),
        _field_string("username").alias("username"),
        _field_string("message").alias("message"),
        ts.alias("ts"),
        reason.alias("reason"),
    )
    return _evaluate_once(classified)


def _evaluate_once(df: DataFrame) -> DataFrame:
    """Materialise ``df``'s columns once per row before any filter on them.

    A filter on ``reason`` would otherwise be pushed below the projection with
    the JSON parse inlined into every predicate that refers to it. Passing the
    row through a one-element ``inline`` (a Generate node) keeps the parse and
    the field lookups at one evaluation per record.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def decoded_messages(records: DataFrame) -> DataFrame:
    """Valid records as chat messages (one row per input row; see unique_positions)."""
    return (classify_records(records).where(F.col("reason").isNull())
            .select(*POSITION, *MESSAGE_COLUMNS))


def rejected_records(records: DataFrame) -> DataFrame:
    """Invalid records with the value unchanged and the first failing reason."""
    return (classify_records(records).where(F.col("reason").isNotNull())
            .select(*POSITION, "received_at", "value", "reason"))


def unique_positions(rows: DataFrame, parts: int | None = None) -> DataFrame:
    """Keep one row per record position.

    Rows equal in (topic_partition, topic_offset) are whole-row copies, so dropping exact
    duplicates leaves each position once. Rows are hash-partitioned by position first: the
    aggregation that drops copies and later ones per message need no other exchange. A task keeps
    its rows in memory while it looks for copies; ``parts``, the number of tasks, should grow with the
    input (by default it is the session's).
    """
    return rows.repartition(*([parts] if parts else []), *POSITION).dropDuplicates()


def chat_messages(records: DataFrame, columns: tuple[str, ...] = MESSAGE_COLUMNS,
                  parts: int | None = None) -> DataFrame:
    """Valid messages, each record position once: the input of every rollup.

    Records are decoded where they are read, so only valid messages and, of them, only
    ``columns`` (with the position) are shuffled. A later filter on these also runs before it.
    """
    return unique_positions(decoded_messages(records).select(*POSITION, *columns), parts)


def chat_rejects(records: DataFrame, parts: int | None = None) -> DataFrame:
    """Invalid records, each record position once."""
    return rejected_records(unique_positions(records, parts))
