"""From landed status lines to queued messages, and from messages to rows.

Status lines are parsed once with a declared schema of VARIANT fields
(`from_json`) and message arrays once into a VARIANT (`try_parse_json`).
Both keep JSON types: a string, an integer and a JSON null stay
distinguishable, so validation is exact, and malformed input gives a reject
reason instead of failing the batch. Every operator here is a
narrow projection or filter; none shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from moodwire import config
from moodwire.functions import text as T
from moodwire.functions.timefn import status_time

_END = 2_718_281_828
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _type_of(v: Column) -> Column:
    """JSON type name of a variant value ('STRING', 'BIGINT', 'VOID', ...)."""
    return F.schema_of_variant(v)


def _is_integer(v: Column) -> Column:
    return _type_of(v).isin(*INTEGER_TYPES)


def _digits_or_integer(v: Column, raw: Column, before: str) -> tuple[Column, Column]:
    """(is valid, decimal digits) for a value that must be a string of ASCII
    digits or a JSON integer, of any length.

    An integer beyond 64 bits comes out of the parser as a decimal or floating-point
    number, so its digits are taken from the `raw` text, where they follow the pattern `before`."""
    t = _type_of(v)
    as_text = F.try_variant_get(v, "$", "string")
    short = ((t == "STRING") & as_text.rlike(r"\A[0-9]+\z")) | t.isin(*INTEGER_TYPES)
    long = F.when(t.rlike("^(DOUBLE|DECIMAL)"), F.nullif(
        F.regexp_extract(raw, before + r"[ \t\r\n]*(-?[0-9]{19,})[ \t\r\n]*[,}\]]", 1), F.lit("")))
    return F.coalesce(short | long.isNotNull(), F.lit(False)), F.when(short, as_text).otherwise(long)


# ---------------------------------------------------------------- statuses

def _parse_once(df: DataFrame, value: Column, fields) -> DataFrame:
    """Parse a JSON text once per row and add the fields derived from it.

    `fields` maps the parsed VARIANT (a lambda variable) to a struct, which
    `inline` turns into columns. The generator is a barrier for predicate
    pushdown, so filters on the derived columns stay above it instead of
    being copied, each with its own parse, below the projection."""
    # The parser ignores what follows a complete value. With a known number behind it, a text
    # is one value exactly if both come back and nothing else.
    both = F.try_parse_json(F.concat(F.lit("["), value, F.lit(f",{_END}]")))
    alone = lambda found: F.when((F.size(F.try_variant_get(found, "$", "array<variant>")) == 2)
                                 & (F.try_variant_get(found, "$[1]", "bigint") == _END), F.variant_get(found, "$[0]", "variant"))
    return df.select(*df.columns, F.inline(F.transform(F.transform(F.array(both), alone), fields)))


# The status fields the pipeline reads, declared for `from_json`. Each is a
# VARIANT, so a field keeps its JSON type (string, integer, null) and a field
# of an unexpected type never spoils the whole line; undeclared fields are
# skipped by the parser.
STATUS_JSON_SCHEMA = T_.StructType([
    T_.StructField("id", T_.VariantType()),
    T_.StructField("text", T_.VariantType()),
    T_.StructField("timestamp_ms", T_.VariantType()),
    T_.StructField("lang", T_.VariantType()),
    T_.StructField("user", T_.VariantType()),
    T_.StructField("limit", T_.VariantType()),
    T_.StructField("delete", T_.VariantType()),
])


def parse_status_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed fields of each status line plus `reason`, the first
    reason the line is not a usable status (null when it is usable).

    Lines are parsed with the declared STATUS_JSON_SCHEMA. Added columns:
    status_id, text, timestamp_ms, status_time, lang, user_id, deleted_id (the
    status that a delete notice names), is_object, reason."""
    value = F.col(value_col)

    def fields(p: Column) -> Column:
        is_object = value.isNotNull() & p.isNotNull()
        text_v = p["text"]
        ts_ok, ts_digits = _digits_or_integer(p["timestamp_ms"], value, '"timestamp_ms"[ \\t\\r\\n]*:')
        id_v = p["id"]
        user_v = F.variant_get(p["user"], "$.id", "variant")
        deleted_v = F.try_variant_get(p["delete"], "$.status.id", "variant")
        text_ok = F.coalesce(_type_of(text_v) == "STRING", F.lit(False))
        reason = (F.when(value.isNull(), "null")
                  .when(~is_object, "malformed")
                  .when(p["limit"].isNotNull(), "limit")
                  .when(p["delete"].isNotNull(), "delete")
                  .when(~text_ok, "no_text")
                  .when(~ts_ok, "bad_timestamp"))
        return F.struct(
            F.coalesce(is_object, F.lit(False)).alias("is_object"),
            F.when(_is_integer(id_v), F.try_variant_get(id_v, "$", "bigint")).alias("status_id"),
            F.when(text_ok, F.try_variant_get(text_v, "$", "string")).alias("text"),
            ts_digits.alias("timestamp_ms"),
            F.try_variant_get(p["lang"], "$", "string").alias("lang"),
            F.when(_is_integer(user_v), F.try_variant_get(user_v, "$", "bigint")).alias("user_id"),
            F.when(_is_integer(deleted_v), F.try_variant_get(deleted_v, "$", "bigint")).alias("deleted_id"),
            reason.alias("reason"))

    # Parsers ignore what follows a complete value. With an empty object behind it, a line
    # is one object exactly if both come back and nothing else.
    both = F.from_json(F.concat(F.lit("["), value, F.lit(",{}]")), T_.ArrayType(STATUS_JSON_SCHEMA), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    line = F.transform(F.array(both), lambda found: F.when(F.size(found) == 2, found[0]))
    out = lines.select(*lines.columns, F.inline(F.transform(line, fields)))
    return out.withColumn("status_time", status_time("timestamp_ms"))


def parse_statuses(lines: DataFrame) -> DataFrame:
    """Rows of lines that parse as JSON objects (notices included), typed."""
    return parse_status_lines(lines).where("is_object").select(
        "feed_offset", "received_at", "status_id", "text", "timestamp_ms", "status_time", "lang",
        "user_id")


def usable_statuses(parsed: DataFrame) -> DataFrame:
    """Parsed lines that are usable statuses."""
    return parsed.where(F.col("reason").isNull())


def rejected_statuses(parsed: DataFrame) -> DataFrame:
    """Parsed lines that are not usable statuses, with their first reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "feed_offset", "received_at", "reason", "value")


def is_tracked(languages: Iterable[str] = config.DEFAULT_LANGUAGES,
               track: Iterable[str] = config.DEFAULT_TRACK) -> Column:
    """A listed language (exact, case-sensitive) and a tracked word as a
    substring of the lower-cased text."""
    return F.coalesce(F.col("lang").isin(list(languages))
                      & T.contains_any(F.lower(F.col("text")), track), F.lit(False))


def track_filter(usable: DataFrame, languages: Iterable[str] = config.DEFAULT_LANGUAGES,
                 track: Iterable[str] = config.DEFAULT_TRACK) -> DataFrame:
    """Usable statuses that pass `is_tracked`."""
    return usable.where(is_tracked(languages, track))


def match_topics(tracked: DataFrame, topics: Iterable[str] = config.TOPIC_PHRASES) -> DataFrame:
    """Add `topics`, the distinct phrases in the lower-cased text (list order),
    keeping only statuses with at least one."""
    return (tracked.withColumn("topics", T.matching_phrases(F.lower(F.col("text")), topics))
            .where(F.size("topics") > 0))


def encode_message(timestamp_ms: Column | str, text: Column | str) -> Column:
    """The queue payload: a JSON array [timestamp_ms, text]."""
    ts = F.col(timestamp_ms) if isinstance(timestamp_ms, str) else timestamp_ms
    tx = F.col(text) if isinstance(text, str) else text
    return F.to_json(F.array(ts.cast("string"), tx))


def status_messages(tracked: DataFrame, topics: Iterable[str] = config.TOPIC_PHRASES) -> DataFrame:
    """One message per tracked status and matched topic phrase.

    Columns: feed_offset, topic, timestamp_ms, text, value (the payload)."""
    return (match_topics(tracked, topics)
            .select("feed_offset", F.explode("topics").alias("topic"), "timestamp_ms", "text",
                    *[c for c in ("received_at", "status_id") if c in tracked.columns])
            .withColumn("value", encode_message("timestamp_ms", "text")))


def deleted_statuses(parsed: DataFrame) -> DataFrame:
    """(status_id, notified_at, lines_removed): one row per status that a delete
    notice names, with its earliest notice and the number of its lines."""
    roles = F.array(F.struct(F.col("deleted_id").alias("status_id"), F.col("received_at").alias("notified_at"),
                             F.lit(0).alias("line")),
                    F.struct("status_id", F.lit(None).cast("timestamp").alias("notified_at"), F.lit(1).alias("line")))
    return (parsed.select(F.explode(roles).alias("r")).select("r.*").where(F.col("status_id").isNotNull())
            .groupBy("status_id").agg(F.min("notified_at").alias("notified_at"), F.sum("line").alias("lines_removed"),
                                      F.count_if(F.col("line") == 0).alias("_notices"))
            .where(F.col("_notices") > 0).drop("_notices"))


def without_statuses(lines: DataFrame, deleted: DataFrame) -> DataFrame:
    """Lines (feed_offset, value and any other columns) except those of the
    status ids in `deleted`. Lines without an id stay; each has a join key of its
    own, so they do not gather in one task."""
    parsed = parse_status_lines(lines.select(F.struct(*lines.columns).alias("_line"), "value"))
    key = F.coalesce(F.col("status_id").cast("string"), F.concat(F.lit("line:"), F.col("_line.feed_offset").cast("string")))
    return parsed.withColumn("_key", key).join(
        deleted.select(F.col("status_id").cast("string").alias("_key")), "_key", "left_anti").select("_line.*")


# ---------------------------------------------------------------- messages

def parse_message_values(queue: DataFrame, value_col: str = "value") -> DataFrame:
    """Add `reason` (null for a valid message), `timestamp_ms` (BIGINT),
    `status_time` and `text` to queue rows.

    A valid value is a JSON array of exactly two elements: a string of ASCII
    digits or a JSON integer, then a string (possibly empty). A valid number beyond
    64 bits, in either form, has no `timestamp_ms`."""
    value = F.col(value_col)
    looks_array = value.rlike("^[ \t\r\n]*\\[")

    def fields(v: Column) -> Column:
        n = F.size(F.try_variant_get(v, "$", "array<variant>"))
        first = F.variant_get(v, "$[0]", "variant")
        second = F.variant_get(v, "$[1]", "variant")
        ts_ok, ts_digits = _digits_or_integer(first, value, r"\A[ \t\r\n]*\[")
        text_ok = F.coalesce(_type_of(second) == "STRING", F.lit(False))
        reason = (F.when(value.isNull(), "null")
                  .when(v.isNull(), "not_json")
                  .when(~looks_array, "not_array")
                  .when(n != 2, "wrong_length")
                  .when(~ts_ok, "bad_timestamp")
                  .when(~text_ok, "bad_text"))
        return F.struct(reason.alias("reason"), ts_digits.try_cast("bigint").alias("timestamp_ms"),
                        F.when(text_ok, F.try_variant_get(second, "$", "string")).alias("text"))

    out = _parse_once(queue, value, fields)
    return out.withColumn("status_time", status_time("timestamp_ms"))


def decode_messages(parsed: DataFrame) -> DataFrame:
    """Valid messages with typed event time and text."""
    return parsed.where(F.col("reason").isNull()).select(
        "msg_offset", "enqueued_at", "timestamp_ms", "status_time", "text")


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Messages that cannot be analysed, with the first reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "msg_offset", "enqueued_at", "reason", "value")
