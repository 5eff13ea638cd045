"""Shaping elements into the rows the destination tables declare."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanline.functions import payload as P

UNDECODABLE = "undecodable"
ROUTING_COLUMNS = ("route_key", "destination", "dataset", "table_name", "output", "sink")


LAST_ATTEMPT = 2**31 - 1


def _first_with(messages: DataFrame, lacking: F.Column) -> F.Column:
    """Order of deliveries: those that have a value, then by attempt.  One number, so that rows of fixed width need no sort."""
    attempt = (F.coalesce(F.col("delivery_attempt"), F.lit(LAST_ATTEMPT))
               if "delivery_attempt" in messages.columns else F.lit(0))
    return attempt.cast("bigint") + F.when(lacking, F.lit(1 << 33)).otherwise(F.lit(0))


def distinct_messages(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per message_id: redeliveries and exact repeats collapse.

    Only rows equal in (message_id, delivery_attempt) are guaranteed to be
    copies, so each column takes the value of the earliest delivery that
    has one (non-NULL first, then lowest delivery_attempt).  The choice
    depends on the rows alone, never on partitioning or arrival, so a
    replayed batch picks the same values.  One aggregation, combined
    map-side, however many deliveries a message has.
    """
    cols = [c for c in (columns or messages.columns) if c != "message_id"]
    picks = [F.min_by(F.col(c), _first_with(messages, F.col(c).isNull())).alias(c) for c in cols]
    if not picks:
        return messages.select("message_id").distinct()
    return messages.groupBy("message_id").agg(*picks)


def decoded(messages: DataFrame, fields=P.WIDE_FIELDS) -> DataFrame:
    """Messages with ``reason``, ``payload_bytes`` and the declared fields decoded."""
    return P.decode_fields(messages, "payload", fields)


def decoded_messages(messages: DataFrame, columns: Sequence[str] = ("publish_ts",), wanted: Sequence[str] = ("fits",),
                     fields=P.WIDE_FIELDS) -> DataFrame:
    """Distinct messages with ``columns`` and what is ``wanted`` of their decoded bodies.

    That is declared fields, ``reason``, ``payload_bytes``, ``fits`` (no reason) or
    ``payload`` (left only of bodies that don't fit).  Equals decoding the distinct
    messages, but each delivery is decoded where it is read, so bodies are
    neither sorted nor shuffled.
    """
    rows = decoded(messages, fields).withColumns({
        "fits": F.col("reason").isNull(), "payload": F.when(F.col("reason").isNotNull(), F.col("payload")), "_empty": F.col("payload").isNull()})
    return distinct_decoded(rows, columns, wanted)


def distinct_decoded(rows: DataFrame, columns: Sequence[str], wanted: Sequence[str]) -> DataFrame:
    """One row per message of decoded deliveries: ``wanted`` comes from the first that isn't ``_empty``."""
    return rows.groupBy("message_id").agg(
        *(F.min_by(c, _first_with(rows, F.col(c).isNull())).alias(c) for c in columns),
        *(F.min_by(c, _first_with(rows, F.col("_empty"))).alias(c) for c in wanted))


def wide_rows(messages: DataFrame) -> DataFrame:
    """(message_id, id, name, extra_field) per row; all NULL when the body does not fit."""
    return decoded(messages).select("message_id", "id", "name", "extra_field")


def narrow_rows(messages: DataFrame) -> DataFrame:
    """(message_id, id, name) per row.  A body fits only if extra_field fits too."""
    return decoded(messages).select("message_id", "id", "name")


def strip_routing(rows: DataFrame) -> DataFrame:
    """Drop routing columns so only the declared row is stored."""
    return rows.drop(*[c for c in ROUTING_COLUMNS if c in rows.columns])


def coarse_reason(reason_col: str = "reason") -> F.Column:
    """Decoding failures collapse into 'undecodable'; field failures keep their name."""
    r = F.col(reason_col)
    return F.when(r.isin(*P.DECODE_REASONS), F.lit(UNDECODABLE)).otherwise(r)


def conform_to_schema(messages: DataFrame) -> DataFrame:
    """Fit each distinct message's body to the wide schema, with the first failure."""
    return (decoded(distinct_messages(messages))
            .select("message_id", "id", "name", "extra_field", coarse_reason().alias("reason")))


def split_rejected(messages: DataFrame, accepted: str = "ALL_TEST.gps_test",
                   rejected: str = "ALL_TEST.gps_rejects") -> DataFrame:
    """Tag each distinct message with the table it can go to, and why not when rejected."""
    out = (P.decode_fields(distinct_messages(messages), "payload", P.WIDE_FIELDS, keep_helpers=True)
           .withColumn("id_text", P.field_text("id")))
    return out.select(
        "message_id",
        F.when(F.col("reason").isNull(), F.lit(accepted)).otherwise(F.lit(rejected)).alias("target"),
        coarse_reason().alias("reason"),
        F.when(F.col("decode_error").isNull(), F.col("id_text")).alias("id_text"),
        "id")


def quarantine(messages: DataFrame) -> DataFrame:
    """Distinct messages whose body can never become a row, with the first reason."""
    return (decoded_messages(messages, wanted=("reason", "payload_bytes", "payload"))
            .where(F.col("reason").isNotNull())
            .select("message_id", "publish_ts", "reason", "payload_bytes", "payload"))
