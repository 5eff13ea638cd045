"""Message envelopes: what an ingestion job reads from a subscription.

An envelope is (message_id, publish_ts, attributes, payload); any table or
stream can be adapted to it with one ``select``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def utc_wall_clock(ts_ntz) -> F.Column:
    """A TIMESTAMP_NTZ read as a UTC wall-clock time, whatever the session time zone."""
    return F.make_timestamp(F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz), F.hour(ts_ntz),
                            F.minute(ts_ntz), F.date_part(F.lit("SECOND"), ts_ntz), F.lit("UTC"))


def events_envelope(events: DataFrame) -> DataFrame:
    """Events as messages: id, publish time (UTC), attributes without NULL values, body bytes."""
    attrs = F.map_filter(
        F.create_map(F.lit("user_id"), F.col("user_id").cast("string"),
                     F.lit("event_type"), F.col("event_type")),
        lambda k, v: v.isNotNull())
    return events.select(
        F.col("event_id").cast("string").alias("message_id"),
        utc_wall_clock(F.col("ts")).alias("publish_ts"),
        attrs.alias("attributes"),
        F.encode(F.col("props"), "UTF-8").alias("payload"))
