"""Per-message inspection: body decoding details and normalised attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanline.functions import attributes as A
from fanline.functions import payload as P
from fanline.operators import rows as R

DECLARED = ("id", "name", "extra_field")


def _top_level_keys() -> F.Column:
    """Distinct top-level keys of a decodable body (keys keep their case)."""
    return F.array_distinct(F.json_object_keys(F.col(P.TEXT)))


def _unknown(keys: F.Column) -> F.Column:
    return F.array_sort(F.filter(keys, lambda k: ~k.isin(*DECLARED)))


def decode_payload(messages: DataFrame) -> DataFrame:
    """Size, decodability, field count and undeclared fields of each distinct message."""
    parsed = P.with_parsed(R.distinct_messages(messages, ["payload"]))
    derr = P.decode_error(F.col("payload"), F.col(P.TEXT), F.col(P.JSON))
    ok = derr.isNull()
    keys = _top_level_keys()
    return parsed.select(
        "message_id",
        F.octet_length("payload").cast("int").alias("payload_bytes"),
        ok.alias("decodes"),
        F.when(ok, F.size(keys)).cast("int").alias("n_fields"),
        F.when(ok, F.array_join(_unknown(keys), ",")).alias("unknown_fields"))


def unknown_field_report(messages: DataFrame) -> DataFrame:
    """How many distinct messages carry each field the declared schema drops."""
    parsed = P.with_parsed(R.distinct_messages(messages, ["payload"]))
    derr = P.decode_error(F.col("payload"), F.col(P.TEXT), F.col(P.JSON))
    return (parsed.where(derr.isNull())
            .select("message_id", F.explode(_unknown(_top_level_keys())).alias("field"))
            .groupBy("field").agg(F.count(F.lit(1)).alias("n_messages")))


def normalize_attributes(messages: DataFrame) -> DataFrame:
    """Typed attribute columns per distinct message, tolerant of case, blanks and missing maps."""
    ids = R.distinct_messages(messages, ["attributes"])
    attrs = F.col("attributes")
    version = A.clean_attribute(attrs, "schema_version")
    return ids.select(
        "message_id",
        A.clean_attribute(attrs, "device_id").alias("device_id"),
        A.event_type(attrs).alias("event_type"),
        F.when(version.rlike("^[0-9]+$"), version.try_cast("int")).alias("schema_version"),
        A.clean_attribute(attrs, "content_type").alias("content_type"),
        A.clean_attribute(attrs, "source_region").alias("source_region"))
