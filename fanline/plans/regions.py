"""Ingestion of data that must stay in its region: a warehouse for each."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanline.functions.attributes import clean_attribute
from fanline.operators import rows as R
from fanline.plans import ingest as I
from fanline.plans.sinks import TAGGED
from fanline.plans.warehouse import Warehouse

NO_REGION = "no catalog for its region"


def region_of(messages: DataFrame) -> DataFrame:
    """(message_id, region): the region that the earliest delivery with one names."""
    region = F.lower(clean_attribute(F.col("attributes"), "source_region"))
    return R.distinct_messages(messages.select("message_id", "delivery_attempt", region.alias("region")), ["region"])


def ingest_by_region(messages: DataFrame, warehouses: Mapping[str, Warehouse], unplaced: Warehouse, writer_id: str) -> None:
    """Write each message's rows to the warehouse of its region, as one commit in each.

    A body that can't become a row goes to the rejects table of its own region.
    Messages of other regions, or none, go to that of ``unplaced``, with the
    reason but without their body.
    """
    elements = I.message_elements(messages).join(region_of(messages), "message_id", "left")
    elements = elements.withColumn("placed", F.coalesce(F.col("region").isin(*warehouses), F.lit(False)))
    staged = f"{unplaced.root}/staging/{writer_id}"
    shown = F.col("placed")
    (elements.withColumns({c: F.when(shown, F.col(c)) for c in ("payload", "id", "name", "extra_field")})
     .withColumn("reason", F.when(shown, F.col("reason")).otherwise(F.lit(NO_REGION))).write.parquet(staged))
    elements = unplaced.spark.read.parquet(staged)
    for region, warehouse in warehouses.items():
        I.ingest_commit(warehouse, elements.where(F.col("region") == region), TAGGED, "message_id", writer_id, 0, persist=False)
    I.ingest_commit(unplaced, elements.where(~F.col("placed")), TAGGED, "message_id", writer_id, 0, persist=False)
