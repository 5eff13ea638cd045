"""Jobs over the destination catalog: validate it, provision it, fit rows to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanline.functions import payload as P
from fanline.functions.keys import route_key
from fanline.jobs.common import fresh_warehouse
from fanline.operators import rows as R
from fanline.plans import catalog as C
from fanline.sources import tables as S


def destination_catalog_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.validate(S.read_table(spark, data_dir, "destinations"))


def provision_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create every valid declared table in a fresh warehouse; report the plan."""
    wh = fresh_warehouse(spark, "provision")
    return C.provision(wh, S.read_table(spark, data_dir, "destinations"))


def apply_destination_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each decodable message to the catalog schema of its shared-key destination, per sink."""
    parsed = P.with_parsed(R.distinct_messages(S.messages(spark, data_dir), ["payload"]))
    derr = P.decode_error(F.col("payload"), F.col(P.TEXT), F.col(P.JSON))
    objects = parsed.where(derr.isNull())
    key = route_key(F.col("message_id"))
    both = objects.select("*", key.alias("destination"),
                          F.explode(F.array(F.lit("all"), F.lit("individual"))).alias("sink"))
    fitted = C.fit_to_catalog(both, S.read_table(spark, data_dir, "destinations"))
    return fitted.select("message_id", "sink", "dataset", "table_name", F.col("id").try_cast("bigint").alias("id"),
                         "name", "extra_field", "reason")
