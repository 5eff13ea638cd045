"""Jobs that rearrange or complete stored tables: resharding, redrives and regional storage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanline.jobs.common import fresh_warehouse
from fanline.operators import delivery as D
from fanline.plans import buckets as B
from fanline.plans import ingest as I
from fanline.plans import maintenance as M
from fanline.plans.redrive import redrive
from fanline.plans.regions import ingest_by_region
from fanline.plans.sinks import TAGGED
from fanline.session import new_writer_id
from fanline.sources import tables as S

#: Where the rows of each source region are stored.
REGION_CATALOGS = {"eu-west": "eu_west", "eu-central": "eu_central", "us-east": "us_east", "ap-south": "ap_south"}


def reshard_keyed_tables(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Store earlier runs' rows, then spread those of the keyed tables over ``n`` tables by record id."""
    wh = fresh_warehouse(spark, "reshard")
    M.load_as_one_commit(wh, S.read_table(spark, data_dir, "landed_rows"))
    tables = B.reshard_keyed_tables(wh, n)
    return wh.read_many(tables, ["id", "name"], with_commit=True).select("dataset", "commit_id", "id", "name")


def redrive_given_up_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the rows given up after ten retries that their sink still lacks; what was appended."""
    wh = fresh_warehouse(spark, "redrive")
    M.load_as_one_commit(wh, S.read_table(spark, data_dir, "landed_rows"))
    rows = D.given_up_rows(S.read_table(spark, data_dir, "insert_errors"), S.messages(spark, data_dir))
    return redrive(wh, rows).select("message_id", F.col("destination_dataset").alias("dataset"), "id", "name", "extra_field")


def regional_catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each message's rows in the warehouse of the region it came from, and read all of them back."""
    warehouses = {region: fresh_warehouse(spark, catalog) for region, catalog in REGION_CATALOGS.items()}
    ingest_by_region(S.messages(spark, data_dir), warehouses, fresh_warehouse(spark, "no_region"), new_writer_id())
    rows = (I.read_fanout(wh, TAGGED).select(F.lit(REGION_CATALOGS[region]).alias("catalog"), "dataset", "id", "name", "extra_field")
            for region, wh in warehouses.items())
    return reduce(DataFrame.unionByName, rows)
