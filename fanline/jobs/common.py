"""Helpers shared by the runnable jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanline.plans.sinks import FanOut
from fanline.plans.warehouse import Warehouse
from fanline.session import run_dir


def fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """An empty warehouse in a new folder of the shared checkpoint area.

    Its catalog databases carry a prefix of their own, so runs that share a
    session never see each other's tables.
    """
    tag = uuid.uuid4().hex[:8]
    return Warehouse(spark, run_dir(spark, name), db_prefix=f"w{tag}_", new=True)


def standard_tables(fanout: FanOut, include_unrouted: bool = True) -> list[tuple[str, object, str]]:
    """(dataset, schema, table) the fan-out can reach, plus the never-routed key 0 table."""
    out = []
    for sink in fanout.sinks:
        if sink.dataset is not None:
            out.append((sink.dataset, sink.schema, sink.table_name))
        else:
            first = 0 if include_unrouted else 1
            out += [(f"{sink.keyed_prefix}{k}", sink.schema, sink.table_name)
                    for k in range(first, sink.n_keys + 1)]
    return out


def provision(warehouse: Warehouse, fanout: FanOut, include_unrouted: bool = True) -> list[tuple[str, str]]:
    """Create the fan-out's databases and empty tables before ingestion."""
    declared = [(d, t, schema) for d, schema, t in standard_tables(fanout, include_unrouted)]
    warehouse.create_tables(declared)
    return [(d, t) for d, t, _ in declared]


def count_tables(warehouse: Warehouse, addresses: list[tuple[str, str]]) -> DataFrame:
    """Rows each table holds now, 0 for tables nobody wrote to."""
    spark = warehouse.spark
    listed = spark.createDataFrame([(d.upper(), t) for d, t in addresses], "dataset string, table_name string")
    if not addresses:
        return listed.withColumn("n_rows", F.lit(0).cast("bigint"))
    counted = (warehouse.read_many(addresses, []).groupBy("dataset", "table_name")
               .agg(F.count(F.lit(1)).alias("n_rows")))
    return (listed.join(counted, ["dataset", "table_name"], "left")
            .select("dataset", "table_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))

