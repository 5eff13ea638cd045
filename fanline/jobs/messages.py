"""Per-message jobs: rows, conformance, keys and routing of the distinct messages."""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanline.jobs.common import fresh_warehouse
from fanline.operators import inspect as N
from fanline.operators import rows as R
from fanline.operators import routing as G
from fanline.operators.refusals import Refuses, send
from fanline.plans.ingest import commit_id
from fanline.plans.sinks import CONSOLIDATED, REJECTS_TABLE, TABLE
from fanline.plans.warehouse import REJECTS, WIDE
from fanline.session import new_writer_id
from fanline.sources import tables as S


def _m(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.messages(spark, data_dir)


def build_wide_row(spark, data_dir):
    """The consolidated table's row for every delivered message, duplicates kept."""
    return R.wide_rows(_m(spark, data_dir))


def build_narrow_row(spark, data_dir):
    """The keyed tables' row for every delivered message, duplicates kept."""
    return R.narrow_rows(_m(spark, data_dir))


def conform_to_schema(spark, data_dir):
    return R.conform_to_schema(_m(spark, data_dir))


def split_rejected(spark, data_dir):
    """Accepted and rejected messages with the reason; the rejected side is stored
    in the rejects table once and never retried."""
    wh = fresh_warehouse(spark, "split")
    rejected = (R.quarantine(_m(spark, data_dir))
                .withColumn("dataset", F.lit(CONSOLIDATED)).withColumn("table_name", F.lit(REJECTS_TABLE)))
    wh.write_commit(rejected, REJECTS, commit_id(new_writer_id(), 0))
    return R.split_rejected(_m(spark, data_dir))


def quarantine_bad_messages(spark, data_dir):
    """Store every message whose body can never become a row in the rejects table; read it back."""
    wh = fresh_warehouse(spark, "quarantine")
    wh.create_table(CONSOLIDATED, REJECTS_TABLE, REJECTS)
    bad = (R.quarantine(_m(spark, data_dir))
           .withColumn("dataset", F.lit(CONSOLIDATED)).withColumn("table_name", F.lit(REJECTS_TABLE)))
    wh.write_commit(bad, REJECTS, commit_id(new_writer_id(), 0))
    return (wh.read(CONSOLIDATED, REJECTS_TABLE)
            .select("message_id", "publish_ts", "reason", "payload_bytes", "payload"))


def refuses_long_fields(limit: int) -> Refuses:
    """Stands for a warehouse that refuses a write if any extra_field in it has more than ``limit`` bytes."""
    return lambda rows: pc.any(pc.greater(pc.binary_length(rows["extra_field"]), limit)).as_py() or False


def isolate_refused_rows(spark, data_dir, refuses: Refuses = refuses_long_fields(10_000)):
    """Store every wide row that the warehouse accepts, and set aside those it refuses even alone."""
    wh = fresh_warehouse(spark, "refused")
    fitting = R.decoded_messages(_m(spark, data_dir), (), ("fits", *WIDE.names)).where("fits").select(*WIDE.names)
    sent = send(fitting, refuses).withColumns({
        "dataset": F.lit(CONSOLIDATED), "table_name": F.when(F.col("refused"), F.lit(REJECTS_TABLE)).otherwise(F.lit(TABLE))})
    wh.write_commit(sent, WIDE, commit_id(new_writer_id(), 0))
    return wh.read_many(wh.tables(), WIDE.names).select(F.concat_ws(".", "dataset", "table_name").alias("target"), *WIDE.names)


def decode_payload(spark, data_dir):
    return N.decode_payload(_m(spark, data_dir))


def unknown_field_report(spark, data_dir):
    return N.unknown_field_report(_m(spark, data_dir))


def normalize_attributes(spark, data_dir):
    return N.normalize_attributes(_m(spark, data_dir))


def assign_route_key(spark, data_dir):
    return G.assign_route_key(_m(spark, data_dir))


def fan_out_shared_key(spark, data_dir):
    return G.fan_out_shared_key(_m(spark, data_dir))


def fan_out_independent_keys(spark, data_dir):
    return G.fan_out_independent_keys(_m(spark, data_dir))


def destination_by_key(spark, data_dir):
    return G.destination_by_key(_m(spark, data_dir))


def destination_namespaced(spark, data_dir):
    return G.destination_namespaced(_m(spark, data_dir))


def resolve_fixed_table(spark, data_dir):
    return G.resolve_fixed_table(_m(spark, data_dir))


def resolve_templated_table(spark, data_dir):
    return G.resolve_templated_table(_m(spark, data_dir))


def route_by_device(spark, data_dir):
    return G.route_by_device(_m(spark, data_dir))


def route_by_attribute(spark, data_dir):
    return G.route_by_attribute(_m(spark, data_dir))


def key_agreement_rate(spark, data_dir):
    return G.key_agreement_rate(_m(spark, data_dir))


def route_key_uniformity(spark, data_dir):
    return G.route_key_uniformity(_m(spark, data_dir))


def destination_skew_report(spark, data_dir):
    return G.destination_skew_report(_m(spark, data_dir))


def payload_size_by_destination(spark, data_dir):
    return G.payload_size_by_destination(_m(spark, data_dir))
