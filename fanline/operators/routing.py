"""Route keys, destination ids and table addresses for each element."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanline.functions import attributes as A
from fanline.functions.keys import (DEVICE_SALT, NARROW_SALT, SHARED_SALT, WIDE_SALT, key_number,
                                    route_key)
from fanline.operators import rows as R
from fanline.plans.sinks import BRANCHED, CONSOLIDATED, KEYED_TEMPLATE, TABLE, TAGGED, TICKS

NO_DESTINATION = "no destination"


def assign_route_key(messages: DataFrame, salt: str = SHARED_SALT, n: int = 10) -> DataFrame:
    """(message_id, route_key) per distinct message."""
    return (messages.select("message_id").distinct()
            .select("message_id", route_key(F.col("message_id"), salt, n).alias("route_key")))


def fan_out_shared_key(messages: DataFrame) -> DataFrame:
    """One pass, two named outputs per message ('wide', 'narrow') with the same key.

    The distinct messages are decoded once; ``explode`` of a two-element
    array emits both outputs from the same row, so the input is read once.
    """
    wide, narrow = TAGGED.sinks
    elements = R.decoded(R.distinct_messages(messages))
    key = wide.key(F.col("message_id"))
    outputs = F.array(
        F.struct(F.lit("wide").alias("output"), F.col("extra_field").alias("extra_field")),
        F.struct(F.lit("narrow").alias("output"), F.lit(None).cast("string").alias("extra_field")))
    return (elements.select("message_id", key.alias("route_key"), "id", "name",
                            F.explode(outputs).alias("o"))
            .select("message_id", "o.output", "route_key", "id", "name", "o.extra_field"))


def fan_out_independent_keys(messages: DataFrame) -> DataFrame:
    """Each branch keys every distinct message with its own salt."""
    wide, narrow = BRANCHED.sinks
    ids = messages.select("message_id").distinct()
    return ids.select("message_id", wide.key(F.col("message_id")).alias("wide_key"),
                      narrow.key(F.col("message_id")).alias("narrow_key"))


def _two_sinks(ids: DataFrame, columns) -> DataFrame:
    return ids.select("message_id", F.explode(F.array(*columns)).alias("s")).select("message_id", "s.*")


def destination_by_key(messages: DataFrame) -> DataFrame:
    """Both sinks use the shared key itself as destination id."""
    ids = messages.select("message_id").distinct()
    key = route_key(F.col("message_id"), SHARED_SALT)
    return _two_sinks(ids, [F.struct(F.lit(s).alias("sink"), key.alias("destination"))
                            for s in ("all", "individual")])


def destination_namespaced(messages: DataFrame) -> DataFrame:
    """Prefixed, disjoint destination ids per sink; the prefix is stripped to name the table."""
    ids = messages.select("message_id").distinct()
    cols = []
    for sink in TICKS.sinks:
        dest = sink.destination(sink.key(F.col("message_id")))
        cols.append(F.struct(F.lit(sink.name).alias("sink"), dest.alias("destination"),
                             sink.dataset_of(dest).alias("dataset")))
    return _two_sinks(ids, cols)


def resolve_fixed_table(messages: DataFrame) -> DataFrame:
    ids = messages.select("message_id").distinct()
    return ids.select("message_id", route_key(F.col("message_id")).alias("destination"),
                      F.lit(CONSOLIDATED).alias("dataset"), F.lit(TABLE).alias("table_name"))


def resolve_templated_table(messages: DataFrame) -> DataFrame:
    ids = messages.select("message_id").distinct()
    dest = route_key(F.col("message_id"))
    return ids.select("message_id", dest.alias("destination"),
                      F.concat(F.lit(KEYED_TEMPLATE), dest).alias("dataset"), F.lit(TABLE).alias("table_name"))


def route_by_device(messages: DataFrame) -> DataFrame:
    """Key by tracker (ordering_key) so a tracker's rows stay in one table."""
    ids = R.distinct_messages(messages, ["ordering_key"])
    k = key_number(F.col("ordering_key"), DEVICE_SALT)
    return ids.select("message_id", "ordering_key",
                      F.when(F.col("ordering_key").isNotNull(),
                             F.concat(F.lit(KEYED_TEMPLATE), k.cast("string"))).alias("dataset"),
                      F.when(F.col("ordering_key").isNull(), F.lit(NO_DESTINATION)).alias("reason"))


def route_by_attribute(messages: DataFrame) -> DataFrame:
    """One table per event type (attribute), rejecting bad bodies and missing types."""
    from fanline.functions import payload as P
    elements = P.decode_fields(R.distinct_messages(messages), "payload",
                               (("id", "INTEGER"), ("name", "STRING")))
    et = A.event_type(F.col("attributes"))
    reason = (F.when(F.col("reason").isNotNull(), F.lit("bad payload"))
              .when(et.isNull(), F.lit(NO_DESTINATION)))
    ok = reason.isNull()
    return elements.select(
        "message_id",
        F.when(ok, F.concat(F.lit("EVENT_"), F.upper(et))).alias("dataset"),
        F.when(ok, F.lit(TABLE)).alias("table_name"),
        F.when(ok, F.col("id")).alias("id"), F.when(ok, F.col("name")).alias("name"),
        reason.alias("reason"))


def key_agreement_rate(messages: DataFrame) -> DataFrame:
    """Share of messages whose two independent branch keys agree."""
    ids = messages.select("message_id").distinct()
    agree = (key_number(F.col("message_id"), WIDE_SALT) == key_number(F.col("message_id"), NARROW_SALT))
    return ids.agg(F.count(F.lit(1)).alias("n_elements"),
                   F.count(F.when(agree, 1)).alias("n_agree")).select(
        "n_elements", "n_agree",
        F.when(F.col("n_elements") > 0, F.col("n_agree") / F.col("n_elements")).alias("agree_share"))


def route_key_uniformity(messages: DataFrame, salts=(SHARED_SALT, WIDE_SALT, NARROW_SALT), n: int = 10) -> DataFrame:
    """Chi-square and largest share of each salted key over the n destinations.

    One aggregation: per salt, the ten bucket counts come out as one array.
    """
    ids = messages.select("message_id").distinct()
    per_salt = []
    for salt in salts:
        k = key_number(F.col("message_id"), salt, n)
        counts = [F.count(F.when(k == i, 1)).alias(f"c{i}") for i in range(1, n + 1)]
        per_salt.append((salt, counts))
    aggs = [c.alias(f"{salt}_{i}") for salt, cs in per_salt for i, c in enumerate(cs, 1)]
    totals = ids.agg(F.count(F.lit(1)).alias("n"), *aggs)
    rows = []
    for salt, _ in per_salt:
        cs = [F.col(f"{salt}_{i}") for i in range(1, n + 1)]
        e = F.col("n") / F.lit(n)
        chi = sum(((c - e) * (c - e) / e) for c in cs)
        rows.append(F.struct(F.lit(salt).alias("salt"), F.col("n").alias("n"),
                             F.when(F.col("n") > 0, chi).alias("chi_square"),
                             F.when(F.col("n") > 0, F.greatest(*cs) / F.col("n")).alias("max_share")))
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def destination_skew_report(messages: DataFrame) -> DataFrame:
    """Load per keyed table under hash routing and under device routing."""
    ids = R.distinct_messages(messages, ["ordering_key"])
    routed = ids.select(F.explode(F.array(
        F.struct(F.lit("hash").alias("routing"), key_number(F.col("message_id"), SHARED_SALT).alias("k")),
        F.struct(F.lit("device").alias("routing"),
                 F.when(F.col("ordering_key").isNotNull(), key_number(F.col("ordering_key"), DEVICE_SALT)).alias("k")),
    )).alias("r")).select("r.*").where(F.col("k").isNotNull())
    counts = routed.groupBy("routing", "k").agg(F.count(F.lit(1)).alias("n_rows"))
    from pyspark.sql import Window
    total = F.sum("n_rows").over(Window.partitionBy("routing"))
    return counts.select("routing", F.concat(F.lit(KEYED_TEMPLATE), F.col("k").cast("string")).alias("dataset"),
                         "n_rows", (F.col("n_rows") / total).alias("share"),
                         (F.col("n_rows") / (total / F.lit(10))).alias("vs_mean"))


def payload_size_by_destination(messages: DataFrame) -> DataFrame:
    """Messages and body bytes per keyed destination under the shared key."""
    # Sizes are taken before the de-duplicating shuffle so bodies never move.
    ids = R.distinct_messages(messages.select("message_id", "delivery_attempt",
                                              F.octet_length("payload").alias("b")), ["b"])
    return (ids.select(F.concat(F.lit(KEYED_TEMPLATE), route_key(F.col("message_id"))).alias("dataset"), "b")
            .groupBy("dataset").agg(F.count(F.lit(1)).alias("n_messages"),
                                    F.sum("b").cast("bigint").alias("total_bytes"),
                                    F.max("b").cast("bigint").alias("max_bytes"),
                                    F.count(F.when(F.col("b") == 0, 1)).alias("n_empty")))


def spread_by_load(rows: DataFrame, rows_per_writer: int) -> DataFrame:
    """Routed rows dealt to writers, as many for each table as its number of rows needs.

    ``rows`` are read twice, so they should be stored.  Each writer gets rows of
    all input partitions in turn, which keeps the writers of a table even.
    """
    address = ["dataset", "table_name"]
    writers = rows.groupBy(address).agg(F.ceil(F.count(F.lit(1)) / rows_per_writer).alias("writers"))
    dealt = rows.join(writers, address).withColumn("writer", F.pmod(F.monotonically_increasing_id(), F.col("writers")))
    n = int(writers.agg(F.sum("writers")).first()[0] or 1)
    return dealt.repartition(n, *address, "writer").drop("writer", "writers")
