"""Merging rows into tables by id, and spreading keyed tables anew.

A merged table keeps its rows in one commit for each bucket of ids.  The next
merge reads and rewrites only the buckets of the ids that it brings.  Commits
appended in between are folded into their buckets by the next merge.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanline.functions.keys import SHARED_SALT, route_key
from fanline.plans.maintenance import schema_for
from fanline.plans.sinks import KEYED_TEMPLATE, TABLE
from fanline.plans.warehouse import REWRITTEN, WIDE, TableSchema, Warehouse

#: Rows without an id that a merge brought: a commit of their own, which no later merge reads.
WITHOUT_ID = "no-id-"


def bucket_commit(ids: Column, buckets: int) -> Column:
    """Name of the commit that holds an id; rows without one share a bucket."""
    return F.concat(F.lit(f"bucket-{buckets}-"), F.coalesce(F.pmod(F.xxhash64(ids), F.lit(buckets)).cast("string"), F.lit("none")))


def latest_by_id(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per (dataset, id): the newest of ``new``, else the greatest of ``old``; rows without an id are not in it.

    One aggregation with a struct maximum: (is new, publish time, message id,
    name, extra field) orders exactly as the merge rule, NULL lowest, and
    map-side partial aggregation keeps a hot id from landing on one task.
    """
    o = old.select("dataset", "id", F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("ts"),
                                             F.lit(None).cast("string").alias("mid"), "name", "extra_field").alias("k"))
    n = new.select("dataset", "id", F.struct(F.lit(1).alias("src"), F.col("publish_ts").alias("ts"),
                                             F.col("message_id").alias("mid"), "name", "extra_field").alias("k"))
    return (o.unionByName(n).where(F.col("id").isNotNull()).groupBy("dataset", "id").agg(F.max("k").alias("k"))
            .select("dataset", "id", "k.name", "k.extra_field"))


def merge_by_id(wh: Warehouse, new: DataFrame, merge_id: str, buckets: int = 16) -> dict[tuple[str, str], list[str]]:
    """Merge ``new`` (dataset, id, name, extra_field, publish_ts, message_id) into the tables; the commits replaced in each.

    Every row without an id is kept.  Those of ``new`` are stored under
    ``merge_id``, so the same merge run again changes nothing.  ``new`` is read
    twice and should be a stored table.
    """
    brought = defaultdict(set)
    for dataset, bucket in new.where("id IS NOT NULL").select("dataset", bucket_commit(F.col("id"), buckets)).distinct().collect():
        brought[dataset.upper()].add(bucket)
    datasets = {r.dataset.upper() for r in new.select("dataset").distinct().collect()}
    tables = sorted({*wh.tables(TABLE), *((d, TABLE) for d in datasets)})
    wh.create_tables((d, t, schema_for(d)) for d, t in tables)

    stored = {a: [c for c in wh.commits(*a) if not c.startswith(WITHOUT_ID)] for a in tables}
    appended = {a: [c for c in commits if not c.startswith(f"bucket-{buckets}-")] for a, commits in stored.items()}
    for dataset, bucket in (wh.read_stored(appended, WIDE).select("dataset", bucket_commit(F.col("id"), buckets)).distinct().collect()):
        brought[dataset].add(bucket)
    replaced = {a: [c for c in commits if c in appended[a] or c.split(REWRITTEN)[0] in brought[a[0]]] for a, commits in stored.items()}

    old, token = wh.read_stored(replaced, WIDE), REWRITTEN + uuid.uuid4().hex
    bucket = F.concat(bucket_commit(F.col("id"), buckets), F.lit(token))
    new = new.withColumn("dataset", F.upper("dataset"))
    columns = ["dataset", *WIDE.names]
    rows = (latest_by_id(old, new).unionByName(old.where("id IS NULL").select(*columns)).withColumn("placed", bucket)
            .unionByName(new.where("id IS NULL").select(*columns, F.lit(WITHOUT_ID + merge_id).alias("placed"))))
    written = write_by_columns(wh, rows.withColumn("table_name", F.lit(TABLE)), tables)
    wh.exchange_commits([(*a, replaced[a], written[a]) for a in tables if replaced[a] or written[a]])
    return replaced


def write_by_columns(wh: Warehouse, rows: DataFrame, tables: list[tuple[str, str]]) -> dict[tuple[str, str], list[str]]:
    """Write rows to the commit that ``placed`` names, one pass for all tables with equal columns; no reader sees them yet."""
    alike: dict[TableSchema, list[str]] = defaultdict(list)
    for dataset, table in tables:
        alike[wh.columns_of(dataset, table)].append(dataset)
    written = defaultdict(list)
    for schema, datasets in alike.items():
        for dataset, table, commit in wh.write_files(rows.where(F.col("dataset").isin(*datasets)), schema, F.col("placed")).written:
            written[dataset, table].append(commit)
    return written


def reshard_keyed_tables(wh: Warehouse, n: int) -> list[tuple[str, str]]:
    """Spread the rows of the keyed tables over ``n`` of them by record id; the keyed tables there are then.

    Rows keep their commit ids, and only commits with a row in the wrong table
    are rewritten.  One entry in the log moves all rows at once; the tables then
    change over one after the other, each in one catalog call.  If that breaks
    off, the next run first finishes it.
    """
    wh.follow_log()
    old = [(d, t) for d, t in wh.tables(TABLE) if d.startswith(KEYED_TEMPLATE)]
    schema = reduce(TableSchema.changed_to, (wh.columns_of(*a) for a in old), schema_for(KEYED_TEMPLATE))
    rows = wh.read_stored({a: wh.commits(*a) for a in old}, schema)
    key = route_key(F.coalesce(F.col("id").cast("string"), F.lit("")), SHARED_SALT, n)
    rows = rows.withColumn("target", F.concat(F.lit(KEYED_TEMPLATE), key))
    moved = defaultdict(list)
    for dataset, table, commit in rows.where("dataset <> target").select("dataset", "table_name", "commit_id").distinct().collect():
        moved[dataset, table].append(commit)
    tables = sorted({*old, *((f"{KEYED_TEMPLATE}{k}", TABLE) for k in range(1, n + 1))})
    wh.create_tables((*a, schema) for a in tables if a not in old)
    if moved:
        for address in old:
            wh.change_columns(*address, schema)
        rows = wh.read_stored(moved, schema).withColumns({
            "dataset": F.concat(F.lit(KEYED_TEMPLATE), key),
            "placed": F.concat(F.substring_index("commit_id", REWRITTEN, 1), F.lit(REWRITTEN + uuid.uuid4().hex))})
        written = write_by_columns(wh, rows, tables)
        wh.exchange_commits([(*a, moved[a], written[a]) for a in tables if moved[a] or written[a]])
    return tables
