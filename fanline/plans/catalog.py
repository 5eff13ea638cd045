"""The destination catalog: which table and schema each (sink, destination id) resolves to.

Catalog rows declare fields as (name, type, mode) with warehouse types
INTEGER and STRING; a NULL mode means NULLABLE.  The catalog is validated
before a run, provisioned as tables, and used to fit rows to the schema of
their destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanline.functions import payload as P
from fanline.plans.warehouse import TableSchema, Warehouse

NO_DESTINATION = "no destination"
SCHEMA_CONFLICT = "schema conflict"
BAD_VALUE = "bad value"
KNOWN_TYPES = ("INTEGER", "STRING")


def normalized_fields(fields: F.Column) -> F.Column:
    """Declared fields with NULL modes read as NULLABLE, for comparing declarations."""
    return F.transform(fields, lambda f: F.struct(f["name"].alias("name"), f["type"].alias("type"),
                                                  F.coalesce(f["mode"], F.lit("NULLABLE")).alias("mode")))


def schema_text(fields: F.Column) -> F.Column:
    """'name TYPE, ...' with warehouse types mapped to Spark types."""
    mapped = F.transform(fields, lambda f: F.concat(
        f["name"], F.lit(" "),
        F.when(f["type"] == "INTEGER", F.lit("BIGINT")).when(f["type"] == "STRING", F.lit("STRING"))
         .otherwise(f["type"])))
    return F.array_join(mapped, ", ")


def validate(destinations: DataFrame) -> DataFrame:
    """Repeated entries, conflicting schemas or tables, and dataset case, per (sink, destination)."""
    d = destinations.withColumn("_schema", normalized_fields(F.col("fields")))
    g = d.groupBy("sink", "destination").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("_schema").alias("n_schemas"),
        F.count_distinct(F.struct(F.upper("dataset"), F.col("table_name"))).alias("n_tables"),
        F.max((F.col("dataset") != F.upper("dataset")).cast("int")).alias("_lower"))
    status = (F.when((F.col("n_schemas") > 1) | (F.col("n_tables") > 1), F.lit("conflict"))
              .when(F.col("n_entries") > 1, F.lit("repeated"))
              .when(F.col("_lower") == 1, F.lit("case"))
              .otherwise(F.lit("ok")))
    return g.select("sink", "destination", "n_entries", "n_schemas", "n_tables", status.alias("status"))


def plan_tables(destinations: DataFrame) -> DataFrame:
    """One row per table address with the schema to create, or why not.

    status: 'conflict' when the address's rows declare different schemas,
    'invalid' when a type is unknown or a field name is empty or repeated,
    else 'created'.
    """
    d = (destinations.distinct()
         .select(F.upper("dataset").alias("dataset"), "table_name",
                 F.transform("fields", lambda f: F.struct(f["name"].alias("name"), f["type"].alias("type")))
                  .alias("decl")))
    names = F.transform("decl", lambda f: f["name"])
    bad = (F.exists("decl", lambda f: ~F.coalesce(f["type"].isin(*KNOWN_TYPES), F.lit(False))
                    | F.coalesce(f["name"] == "", F.lit(True)))
           | (F.size(F.array_distinct(names)) != F.size(names)))
    g = (d.withColumn("_bad", bad.cast("int"))
         .groupBy("dataset", "table_name")
         .agg(F.count_distinct("decl").alias("_n"), F.max("_bad").alias("_bad"), F.first("decl").alias("decl")))
    status = (F.when(F.col("_n") > 1, F.lit("conflict")).when(F.col("_bad") == 1, F.lit("invalid"))
              .otherwise(F.lit("created")))
    return g.select("dataset", "table_name",
                    F.when(status == "created", schema_text(F.col("decl"))).alias("schema"),
                    status.alias("status"))


def provision(warehouse: Warehouse, destinations: DataFrame) -> DataFrame:
    """Create every valid declared table (and its database); existing tables keep their rows.

    Only the plan (one row per table address) reaches the driver.
    """
    plan = plan_tables(destinations)
    warehouse.create_tables(
        (row["dataset"], row["table_name"], TableSchema.of(*(part.rsplit(" ", 1) for part in row["schema"].split(", "))))
        for row in plan.where(F.col("status") == "created").collect())
    return plan


def resolve(destinations: DataFrame) -> DataFrame:
    """(sink, destination) -> n distinct catalog rows and, when exactly one, its table and fields."""
    return (destinations.distinct().groupBy("sink", "destination")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.first("dataset").alias("dataset"),
                 F.first("table_name").alias("table_name"), F.first("fields").alias("fields")))


def declared_type(fields: F.Column, name: str) -> F.Column:
    match = F.filter(fields, lambda f: f["name"] == F.lit(name))
    return F.try_element_at(match, F.lit(1))["type"]


def fit_to_catalog(elements: DataFrame, catalog: DataFrame, outputs=("id", "name", "extra_field")) -> DataFrame:
    """Fit each (element, sink, destination) to its destination's declared fields.

    ``elements`` carry message_id, sink, destination and the payload helper
    columns of :func:`fanline.functions.payload.with_parsed`.  Output columns
    are ``outputs`` plus dataset, table_name and reason ('no destination',
    'schema conflict', 'bad value' or NULL).
    """
    j = elements.join(resolve(catalog), ["sink", "destination"], "left")
    cols, errs = {}, []
    for name in outputs:
        t = declared_type(F.col("fields"), name)
        iv, ie = P.integer_field(name)
        sv, se = P.string_field(name)
        cols[name] = F.when(t == "INTEGER", iv.cast("string")).when(t == "STRING", sv)
        errs.append(F.when(t == "INTEGER", ie).when(t == "STRING", se))
    reason = (F.when(F.col("n_rows").isNull(), F.lit(NO_DESTINATION))
              .when(F.col("n_rows") > 1, F.lit(SCHEMA_CONFLICT))
              .when(F.coalesce(*errs).isNotNull() if errs else F.lit(False), F.lit(BAD_VALUE)))
    ok = reason.isNull()
    return j.select("message_id", "sink", F.when(ok, F.col("dataset")).alias("dataset"),
                    F.when(ok, F.col("table_name")).alias("table_name"),
                    *[F.when(ok, c).alias(n) for n, c in cols.items()], reason.alias("reason"))

