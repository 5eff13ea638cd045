"""Destination tables: Parquet tables in a catalog, appended to by commits.

Layout.  Every table of a warehouse lives under one root::

    <root>/tables/dataset=<DATASET>/table_name=<table>/commit_id=<commit>/part-*.parquet

so one ``partitionBy("dataset", "table_name", "commit_id")`` write lands
the rows of every destination of a sink in a single pass, however many
destinations there are.  Over each table's folder lies an external catalog
table ``<prefix><dataset>.<table>__commits_<columns>``, partitioned by
``commit_id`` and named after its columns.  Readers use the view
``<prefix><dataset>.<table>`` of it, which shows exactly the declared columns
and can change its commits or columns in one catalog call.

Commits.  A commit is written with dynamic partition overwrite, so writing
the same commit id again replaces its own earlier files instead of adding
a copy.  The catalog tracks partitions, so a commit becomes visible to
readers of the table only when it is registered after its files are
complete; dropping a commit's partition removes it for every reader at once.
Each commit of each table is a folder, which costs more than a few rows do.  So
rows of many earlier commits can be stored as one; each then keeps the id of its
own commit in the hidden column ``ROW_COMMIT``.

Record.  Each step is logged with the tables (:mod:`fanline.plans.table_log`).  A
warehouse that is opened where the catalog knows nothing of them, as in a new
process without a shared catalog, shows its tables as the log says.  Rewrites
leave the files that they replace, so each earlier version can still be read.

Catalog names.  Database names are case-insensitive in Spark, so datasets
are addressed upper-cased.  ``db_prefix`` keeps warehouses that share a
session apart (one per environment or per test run).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanline.plans.table_log import Change, TableLog, Version


class SchemaConflict(ValueError):
    """A table exists with columns other than the ones declared for it."""


@dataclass(frozen=True)
class TableSchema:
    """Ordered (name, Spark SQL type) columns of a destination table."""

    columns: tuple[tuple[str, str], ...]

    @classmethod
    def of(cls, *columns: tuple[str, str]) -> "TableSchema":
        # Field names inside nested types keep their case.
        return cls(tuple((n, t if "<" in t else t.upper()) for n, t in columns))

    @classmethod
    def of_struct(cls, struct: T.StructType) -> "TableSchema":
        return cls.of(*((f.name, f.dataType.simpleString()) for f in struct.fields))

    @classmethod
    def parse(cls, ddl: str) -> "TableSchema":
        return cls.of_struct(T.StructType.fromDDL(ddl))

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"{n} {t}" for n, t in self.columns)

    def quoted(self) -> str:
        return ", ".join(f"{_quote(n)} {t}" for n, t in self.columns)

    def changed_to(self, declared: "TableSchema") -> "TableSchema":
        """These columns with the types and new columns of ``declared``; SchemaConflict if stored values wouldn't fit."""
        wanted = {n.lower(): t for n, t in declared.columns}
        for name, old in self.columns:
            new = wanted.get(name.lower(), old)
            if not same_type(old, new) and not widens(old, new):
                raise SchemaConflict(f"column {name} is {old} and can't become {new}")
        have = {n.lower() for n in self.names}
        return TableSchema(tuple((n, t if same_type(t, new := wanted.get(n.lower(), t)) else new) for n, t in self.columns)
                           + tuple((n, t) for n, t in declared.columns if n.lower() not in have))

    def struct(self) -> T.StructType:
        return T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in self.columns))


WIDE = TableSchema.of(("id", "BIGINT"), ("name", "STRING"), ("extra_field", "STRING"))
NARROW = TableSchema.of(("id", "BIGINT"), ("name", "STRING"))
REJECTS = TableSchema.of(("message_id", "STRING"), ("publish_ts", "TIMESTAMP"),
                         ("reason", "STRING"), ("payload_bytes", "INT"), ("payload", "BINARY"))
REJECTS_BY_SINK = TableSchema.of(*REJECTS.columns, ("sink", "STRING"))


#: In the name of the partitioned table behind a view.
STORED = "__commits_"
#: Between a commit's id and the token of the rewrite that stored it anew.
REWRITTEN = "+"
#: Stored column with the commit that a row belongs to, NULL if it is the one it is stored under.
ROW_COMMIT = "_row_commit"


def same_type(a: str, b: str) -> bool:
    return a.replace(" ", "").lower() == b.replace(" ", "").lower()


def widens(old: str, new: str) -> bool:
    """Whether every value stored as ``old`` can be read as ``new``."""
    if decimal := re.fullmatch(r"DECIMAL\((\d+),\s*(\d+)\)", new.upper()):
        return int(decimal[1]) - int(decimal[2]) >= {"INT": 10, "BIGINT": 20}.get(old, 39)
    return (old, new.upper()) in {("INT", "BIGINT"), ("FLOAT", "DOUBLE")}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """Catalog tables over one root folder, written commit by commit.

    ``new`` says that nothing is stored under ``root`` yet, which saves a look.
    """

    def __init__(self, spark: SparkSession, root: str, db_prefix: str = "", new: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.db_prefix = db_prefix.lower()
        self._databases: set[str] = set()
        self._columns: dict[tuple[str, str], TableSchema] = {}
        self.log = TableLog(spark, f"{self.root}/table_log")
        if not new:
            self._restore()

    # -- names -------------------------------------------------------------
    @property
    def data_root(self) -> str:
        return f"{self.root}/tables"

    def database(self, dataset: str) -> str:
        return (self.db_prefix + dataset).lower()

    def qualified(self, dataset: str, table: str) -> str:
        return f"{_quote(self.database(dataset))}.{_quote(table)}"

    def stored(self, dataset: str, table: str) -> str:
        """The partitioned table that holds the commits behind the view."""
        return self._stored(dataset, table, self.columns_of(dataset, table))

    def _stored(self, dataset: str, table: str, schema: TableSchema) -> str:
        return self.qualified(dataset, f"{table}{STORED}{zlib.crc32(schema.ddl().replace(' ', '').lower().encode()):08x}")

    def location(self, dataset: str, table: str) -> str:
        return f"{self.data_root}/dataset={dataset.upper()}/table_name={table}"

    # -- tables ------------------------------------------------------------
    def exists(self, dataset: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{_quote(self.database(dataset))}.{_quote(table)}")

    def columns_of(self, dataset: str, table: str) -> TableSchema:
        address = self.database(dataset), table
        if address not in self._columns:
            self._columns[address] = TableSchema.of_struct(self.spark.table(self.qualified(dataset, table)).schema)
        return self._columns[address]

    def create_table(self, dataset: str, table: str, schema: TableSchema) -> bool:
        """Create the database and table if missing; True if the table was made.

        An existing table is never replaced.  It may have more (nullable)
        columns than declared; a declared column it lacks, or has with another
        type, raises :class:`SchemaConflict`.
        """
        return self.create_tables([(dataset, table, schema)]) == 1

    def create_tables(self, declared: Iterable[tuple[str, str, TableSchema]]) -> int:
        """Create each missing (dataset, table, schema), all in one logged step; how many were made."""
        declared = list(declared)
        with ThreadPoolExecutor(max_workers=8) as pool:
            made = [x for x, new in zip(declared, pool.map(lambda x: self._create(*x), declared)) if new]
        self.log.append([Change(d.upper(), t, s.quoted()) for d, t, s in made])
        return len(made)

    def _create(self, dataset: str, table: str, schema: TableSchema) -> bool:
        db = self.database(dataset)
        new_database = False
        if db not in self._databases:
            # One catalog call: creating fails only if the database already exists.
            try:
                self.spark.sql(f"CREATE DATABASE {_quote(db)} LOCATION '{self.root}/catalog/{db}'")
                new_database = True
            except AnalysisException:
                new_database = False
            self._databases.add(db)
        # A database made just now holds no tables, so no need to look.
        if not new_database and self.exists(dataset, table):
            found = self.columns_of(dataset, table)
            have = {n.lower(): t for n, t in found.columns}
            # Rows may omit nullable columns the table has (they read as NULL),
            # but every declared column must exist with the declared type.
            if any(not same_type(have.get(n.lower(), ""), t) for n, t in schema.columns):
                raise SchemaConflict(f"{dataset}.{table} has ({found.ddl()}), declared ({schema.ddl()})")
            return False
        self._create_stored(dataset, table, schema)
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.qualified(dataset, table)} AS {self._view(dataset, table, schema)}")
        self._columns[db, table] = schema
        return True

    def _create_stored(self, dataset: str, table: str, schema: TableSchema) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._stored(dataset, table, schema)} "
            f"({schema.quoted()}, {ROW_COMMIT} STRING, commit_id STRING) USING parquet PARTITIONED BY (commit_id) "
            f"LOCATION '{self.location(dataset, table)}'")

    def change_columns(self, dataset: str, table: str, declared: TableSchema) -> bool:
        """Add the columns a table lacks and widen types, as ``declared``; True if anything changed.

        Rows stored earlier keep their values and read as NULL in new columns.
        A type that stored values wouldn't fit raises :class:`SchemaConflict`
        before anything is written.  Readers see the new columns from one
        catalog call on.
        """
        old = self.columns_of(dataset, table)
        new = old.changed_to(declared)
        if new == old:
            return False
        commits, before = self.commits(dataset, table), self.stored(dataset, table)
        self._create_stored(dataset, table, new)
        self._register(dataset, table, new, commits)
        self.log.append([Change(dataset.upper(), table, new.quoted())])
        self.spark.sql(f"ALTER VIEW {self.qualified(dataset, table)} AS {self._view(dataset, table, new)}")
        self._columns[self.database(dataset), table] = new
        self.spark.sql(f"DROP TABLE {before}")
        return True

    def _view(self, dataset: str, table: str, schema: TableSchema, hidden: Sequence[str] = ()) -> str:
        where = f" WHERE commit_id NOT IN ({', '.join(map(repr, hidden))})" if hidden else ""
        return f"SELECT {', '.join(map(_quote, schema.names))} FROM {self._stored(dataset, table, schema)}{where}"

    def show_without(self, dataset: str, table: str, hidden: Sequence[str]) -> None:
        """Let readers of a table see all its commits but ``hidden``, from one catalog call on."""
        view = self._view(dataset, table, self.columns_of(dataset, table), hidden)
        self.spark.sql(f"ALTER VIEW {self.qualified(dataset, table)} AS {view}")

    def tables(self, table_name: str | None = None) -> list[tuple[str, str]]:
        """(dataset, table) of the warehouse's tables (named ``table_name`` if given)."""
        like = f" LIKE '{self.db_prefix}*'" if self.db_prefix else ""
        out = []
        for db in [r[0] for r in self.spark.sql(f"SHOW DATABASES{like}").collect()]:
            if db == "default" or not db.startswith(self.db_prefix):
                continue
            for row in self.spark.sql(f"SHOW TABLES IN {_quote(db)}").collect():
                if not row["isTemporary"] and STORED not in row["tableName"] and (table_name is None or row["tableName"] == table_name):
                    out.append((db[len(self.db_prefix):].upper(), row["tableName"]))
        return sorted(out)

    def _restore(self) -> None:
        """Show the logged tables that the catalog doesn't know, with the commits in force."""
        def show(table: Change) -> None:
            if not self.exists(table.dataset, table.table):
                self._create(table.dataset, table.table, TableSchema.parse(table.columns))
                self.register_commits(table.dataset, table.table, table.added)

        if logged := self.log.current():
            with ThreadPoolExecutor(max_workers=8) as pool:
                list(pool.map(show, logged))

    # -- commits -----------------------------------------------------------
    def write_commit(self, rows: DataFrame, schema: TableSchema, commit_id: str,
                     publish: bool = True, max_records_per_file: int | None = None,
                     balance: bool = True) -> "Commit":
        """Write ``rows`` (declared columns plus dataset, table_name) as one commit.

        One pass writes every destination; writing the same commit id again
        replaces its earlier files.  Tables that received rows are created
        if missing and the commit is logged and registered in each, unless the
        caller does so itself (``publish``).
        """
        observed = self.write_files(rows, schema, F.lit(commit_id), max_records_per_file, balance)
        written = sorted({(d, t) for d, t, _ in observed.written})
        if publish:
            # Catalog calls are small and independent per table: issue them from a
            # few driver threads so a commit to many destinations is not serial.
            with ThreadPoolExecutor(max_workers=8) as pool:
                list(pool.map(lambda a: self._create(*a, schema), written))
                self.log.append([Change(*a, self.columns_of(*a).quoted(), added=[commit_id]) for a in written])
                list(pool.map(lambda a: self.register_commits(*a, [commit_id]), written))
        return Commit(commit_id, tuple(written), observed.n_rows)

    def write_files(self, rows: DataFrame, schema: TableSchema, commit_id: Column,
                    max_records_per_file: int | None = None, balance: bool = True) -> "Observed":
        """Write rows under their commit's folder in their table's, which no reader sees yet."""
        shaped = rows.select(*[F.col(f"`{n}`").cast(t).alias(n) for n, t in schema.columns],
                             *[c for c in rows.columns if c == ROW_COMMIT],
                             F.upper(F.col("dataset")).alias("dataset"), F.col("table_name"), commit_id.alias("commit_id"))
        if balance:
            # Adaptive rebalance on the destination: small destinations share a
            # writer (few files), hot ones are split by size over several.
            shaped = shaped.hint("rebalance", "dataset", "table_name")
        observed = Observed()
        writer = (observed.watch(shaped).write.mode("overwrite")
                  .option("partitionOverwriteMode", "dynamic"))
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
        writer.partitionBy("dataset", "table_name", "commit_id").parquet(self.data_root)
        return observed

    def exchange_commits(self, changes: Sequence[tuple[str, str, Sequence[str], Sequence[str]]]) -> None:
        """Put written commits in the place of others: (dataset, table, old ids, new ids) for each table.

        One entry in the log covers all tables.  Readers of a table see the old
        commits until one catalog call shows them the new ones instead.
        """
        self.log.append([Change(d.upper(), t, self.columns_of(d, t).quoted(), added=new, removed=old) for d, t, old, new in changes])
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(lambda change: self._change_over(*change), changes))

    def _change_over(self, dataset: str, table: str, old: Sequence[str], new: Sequence[str]) -> None:
        self.show_without(dataset, table, new)
        self.register_commits(dataset, table, new)
        self.show_without(dataset, table, old)
        self.unregister_commits(dataset, table, old)
        self.show_without(dataset, table, [])

    def follow_log(self) -> None:
        """Finish steps that were logged but broke off before the catalog showed them in every table."""
        for table in self.log.current():
            shown, in_force = set(self.commits(table.dataset, table.table)), set(table.added)
            if shown != in_force:
                self._change_over(table.dataset, table.table, sorted(shown - in_force), sorted(in_force - shown))
            else:
                self.show_without(table.dataset, table.table, [])

    def register_commits(self, dataset: str, table: str, commit_ids: Sequence[str]) -> None:
        """Make commits whose files are complete visible to readers, in one catalog statement."""
        self._register(dataset, table, self.columns_of(dataset, table), commit_ids)

    def _register(self, dataset: str, table: str, schema: TableSchema, commit_ids: Sequence[str]) -> None:
        if not commit_ids:
            return
        parts = " ".join(f"PARTITION (commit_id = '{c}') LOCATION '{self.location(dataset, table)}/commit_id={c}'"
                         for c in commit_ids)
        self.spark.sql(f"ALTER TABLE {self._stored(dataset, table, schema)} ADD IF NOT EXISTS {parts}")

    def drop_commits(self, dataset: str, table: str, commit_ids: Sequence[str]) -> None:
        """Remove whole commits from a table for good."""
        if commit_ids:
            self.log.append([Change(dataset.upper(), table, self.columns_of(dataset, table).quoted(), removed=commit_ids)])
            self.unregister_commits(dataset, table, commit_ids)

    def unregister_commits(self, dataset: str, table: str, commit_ids: Sequence[str]) -> None:
        """Take commits that the log has removed out of the catalog, in one catalog change."""
        if commit_ids:
            parts = ", ".join(f"PARTITION (commit_id = '{c}')" for c in commit_ids)
            self.spark.sql(f"ALTER TABLE {self.stored(dataset, table)} DROP IF EXISTS {parts}")

    def commits(self, dataset: str, table: str) -> list[str]:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.stored(dataset, table)}").collect()
        return [r[0].split("=", 1)[1] for r in rows]

    # -- reading -----------------------------------------------------------
    def versions(self, dataset: str, table: str) -> list[Version]:
        """What a table held after each append, rewrite or removal, oldest first."""
        return self.log.versions(dataset, table)

    def read_version(self, dataset: str, table: str, version: Version) -> DataFrame:
        """A table's rows as they were after ``version``, from the stored files alone."""
        schema = TableSchema.parse(version.columns).struct()
        if not version.commits:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.location(dataset, table)}/commit_id={c}" for c in version.commits))

    def read(self, dataset: str, table: str, with_commit: bool = False) -> DataFrame:
        """A table's committed rows, with its dataset and table name."""
        df = self.spark.table(self.stored(dataset, table) if with_commit else self.qualified(dataset, table))
        if with_commit:  # a commit written anew is stored under its id and a token
            df = df.withColumn("commit_id", F.coalesce(ROW_COMMIT, F.substring_index("commit_id", REWRITTEN, 1))).drop(ROW_COMMIT)
        cols = [F.lit(dataset.upper()).alias("dataset"), F.lit(table).alias("table_name")]
        return df.select(*cols, *df.columns)

    def read_stored(self, chosen: Mapping[tuple[str, str], Sequence[str]], schema: TableSchema) -> DataFrame:
        """Rows of the chosen commits of each (dataset, table): its address, ``schema``, ``ROW_COMMIT`` and ``commit_id`` as stored."""
        out = self.spark.createDataFrame([], f"dataset string, table_name string, {schema.quoted()}, {ROW_COMMIT} string, commit_id string")
        for (dataset, table), commits in chosen.items():
            if commits:
                have = {n.lower() for n in self.columns_of(dataset, table).names}
                rows = self.spark.table(self.stored(dataset, table)).where(F.col("commit_id").isin(*commits))
                out = out.unionByName(rows.select(
                    F.lit(dataset.upper()).alias("dataset"), F.lit(table).alias("table_name"), "commit_id", ROW_COMMIT,
                    *((F.col(_quote(n)) if n.lower() in have else F.lit(None)).cast(t).alias(n) for n, t in schema.columns)))
        return out

    def read_many(self, addresses: Iterable[tuple[str, str]], columns: Sequence[str],
                  with_commit: bool = False) -> DataFrame:
        """Union of tables, projected onto ``columns`` (NULL where a table lacks one)."""
        frames = []
        for dataset, table in addresses:
            df = self.read(dataset, table, with_commit)
            have = set(df.columns)
            wanted = ["dataset", "table_name", *columns] + (["commit_id"] if with_commit else [])
            frames.append(df.select(*[F.col(c) if c in have else F.lit(None).alias(c) for c in wanted]))
        if not frames:
            fields = {"id": "bigint"}
            names = ["dataset", "table_name", *columns] + (["commit_id"] if with_commit else [])
            return self.spark.createDataFrame([], ", ".join(f"{c} {fields.get(c, 'string')}" for c in names))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


@dataclass(frozen=True)
class Commit:
    """What one commit wrote: its id, the tables that got rows, the row count."""

    commit_id: str
    tables: tuple[tuple[str, str], ...]
    n_rows: int


class Observed:
    """Collects where a write puts its rows, and their number, while it runs."""

    def __init__(self):
        self._obs = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        return df.observe(self._obs, F.collect_set(F.struct("dataset", "table_name", "commit_id")).alias("written"),
                          F.count(F.lit(1)).alias("n_rows"))

    @property
    def written(self) -> list[tuple[str, str, str]]:
        """(dataset, table, commit) of all rows."""
        return sorted(map(tuple, self._obs.get.get("written") or []))

    @property
    def n_rows(self) -> int:
        return int(self._obs.get.get("n_rows") or 0)
