"""Sink specs: where each fan-out output goes and with which schema.

A fan-out sends every element to several sinks.  Each sink draws a route
key (its own salt, or one shared with the other sinks), turns it into a
destination id (optionally prefixed so the sinks' ids are disjoint) and
resolves the id to a table, either one fixed table or one per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanline.functions.keys import DEFAULT_KEYS, NARROW_SALT, SHARED_SALT, WIDE_SALT, route_key
from fanline.plans.warehouse import NARROW, WIDE, TableSchema

CONSOLIDATED = "ALL_TEST"
KEYED_TEMPLATE = "INDIVIDUAL_TEST_"
TABLE = "gps_test"
REJECTS_TABLE = "gps_rejects"


@dataclass(frozen=True)
class SinkSpec:
    """One output of a fan-out.

    ``dataset`` set: every destination goes to that one table.  Otherwise
    key ``k`` goes to ``keyed_prefix + k``.  ``prefix`` namespaces the
    destination id and is stripped again to name the keyed table.
    """

    name: str
    schema: TableSchema
    salt: str = SHARED_SALT
    prefix: str = ""
    dataset: str | None = None
    keyed_prefix: str = KEYED_TEMPLATE
    table_name: str = TABLE
    n_keys: int = DEFAULT_KEYS

    def key(self, element_id: Column) -> Column:
        return route_key(element_id, self.salt, self.n_keys)

    def destination(self, key: Column) -> Column:
        return F.concat(F.lit(self.prefix), key) if self.prefix else key

    def dataset_of(self, destination: Column) -> Column:
        if self.dataset is not None:
            return F.lit(self.dataset)
        # substr counts from 1: drop the prefix letters to get the key back.
        key = F.substring(destination, len(self.prefix) + 1, 1 << 20) if self.prefix else destination
        return F.concat(F.lit(self.keyed_prefix), key)

    def route(self, elements: DataFrame, element_id: str) -> DataFrame:
        """Adds route_key, destination, dataset and table_name."""
        return (elements
                .withColumn("route_key", self.key(F.col(element_id)))
                .withColumn("destination", self.destination(F.col("route_key")))
                .withColumn("dataset", self.dataset_of(F.col("destination")))
                .withColumn("table_name", F.lit(self.table_name)))


@dataclass(frozen=True)
class FanOut:
    """A named set of sinks fed from one input.

    A message must fit the consolidated row to reach any sink, unless each
    sink has ``own_fields``: then it takes the fields that it declares from
    the body and rejects messages on its own.
    """

    name: str
    sinks: tuple[SinkSpec, ...]
    own_fields: bool = False

    @property
    def shared_key(self) -> bool:
        return len({s.salt for s in self.sinks}) == 1


# One shared key draw per element, plain destination ids.
TAGGED = FanOut("tagged", (
    SinkSpec("all", WIDE, SHARED_SALT, dataset=CONSOLIDATED),
    SinkSpec("individual", NARROW, SHARED_SALT),
))

# Each branch draws its own key, plain destination ids.
BRANCHED = FanOut("branched", (
    SinkSpec("all", WIDE, WIDE_SALT, dataset=CONSOLIDATED),
    SinkSpec("individual", NARROW, NARROW_SALT),
))

# Independent keys and prefixed, disjoint destination ids (the clock-driven job).
TICKS = FanOut("ticks", (
    SinkSpec("all", WIDE, WIDE_SALT, prefix="a", dataset=CONSOLIDATED),
    SinkSpec("individual", NARROW, NARROW_SALT, prefix="i"),
))
