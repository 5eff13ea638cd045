"""Connected components of links, as Spark jobs whose rows never exceed twice the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanline.llm.common import staged


def _hang(edges: DataFrame) -> DataFrame:
    """Link each ``u``'s neighbours ``v`` to the smallest of them; ``edges`` (u, v) may repeat."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u")


def _are_stars(edges: DataFrame) -> bool:
    """Whether each id is either the smaller end of its edges (u, v), or the larger end of a single one."""
    ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("larger")).unionAll(edges.select("v", F.lit(0)))
    of_id = ends.groupBy("id").agg(F.sum("larger").alias("larger"), F.min("larger").alias("least"))
    return of_id.filter("larger > 1 or larger > least").count() == 0


def components(links: DataFrame, passes: int | None = None) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); component is the smallest id that links reach.

    Alternates two steps until only stars are left: larger neighbours move to the
    smallest neighbour, then smaller ones do.  Both keep components whole.
    Links with a null end are ignored.  After ``passes``, if given, it stops early:
    ids of one component are then connected, but a component may still be in parts.
    """
    edges = staged(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    done = 0
    while done != passes and not _are_stars(edges):
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _hang(both).filter("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        near = _hang(larger)
        smaller = near.select("u", F.col("m").alias("v")).unionAll(near.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = staged(smaller.distinct(), "edges")
        done += 1
    found = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return found.unionAll(edges.select("v", "v")).groupBy("id").agg(F.min("component").alias("component"))
