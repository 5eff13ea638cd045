"""From raw documents to packed training sequences, in stages that each write a table.

Every stage takes (spark, docs, data_dir), works on all documents its
predecessor kept, and returns those it keeps; the last returns packed pieces.
Verdicts are joined by a key that each stage gives its rows, so documents with
a null or repeated doc_id are judged one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanline.llm import importance, near_duplicates, quality_rules
from fanline.llm.common import staged, table
from fanline.llm.queries import placed


def judged(docs: DataFrame, judge: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps.

    ``judge`` takes the rows and the name of a column that tells them apart,
    and returns that column and ``kept``.  The rows are written with it first,
    so that it never changes, under a name that ``docs`` does not have.
    """
    key = "row_key"
    while key in {c.lower() for c in docs.columns}:
        key += "_"
    keyed = staged(docs.withColumn(key, F.monotonically_increasing_id()), "keyed")
    return keyed.join(judge(keyed, key).filter("kept").select(key), key, "left_semi").select(docs.columns)


def by_key(operator: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, str], DataFrame]:
    """``operator`` with the key in place of doc_id, by which it only tells documents apart."""
    return lambda docs, key: operator(docs.withColumn("doc_id", F.col(key)).drop(key)).withColumnRenamed("doc_id", key)


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that importance resampling towards the labelled good ones draws."""
    labels = table(spark, data_dir, "labels")
    return judged(docs, lambda rows, key: importance.resample(rows, labels, share=importance.SHARE, key=key))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and are no outliers of their language and source."""
    return judged(docs, by_key(quality_rules.reject_outliers))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return judged(docs, by_key(near_duplicates.near_duplicates))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences."""
    return placed(docs)


STAGES = [("quality classifier", classify_quality), ("quality rules", apply_quality_rules),
          ("near duplicates", drop_near_duplicates), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` of a folder through all stages: where each piece of those kept lies in training sequences."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
