from __future__ import annotations

from collections import Counter

from odd_documents import SCHEMA, odd_documents, prose

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P


def test_rows_with_null_or_repeated_ids_are_judged_one_by_one(spark, tmp_path):
    # Made up: a text too short to keep, under the id of a sound one.
    docs = odd_documents(spark).unionAll(spark.createDataFrame([(10, "too short", "en", "web", None, None, None)], SCHEMA))
    spark.createDataFrame([(5, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    drawn = P.classify_quality(spark, docs, str(tmp_path))
    assert drawn.columns == docs.columns and 0 < drawn.count() <= docs.count()
    sound = P.apply_quality_rules(spark, docs, str(tmp_path))
    ids = Counter(r.doc_id for r in sound.collect())
    assert (ids[None], ids[5], ids[6], ids[10]) == (1, 2, 1, 1)
    texts = Counter(r.text for r in P.drop_near_duplicates(spark, sound, str(tmp_path)).collect())
    assert texts[prose(1, 200)] == texts[prose(5, 80)] == 1


@pytest.mark.parametrize("value", ["1", "cast(null as bigint)", "'x'"])
def test_a_column_named_like_the_key_changes_nothing(spark, value):
    docs = odd_documents(spark)
    plain, named = (Counter(r.doc_id for r in P.apply_quality_rules(spark, d, "").collect()) for d in (docs, docs.withColumn("Row_Key", F.expr(value))))
    assert plain == named and 0 < sum(plain.values()) < docs.count()


def test_run_packs_what_all_stages_keep(spark, tmp_path):
    odd_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in (1, 5, 10, 11)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = P.run(spark, str(tmp_path)).collect()
    total = {}
    for p in pieces:
        total[p.doc_id] = total.get(p.doc_id, 0) + p.length
    assert total and all(total[p.doc_id] == p.doc_tokens for p in pieces)
    assert not {0, 1, 2, 3, 4} & set(total) and len({5, 6} & set(total)) <= 1
