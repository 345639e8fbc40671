"""Physical plans have the shape the operators are designed for."""

from __future__ import annotations

import re

from tessera.plans import catalog


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_ranking_stays_in_the_jvm_with_a_top_k(spark, tables_dir):
    plan = plan_of(catalog.earnings_per_minute(spark, tables_dir))
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<value:string>" in plan
    assert "CartesianProduct" not in plan


def test_distinct_drivers_first_shuffle_is_keyed_by_pair(spark, tables_dir):
    plan = plan_of(catalog.distinct_drivers_all_medallions(spark, tables_dir))
    assert "hashpartitioning(medallion" in plan and "driver_id" in plan


def test_vocabulary_is_broadcast(spark, tables_dir):
    plan = plan_of(catalog.encode_tokens(spark, tables_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_nearest_documents_limits_groups_inside_tasks(spark, tables_dir):
    plan = plan_of(catalog.nearest_documents(spark, tables_dir))
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan


def test_points_read_only_the_line(spark, tables_dir):
    plan = plan_of(catalog.fit_line(spark, tables_dir))
    assert "ReadSchema: struct<value:string>" in plan
    assert "Generate inline" in plan


def test_index_shuffles_the_counts_by_document_only(spark):
    from tessera.operators.search import index_from_counts
    counts = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "x", 1)], "doc_id string, term string, n long")
    n_docs = spark.createDataFrame([(2,)], "n_docs long")
    plan = plan_of(index_from_counts(counts, n_docs).weights)
    assert "hashpartitioning(doc_id" in plan and not re.search(r"hashpartitioning\(doc_id#\d+, pos", plan)
