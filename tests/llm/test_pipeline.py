from collections import Counter

import corpus_pipeline
from tastemill.llm.jobs_sql import BENCHMARK_OVERLAP, NEAR_DUPLICATE_GROUPS
from tastemill.llm.tables import read_table
from tastemill.llm.token_files import sort_by_training_order, read_tokens
from tastemill.sources.storage import stage, write_table
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    query,
    table,
    with_clashing_columns,
)


def collect_pipeline_outputs(spark, docs, data_dir):
    outputs = [docs]
    for _, stage_fn in corpus_pipeline.STAGES:
        assert outputs[-1].dtypes == docs.dtypes
        assert set(collect_sorted_rows(outputs[-1])) <= set(collect_sorted_rows(docs))
        outputs.append(stage(stage_fn(spark, outputs[-1], data_dir)))
    return outputs


def ids(docs):
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_stage_transforms_previous_stage_output(spark, medium_dir):
    docs, filtered, deduplicated, decontaminated, mixed, stored = (
        collect_pipeline_outputs(
            spark, read_table(spark, medium_dir, "documents"), medium_dir
        )
    )
    assert (
        docs.count()
        > filtered.count()
        > deduplicated.count()
        > decontaminated.count()
        > docs.count() / 2
    )
    groups = query(NEAR_DUPLICATE_GROUPS, documents=filtered).to_pandas()
    assert ids(deduplicated) == Counter(set(groups.component_id))
    benchmark = read_table(spark, medium_dir, "benchmark")
    overlap = query(
        BENCHMARK_OVERLAP, documents=deduplicated, benchmark=benchmark
    ).to_pandas()
    assert ids(decontaminated) == Counter(overlap.doc_id[~overlap.contaminated])
    assert (
        set(ids(mixed).values()) == {1, 2}
        and ids(mixed).keys() < ids(decontaminated).keys()
    )
    assert ids(stored) == ids(mixed)


def test_token_files_can_be_read_in_training_order(spark, small_dir, tmp_path):
    result = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    training_order = spark.read.parquet(str(tmp_path / "training_order.parquet"))
    rows = sort_by_training_order(
        read_tokens(spark, str(tmp_path / "tokens")), training_order
    ).toPandas()
    assert list(rows.position) == list(range(result.count()))
    assert (
        Counter(rows.doc_id) == ids(result) and (rows.doc_id.diff() == 0).mean() < 0.05
    )


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    write_table(table(spark, "labels", []), str(tmp_path), "labels")
    write_table(table(spark, "benchmark", [(1, "twice")]), str(tmp_path), "benchmark")
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS, [None, *range(1, 10)])
    )
    *_, decontaminated, mixed, stored = collect_pipeline_outputs(
        spark, docs.union(docs), str(tmp_path)
    )
    assert ids(decontaminated) == Counter([3, 5, 8, 9]) <= ids(mixed) == ids(stored)


def test_empty_tables_produce_empty_result(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        write_table(table(spark, name, []), str(tmp_path), name)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
