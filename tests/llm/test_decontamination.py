import pyarrow.parquet as pq
import pytest

from tastemill.llm import jobs
from tastemill.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tastemill.llm.jobs_sql import BENCHMARK_OVERLAP
from tastemill.llm.tables import read_table
from tastemill.sources.storage import write_table
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    disable_broadcast_joins,
    prose,
    query,
    table,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    (10, "B c, d É"),
    (9, "c d É"),
    (9, "c d É"),
    (3, "Zed!"),
    (4, None),
    (5, "?"),
    (None, "p q"),
]
TEXTS = [
    "é b-C d\nÉ! stays zed",
    "b c",
    "d É x",
    "c d é zeds",
    "p q",
    None,
    "b c d b c d",
]


@pytest.mark.parametrize("max_index_bytes", [10, 10_000])
def test_find_contamination_matches_known_example(spark, max_index_bytes):
    docs = with_clashing_columns(documents(spark, TEXTS))
    benchmark = table(spark, "benchmark", BENCHMARK_ITEMS)
    result_df = find_contamination(docs, benchmark, 3, max_index_bytes)
    assert collect_sorted_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "spans")
    ) == [
        (0, 7, 5, [3, 9, 10], [(3, 11), (19, 22)]),
        (1, 2, 0, [], []),
        (2, 3, 0, [], []),
        (3, 4, 0, [], []),
        (4, 2, 2, [], [(0, 3)]),
        (5, 0, 0, [], []),
        (6, 6, 6, [10], [(0, 11)]),
    ]


def test_removes_only_contaminated_spans_or_documents(spark):
    docs = with_clashing_columns(documents(spark, TEXTS))
    benchmark = table(spark, "benchmark", BENCHMARK_ITEMS)
    redacted_df = remove_contaminated_spans(docs, benchmark, 3)
    assert [row.text for row in redacted_df.collect()] == [
        "é ! stays ",
        *TEXTS[1:4],
        "",
        None,
        "",
    ]
    assert collect_sorted_rows(redacted_df.drop("text")) == collect_sorted_rows(
        docs.drop("text")
    )
    clean_df = docs.filter("doc_id IN (1, 2, 3, 5)")
    assert collect_sorted_rows(
        drop_contaminated(docs.union(docs), benchmark, 3)
    ) == collect_sorted_rows(clean_df.union(clean_df))


@pytest.mark.parametrize("fits", [True, False])
def test_join_fallback_matches_in_memory_index_without_staging_text(
    spark, small_dir, tmp_path, fits
):
    if not fits:
        disable_broadcast_joins(spark)
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    edge_case_df = documents(spark, (EDGE_CASE_TEXTS + TEXTS) * 2, [None] * 99)
    docs = with_clashing_columns(
        read_table(spark, small_dir, "documents").union(edge_case_df)
    )
    extra_items_df = table(
        spark,
        "benchmark",
        [*BENCHMARK_ITEMS, (7, prose(1199, 40)), (8, prose(1199, 12))],
    )
    benchmark = read_table(spark, small_dir, "benchmark").union(extra_items_df)
    joined_df, in_memory_df = (
        find_contamination(docs, benchmark, 10, max_bytes)
        for max_bytes in (1000, 10**6)
    )
    assert (
        collect_sorted_rows(joined_df) == collect_sorted_rows(in_memory_df)
        and joined_df.dtypes == in_memory_df.dtypes
    )
    staged_columns = [
        pq.read_schema(path).names for path in tmp_path.rglob("*.parquet")
    ]
    assert staged_columns and not any(
        {"text", "row"} & set(names) for names in staged_columns
    )


def test_empty_tables(spark):
    docs = documents(spark, TEXTS, [None] * len(TEXTS))
    assert collect_sorted_rows(
        drop_contaminated(docs, table(spark, "benchmark", []))
    ) == collect_sorted_rows(docs)
    assert find_contamination(
        documents(spark, []), table(spark, "benchmark", BENCHMARK_ITEMS)
    ).isEmpty()


def test_job_matches_reference_sql(spark, medium_dir, tmp_path):
    write_table(documents(spark, EDGE_CASE_TEXTS + TEXTS), str(tmp_path), "documents")
    write_table(
        table(spark, "benchmark", [*BENCHMARK_ITEMS, (7, prose(1199, 40))]),
        str(tmp_path),
        "benchmark",
    )
    for data_dir in (medium_dir, str(tmp_path)):
        tables = {
            name: read_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        }
        result_df = jobs.benchmark_overlap(spark, data_dir)
        assert (
            "Exchange" not in get_physical_plan(result_df)
            and not result_df.filter("n_hit > 20").isEmpty()
        )
        assert_same_rows(result_df, query(BENCHMARK_OVERLAP, **tables))
