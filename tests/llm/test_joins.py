import pytest

from tastemill.llm.joins import (
    BROADCAST_VALUES_SETTING,
    join_small_int_column,
    filter_documents,
)
from tastemill.sources.tables import create_small_df
from tests.llm.helpers import disable_broadcast_joins

BOUNDARY_IDS = [
    -(2**63),
    -65,
    -64,
    -1,
    0,
    1,
    31,
    32,
    63,
    64,
    127,
    2**40 + 63,
    2**63 - 1,
]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_small_int_join_matches_ids_and_defaults_to_zero(spark, broadcasts):
    if not broadcasts:
        disable_broadcast_joins(spark)
    values_by_id = {
        doc_id: (index + 1) % 6 for index, doc_id in enumerate(BOUNDARY_IDS)
    }
    lookup_df = create_small_df(
        spark, "doc_id bigint, n bigint", [*values_by_id.items(), (None, 5)]
    )
    ids = [*BOUNDARY_IDS, 63, 62, -2, 5000, None]
    docs = create_small_df(spark, "place int, doc_id bigint", enumerate(ids))
    actual = join_small_int_column(docs, lookup_df, "n", 5).orderBy("place").collect()
    assert [row.n for row in actual] == [values_by_id.get(doc_id, 0) for doc_id in ids]


@pytest.mark.parametrize("kind", ["int", "bigint", "string"])
def test_semi_and_anti_join_results_are_complementary(spark, kind):
    docs = spark.range(200).selectExpr(
        f"CAST(nullif(id, 0) AS {kind}) AS doc_id", "id AS listed"
    )
    ids_df = docs.filter("listed % 3 = 0")
    matched, unmatched = (
        sorted(
            row.listed
            for row in filter_documents(docs, ids_df.union(ids_df), keep).collect()
        )
        for keep in (True, False)
    )
    assert matched == list(range(3, 200, 3)) and sorted(matched + unmatched) == list(
        range(200)
    )


def test_documents_are_not_shuffled_when_id_count_exceeds_broadcast_limit(spark):
    spark.conf.set(BROADCAST_VALUES_SETTING, "1000")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = spark.range(30_000, numPartitions=5)
    docs = docs.selectExpr("id AS doc_id", "spark_partition_id() AS task")
    filtered_df = filter_documents(docs, docs.filter("doc_id % 10 > 0"))
    assert filtered_df.filter("task = spark_partition_id()").count() == 27_000
