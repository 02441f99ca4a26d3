from collections import Counter, deque

import pytest
from pyspark.sql.functions import explode, isnull, lit, struct, xxhash64

from tastemill.functions.draws import random_key
from tastemill.llm import jobs
from tastemill.llm.mixing import SourceMixer
from tastemill.sources.tables import create_small_df
from tests.helpers import read_pandas, collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    disable_broadcast_joins,
    table,
    with_clashing_columns,
    words_of,
)

SOURCE_WEIGHTS = {"hot": 1.0, "mid": 3.0, "tiny": 2.0, None: 1.0, "unwanted": 0.0}


def compute_expected_targets(capacities, weights, budget):
    """Allocate the budget by weight, redistributing any excess until no source exceeds capacity."""
    targets, remaining = {}, dict(weights)
    while remaining:
        shares = {
            s: (budget - sum(targets.values())) * w / sum(remaining.values())
            for s, w in remaining.items()
        }
        capped = {
            source: capacities[source]
            for source in remaining
            if shares[source] > capacities[source]
        }
        targets |= capped or shares
        remaining = {
            source: weight
            for source, weight in remaining.items()
            if source not in targets
        }
    return targets


def corpus(spark):
    sources = (
        ["hot"] * 900 + ["mid"] * 400 + ["tiny"] * 10 + [None] * 200 + ["unwanted"] * 50
    )
    return table(
        spark,
        "documents",
        [(i, "a " * (i % 9), "en", s, 0) for i, s in enumerate(sources)],
    )


def mix_sources(docs, seed=0):
    weights_df = create_small_df(
        docs.sparkSession, "source string, weight double", SOURCE_WEIGHTS.items()
    )
    return SourceMixer(docs).mix(weights_df, budget=4000, max_epochs=2, seed=seed)


def test_schedule_follows_weighted_fair_queuing_within_budget(spark):
    disable_broadcast_joins(spark)
    mix = mix_sources(corpus(spark))
    scheduled_sizes, finish_times = Counter(), []
    for entry in mix.schedule.filter("size > 0").orderBy("start").collect():
        assert entry.start == scheduled_sizes.total()
        scheduled_sizes[entry.source] += entry.size
        assert entry.finish == pytest.approx(
            scheduled_sizes[entry.source] / SOURCE_WEIGHTS[entry.source]
        )
        finish_times.append(entry.finish)
    assert (
        finish_times == sorted(finish_times)
        and 4000 - 8 < scheduled_sizes.total() <= 4000
    )

    rows = mix.documents.collect()
    capacities = {row.source: 2 * row.source_size for row in rows}
    targets = compute_expected_targets(
        capacities, {s: w for s, w in SOURCE_WEIGHTS.items() if w}, 4000
    )
    targets["unwanted"] = 0
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(
        abs(scheduled_sizes[source] - target) <= 16
        for source, target in targets.items()
    )
    copy_counts = {
        source: {row.copies for row in rows if row.source == source}
        for source in SOURCE_WEIGHTS
    }
    assert copy_counts == {
        "hot": {0, 1},
        "mid": {1, 2},
        "tiny": {2},
        None: {0, 1},
        "unwanted": {0},
    }


def test_training_order_matches_sequential_queue_simulation(spark):
    docs = corpus(spark).filter("text != ''")
    key = struct(xxhash64("source", isnull("source")), "doc_id")
    epochs_df = docs.withColumn("epoch", explode(lit([0, 1])))
    queues = {source: deque() for source, weight in SOURCE_WEIGHTS.items() if weight}
    for row in epochs_df.orderBy("epoch", random_key(0, "mix", key, "epoch")).collect():
        queues.get(row.source, []).append(
            (row.doc_id, row.epoch, len(row.text.split()))
        )

    def get_priority(source):
        finish_time = (scheduled_sizes[source] + queues[source][0][2]) / SOURCE_WEIGHTS[
            source
        ]
        return finish_time, source or ""

    scheduled_sizes, expected = Counter(), []
    while scheduled_sizes.total() <= 4000:
        source = min(filter(queues.get, queues), key=get_priority)
        doc_id, epoch, size = queues[source].popleft()
        scheduled_sizes[source] += size
        expected.append((len(expected), doc_id, source, epoch))
    assert collect_sorted_rows(mix_sources(docs).training_order()) == expected[:-1]


def test_mix_is_deterministic_per_seed_and_preserves_rows(spark):
    docs = with_clashing_columns(corpus(spark))
    mix = mix_sources(docs)
    assert collect_sorted_rows(mix.schedule) == collect_sorted_rows(
        mix_sources(docs.repartition(5)).schedule
    )
    assert collect_sorted_rows(mix.schedule) != collect_sorted_rows(
        mix_sources(docs, seed=1).schedule
    )
    assert collect_sorted_rows(mix.apply(docs)) == collect_sorted_rows(
        docs.join(mix.schedule.select("doc_id"), "doc_id")
    )


def test_preserves_all_rows_with_skewed_doc_id(spark):
    disable_broadcast_joins(spark)
    docs = documents(spark, ["a b"] * 3000, [None] * 2000 + list(range(1000)))
    weights_df = create_small_df(spark, "source string, weight int", [(None, 1)])
    assert collect_sorted_rows(
        SourceMixer(docs).mix(weights_df, 6000).apply(docs)
    ) == collect_sorted_rows(docs)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = documents(spark, EDGE_CASE_TEXTS, [None, 0, 1, 2, 3, 4, 5, 5, 6, 7])
    mixer = SourceMixer(docs)
    weights_df = create_small_df(spark, "source string, weight int", [(None, 1)])
    assert mixer.total_size == sum(len(words_of(text)) for text in EDGE_CASE_TEXTS)
    assert collect_sorted_rows(
        mixer.mix(weights_df, mixer.total_size).apply(docs)
    ) == collect_sorted_rows(docs)
    assert jobs.build_default_mix(documents(spark, [])).documents.isEmpty()


def test_job_meets_source_targets_within_tolerance(spark, medium_dir):
    docs = read_pandas(medium_dir, "documents")
    actual = jobs.source_mix(spark, medium_dir).toPandas()
    docs["size"] = docs.text.map(words_of).map(len)
    sizes = docs.groupby("source")["size"].sum()
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(sizes.index))
    }
    targets = compute_expected_targets(2 * sizes, weights, 1.5 * sizes.sum())
    assert dict(zip(actual.doc_id, actual["size"])) == dict(
        zip(docs.doc_id, docs["size"])
    )
    assert (actual.taken <= 2 * actual["size"]).all()
    for source, rows in actual.groupby("source"):
        assert (rows.source_size == sizes[source]).all()
        assert list(rows.target.unique()) == [pytest.approx(targets[source])]
        assert abs(rows.taken.sum() - targets[source]) <= rows["size"].max()
