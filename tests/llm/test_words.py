from itertools import accumulate, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm.batches import SLICE_BYTES, slice_batches
from tastemill.llm.prefix_sums import with_prefix_sums
from tastemill.llm.word_cache import WordCache
from tastemill.llm.words import Words
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.helpers import disable_broadcast_joins, words_of

pieces = st.sampled_from(["a", "A", "aaaaaaaa", "É", "\x00", " ", "\n", "\x1c"])


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.lists(pieces).map("".join), min_size=1))
def test_words_are_split_and_hashed_by_content(texts):
    words = Words.of(pa.array(texts, pa.string()))
    decoded = [word.decode() for word in words.spellings().to_pylist()]
    assert [decoded[start:end] for start, end in pairwise(words.bounds)] == list(
        map(words_of, texts)
    )
    assert (
        len(set(zip(decoded, words.hashes())))
        == len(set(decoded))
        == len(set(words.hashes()))
    )


def test_cache_returns_correct_values_despite_slot_collisions():
    cache = WordCache(pa.string(), n_slots=256)
    miss_counts = []

    def reverse_words(words):
        miss_counts.append(len(words))
        return [word[::-1] for word in words]

    words = ["", "é", *[f"word number {n}" for n in range(200)]]
    for texts in ([words, []], [words[::-1]], []):
        values, _ = cache.apply(pa.array(texts, pa.list_(pa.string())), reverse_words)
        assert values.to_pylist() == [word[::-1] for text in texts for word in text]
    assert miss_counts[0] == 202 and 0 < miss_counts[1] < 60


def test_slice_batches_bounds_size_without_splitting_texts():
    texts = ["a" * (SLICE_BYTES // 3), None, "b" * 2 * SLICE_BYTES, ""] * 3
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})])
    ]
    assert sum(slices, []) == texts
    assert all(
        sum(len(text or "") for text in batch[:-1]) < SLICE_BYTES for batch in slices
    )


def test_prefix_sums_accumulate_across_range_partitions(spark):
    disable_broadcast_joins(spark)
    prefix_sums = with_prefix_sums(
        spark.range(1000).selectExpr("id * 7 % 1000 AS v"), ["v"], sum="v"
    )
    assert "SinglePartition" not in get_physical_plan(prefix_sums)
    assert collect_sorted_rows(prefix_sums) == list(
        enumerate(accumulate(range(999), initial=0))
    )
