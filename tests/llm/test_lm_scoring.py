import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import jobs
from tastemill.llm.lm_scoring import LanguageModel, LanguageModelSettings
from tastemill.llm.lm_training import plan_phases
from tastemill.llm.log_bilinear import TREE_DEPTH, LogBilinear, Weights, fan_out
from tests.helpers import read_pandas, collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    disable_broadcast_joins,
    prose,
    with_clashing_columns,
    words_of,
)

N_SLOTS = 200


def compute_expected_unigram_rows(train_texts, texts):
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    for tokens in ([*words_of(text), None] for text in texts):
        log_prob = sum(math.log10(counts[token] + 1) for token in tokens)
        log_prob -= len(tokens) * math.log10(counts.total() + len(counts) + 1)
        yield len(tokens), sum(token in counts for token in tokens), pytest.approx(
            log_prob
        )


def make_random_network(rng, masses):
    vectors, squared_grads = Weights.initial(len(masses), context=2, size=4, seed=0)
    return LogBilinear(
        Weights(rng.normal(0, 0.7, vectors.shape), squared_grads), masses, context=2
    )


def compute_reference_tree_scores(vectors, masses, context_slots, slot):
    """Yield the sibling scores, sibling priors and target child index for each tree level."""
    n_children = fan_out(len(masses))
    dim = vectors.shape[1]
    inputs, positions, outputs = np.split(
        vectors, np.cumsum([len(masses) + 1, len(context_slots) * dim])
    )
    predicted = inputs[list(context_slots)].ravel() @ positions
    leaf_masses = np.pad(masses, (0, n_children**TREE_DEPTH - len(masses)))
    node = 0
    for child in np.unravel_index(slot, [n_children] * TREE_DEPTH):
        leaf_masses = leaf_masses.reshape(n_children, -1)
        yield outputs[n_children * node :][:n_children] @ predicted, leaf_masses.sum(
            axis=1
        ) / leaf_masses.sum(), child
        leaf_masses = leaf_masses[child]
        node = n_children * node + child + 1


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    network = make_random_network(rng, rng.integers(0, 9, N_SLOTS))
    sequence = np.ravel([[~5, ~N_SLOTS, slot] for slot in rng.permutation(N_SLOTS)])
    assert np.exp(network.log_probabilities(sequence)).sum() == pytest.approx(1)


def test_gradient_matches_finite_difference_of_contrastive_loss():
    rng = np.random.default_rng(0)
    masses = rng.integers(1, 9, N_SLOTS)
    slots = rng.integers(N_SLOTS, size=90)
    network = make_random_network(rng, masses)
    sequence = np.append(~slots[:2], slots[2:])
    tiles = network.tiles(sequence)
    assert sorted(tiles.places[tiles.filled]) == list(range(2, 90))
    noise_samples = rng.random((len(tiles.places), TREE_DEPTH, 3))

    def compute_loss(vectors):
        total = 0
        for (tile, _), position in zip(
            np.argwhere(tiles.filled), tiles.places[tiles.filled]
        ):
            levels = compute_reference_tree_scores(
                vectors, masses, slots[position - 2 : position], slots[position]
            )
            for (scores, priors, child), samples in zip(levels, noise_samples[tile]):
                logits = scores - math.log(3)
                total += np.logaddexp(0, -logits[child])
                total += np.logaddexp(
                    0, logits[priors.cumsum().searchsorted(samples)]
                ).sum()
        return total

    vectors = network.weights.vectors
    delta = rng.normal(0, 1e-6, vectors.shape)
    finite_diff = (compute_loss(vectors + delta) - compute_loss(vectors - delta)) / 2
    predicted = network.predict(sequence)
    predicted_grad = np.zeros((len(sequence), 4))
    gradients = network.output_gradient(
        sequence, tiles, noise_samples, predicted, predicted_grad
    )
    gradients += network.input_gradient(sequence, predicted_grad)
    assert sum(np.vdot(delta[rows], grad) for rows, grad in gradients) == pytest.approx(
        finite_diff, rel=1e-5
    )


def test_long_sequence_scores_match_per_position_reference():
    rng = np.random.default_rng(0)
    masses = rng.integers(1, 9, N_SLOTS)
    slots = rng.integers(N_SLOTS, size=5000)
    network = make_random_network(rng, masses)

    def compute_reference_log_prob(position):
        context_slots = slots[position - 2 : position]
        vectors = network.weights.vectors
        return sum(
            scores[child] + math.log(priors[child] / (priors @ np.exp(scores)))
            for scores, priors, child in compute_reference_tree_scores(
                vectors, masses, context_slots, slots[position]
            )
        )

    actual = network.log_probabilities(np.append(~slots[:2], slots[2:]))
    assert actual == pytest.approx(
        [compute_reference_log_prob(position) for position in range(2, len(slots))]
    )


def test_scores_match_reference_hierarchical_softmax(spark):
    train_texts = [prose(seed, 50, 20 if seed % 2 else 3000) for seed in range(300)]
    model = LanguageModel.fit(documents(spark, train_texts))
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    assert len(model.slots.keys) == sum(
        n >= model.settings.min_count for n in counts.values()
    )
    vectors = model.weights.vectors.astype(float)
    masses = model.slots.masses

    def compute_reference_score(text):
        context_slots = [len(masses)] * model.settings.context
        log_prob = 0
        for token in [*words_of(text), None]:
            slot = model.slots.encode(pa.array([token], pa.string()), 0)[2][0]
            prob = (counts[token] + 1) / masses[slot]
            for scores, priors, child in compute_reference_tree_scores(
                vectors, masses, context_slots, slot
            ):
                prob *= (
                    priors[child] * np.exp(scores[child]) / (priors @ np.exp(scores))
                )
            context_slots = [*context_slots[1:], slot]
            log_prob = log_prob + math.log10(prob)
        return log_prob

    texts = [*train_texts[:4], prose("new", 80), *EDGE_CASE_TEXTS[:-1]]
    actual = [
        row[4]
        for row in collect_sorted_rows(
            model.score(documents(spark, texts), max_hot_keys=50)
        )
    ]
    assert actual == pytest.approx(
        [compute_reference_score(text) for text in texts], rel=1e-5
    )


def test_weights_are_independent_of_partitioning_and_row_order(spark):
    docs = documents(
        spark, [prose(seed, 9000 if seed == 7 else 40, 300) for seed in range(800)]
    )
    settings = LanguageModelSettings(block_tokens=6000)
    partitioned_dfs = docs.coalesce(1), docs.repartition(64).sortWithinPartitions(
        "text"
    )
    first, second = (LanguageModel.fit(df, settings).weights for df in partitioned_dfs)
    assert np.array_equal(first.vectors, second.vectors)
    assert np.array_equal(first.squares, second.squares)


@pytest.mark.parametrize("n_tokens", [0, 1, 1_000_001, 10**13])
def test_plan_covers_all_tokens_in_few_phases_with_bounded_blocks(n_tokens):
    phases = list(plan_phases(n_tokens, 2_000_000))
    assert [0, *[phase.end for phase in phases]] == [
        *[phase.first for phase in phases],
        n_tokens,
    ]
    assert len(phases) < 15
    assert all(
        0 < end - start <= n_blocks * 2_000_000 for start, end, n_blocks in phases
    )


def test_oversized_block_trains_on_all_rows(spark):
    settings = LanguageModelSettings(block_tokens=20_000)
    text = prose(0, 99, 50)
    scores = []
    for n_copies in (300, 1200):
        model = LanguageModel.fit(
            documents(spark, [text] * n_copies, [1] * n_copies), settings
        )
        scores.append(model.score(documents(spark, [text])).first().score)
    assert scores[0] < 1.5 * scores[1]


@pytest.mark.parametrize("block_tokens", [1000, 2_000_000])
def test_model_learns_word_order(spark, block_tokens):
    def make_sequential_words(seed):
        start = random.Random(seed).randrange(50)
        return [f"w{(start + step) % 50}" for step in range(60)]

    docs = documents(
        spark, [" ".join(make_sequential_words(seed)) for seed in range(1500)]
    )
    model = LanguageModel.fit(docs, LanguageModelSettings(block_tokens=block_tokens))
    texts = [
        " ".join(make_sequential_words(-1)),
        " ".join(reversed(make_sequential_words(-1))),
    ]
    forward_row, reversed_row = (
        model.score(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < forward_row.base_score < 3 * forward_row.score


def test_single_word_probabilities_sum_to_at_most_one_for_large_vocabulary(spark):
    texts = [prose(seed, 1, 9000) for seed in range(20_000)]
    model = LanguageModel.fit(documents(spark, texts))
    scores = model.score(documents(spark, sorted(set(texts)))).toPandas().score
    assert len(scores) > 4096 and 0.5 < (10**scores).sum() <= 1


@pytest.mark.parametrize("n_training", [0, 7])
def test_handles_edge_case_texts_duplicates_and_empty_input(spark, n_training):
    disable_broadcast_joins(spark)
    train_texts = EDGE_CASE_TEXTS[::-1][:n_training]
    model = LanguageModel.fit(with_clashing_columns(documents(spark, train_texts)))
    docs = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS, [None, *range(9)]))
    actual = collect_sorted_rows(model.score(docs, max_hot_keys=100))
    assert [row[1:4] for row in actual] == list(
        compute_expected_unigram_rows(train_texts, EDGE_CASE_TEXTS)
    )
    assert all(-math.inf < row[4] < 0 for row in actual)
    doubled = collect_sorted_rows(model.score(docs.union(docs)))
    assert [row[4] for row in doubled] == pytest.approx([2 * row[4] for row in actual])
    assert model.score(documents(spark, [])).isEmpty()


def test_job_outperforms_unigram_baseline_on_held_out_text(spark, small_dir):
    docs = read_pandas(small_dir, "documents").sort_values("doc_id")
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in docs.doc_id]
    )
    actual = (
        jobs.language_model_scores(spark, small_dir).toPandas().sort_values("doc_id")
    )
    expected = compute_expected_unigram_rows(docs.text[~held_out], docs.text)
    assert list(zip(actual.n_tokens, actual.n_known, actual.base_score)) == list(
        expected
    )
    assert (actual.held_out == held_out).all()
    assert set(actual.train_tokens) == {actual.n_tokens[~held_out].sum()}
    assert (actual.score > actual.base_score)[held_out].mean() > 0.9
