"""Test the correctness and efficiency of mini-batch training steps."""

from types import FunctionType, SimpleNamespace

import numpy as np
import pytest

from tastemill.models import network as nn


@pytest.mark.parametrize(
    "model_type, widths", [("deep", [46, 64]), ("hybrid", [46, 64, 32])]
)
def test_dropout_masks_from_raw_bits_match_uniform_sampling(model_type, widths):
    bit_only_rngs = [
        SimpleNamespace(bit_generator=np.random.PCG64(seed)) for seed in range(3)
    ]
    rngs = [np.random.default_rng(seed) for seed in range(3)]
    for n_rows in (224, 1, 37):
        masks = nn._sample_dropout_masks(
            nn.Network(model_type, 23), n_rows, bit_only_rngs
        )
        for mask, width in zip(masks, widths, strict=True):
            keep_mask = np.stack(
                [rng.random((n_rows, width), np.float32) >= 0.3 for rng in rngs]
            )
            np.testing.assert_array_equal(
                mask, keep_mask * np.float32(1 / 0.7), strict=True
            )


def test_long_pass_allocates_gradient_buffers_once():
    network = nn.Network("concatenated", 4)
    instances = []

    def spy_on_gradients(*args):
        instances.append(nn.Gradients(*args))
        return instances[-1]

    rng = np.random.default_rng(0)
    fields = [("slots", "i4", 2), ("meta", "f4", 0), ("label", "?")]
    rows = np.zeros(10 * nn.ROWS_PER_PASS, fields)
    dense = np.zeros((3, network.n_weights), "f4")
    rows["slots"], dense[0] = [0, 1], network.initial_weights(rng)
    training_pass = nn.TrainingPass(
        rows, np.ones((2, 4), "f4"), np.ones(2), dense, 0, rng
    )
    # Other tests run concurrently, so inject the spy into a copy of the function.
    train = FunctionType(
        nn.train_passes.__code__, {**vars(nn), "Gradients": spy_on_gradients}
    )
    train(network, [training_pass], 32, 0.004)
    assert len(instances) == 1 and (training_pass.energy > 1).all()
