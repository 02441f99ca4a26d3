"""Block sizing for the training set, and the schedule for merging the blocks' weights."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from tastemill.config import require

# Below this size, task startup takes longer than training the block.
_MIN_BLOCK_ROWS = 8_000
_BLOCKS_PER_WAVE = 8


class TrainingRound(NamedTuple):
    """The fractional range of an epoch's rows that each block trains on between two merges."""

    epoch: int
    start: float
    end: float


@dataclass(frozen=True)
class MergeSchedule:
    """Limits the number of local mini-batch steps a block takes between merges.

    Early in training, the embedding space has no stable orientation. Blocks that converge on
    different ones cancel out when merged, so the first rounds are limited to ``first_steps``.
    Later rounds may take ``growth`` times the cumulative step count, up to ``max_steps``.
    The number of early merges is therefore logarithmic in block size and independent of block count.
    """

    first_steps: int = 128
    growth: float = 0.5
    max_steps: int = 4096

    def __post_init__(self) -> None:
        require(
            0 < self.first_steps <= self.max_steps, "first_steps must be 1 to max_steps"
        )
        require(self.growth >= 0, "growth must not be negative")

    def legs(self, epoch: int, steps_per_epoch: float) -> list[TrainingRound]:
        """Split an epoch (1-based) into training rounds, given each block's steps per epoch."""
        rounds, start = [], 0.0
        while start < 1:
            completed_steps = (epoch - 1 + start) * steps_per_epoch
            step_limit = min(
                max(self.first_steps, self.growth * completed_steps), self.max_steps
            )
            n_remaining = math.ceil(
                round((1 - start) * steps_per_epoch / step_limit, 9)
            )
            rounds.append(
                TrainingRound(
                    epoch,
                    start,
                    start + (1 - start) / n_remaining if n_remaining > 1 else 1.0,
                )
            )
            start = rounds[-1].end
        return rounds


def count_blocks(n_rows: int, max_block_rows: int) -> int:
    """Return a block count that keeps blocks within ``max_block_rows``.

    Below that limit, block count and block size both grow with the square root of the row count.
    """
    min_blocks = max(1, math.ceil(n_rows / max_block_rows))
    max_useful_blocks = n_rows // _MIN_BLOCK_ROWS
    rounded_blocks = _BLOCKS_PER_WAVE * math.ceil(
        max(min_blocks, math.isqrt(max_useful_blocks)) / _BLOCKS_PER_WAVE
    )
    return max(min_blocks, min(rounded_blocks, max_useful_blocks))
