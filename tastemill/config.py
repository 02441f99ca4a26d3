"""Defaults and validated configuration for data preparation, training and hyperparameter search."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import Any

SEED = 42
LIKE_THRESHOLD = 3.0
DECISION_THRESHOLD = 0.5
TEST_DAYS = 180
TEST_USER_RATIO = 0.2
TOP_K = 10
MAX_K = 25
TITLE_PATTERN = "Orbit Run"

ENTITIES = ("user", "item")
MODEL_TYPES = ("dot", "concatenated", "deep", "hybrid")
SPLIT_METHODS = ("user", "temporal")
NEGATIVE_STRATEGIES = ("dissimilar", "dissimilar_to_liked", "uniform")
MAP_KINDS = ("tsne", "linear")
COUNT_COLUMNS = ("user_count", "item_count")
INTEGER_PARAMS = ("embedding_size", "batch_size", "epochs")
FRACTION_PARAMS = ("test_size", "validation_split")


def require(condition: bool, message: str) -> None:
    """Raise ``ValueError(message)`` unless the condition holds."""
    if not condition:
        raise ValueError(message)


def require_choice(name: str, value: Any, choices: tuple) -> None:
    """Validate that ``value`` is one of ``choices``."""
    require(value in choices, f"{name} must be one of {choices}, got {value!r}")


def require_positive_int(name: str, value: Any) -> None:
    """Validate that ``value`` is a positive integer."""
    require(
        isinstance(value, int) and value > 0,
        f"{name} must be a positive int, got {value!r}",
    )


def require_fraction(name: str, value: float) -> None:
    """Validate that ``value`` is in [0, 1)."""
    require(0 <= value < 1, f"{name} must be at least 0 and below 1, got {value!r}")


@dataclass(frozen=True)
class DatasetConfig:
    """Configuration for building class-balanced train and test sets from raw ratings."""

    rating_threshold: float = LIKE_THRESHOLD
    negatives: str = "dissimilar"
    split_method: str = "user"
    test_days: int = TEST_DAYS
    test_user_ratio: float = TEST_USER_RATIO
    meta_columns: tuple[str, ...] = ("user_count",)
    sample_size: int | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        require(math.isfinite(self.rating_threshold), "rating_threshold must be finite")
        require_choice("negatives", self.negatives, NEGATIVE_STRATEGIES)
        require_choice("split_method", self.split_method, SPLIT_METHODS)
        require_positive_int("test_days", self.test_days)
        require_fraction("test_user_ratio", self.test_user_ratio)
        require(
            0 < len(self.meta_columns) == len(set(self.meta_columns)),
            "meta_columns must name at least one column, each once",
        )
        for column in self.meta_columns:
            require_choice("meta_columns", column, COUNT_COLUMNS)
        if self.sample_size is not None:
            require_positive_int("sample_size", self.sample_size)
        require(
            isinstance(self.seed, int) and self.seed >= 0,
            "seed must be an int from 0 up",
        )

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> DatasetConfig:
        """Build the config from a mapping, such as parsed JSON."""
        return cls(**_lists_to_tuples(settings))


@dataclass(frozen=True)
class RunParams:
    """Hyperparameters for a single training run."""

    model_type: str
    embedding_size: int
    batch_size: int
    epochs: int
    test_size: float = 0.0
    validation_split: float = 0.0

    def __post_init__(self) -> None:
        require_choice("model_type", self.model_type, MODEL_TYPES)
        for name in INTEGER_PARAMS:
            require_positive_int(name, getattr(self, name))
        for name in FRACTION_PARAMS:
            require_fraction(name, getattr(self, name))

    @property
    def name(self) -> str:
        """The run name derived from the parameters, such as ``dot_38_5_25_0.30_0.29``."""
        sizes = f"{self.embedding_size}_{self.epochs}_{self.batch_size}"
        return f"{self.model_type}_{sizes}_{self.test_size:.2f}_{self.validation_split:.2f}"

    @classmethod
    def from_logged(cls, record: Mapping[str, Any]) -> RunParams:
        """Parse parameters from a log row or JSON object, where integers may be stored as floats."""
        values = {param.name: record[param.name] for param in fields(cls)}
        require(None not in values.values(), f"incomplete parameters: {values}")
        for name in INTEGER_PARAMS:
            require(
                float(values[name]).is_integer(),
                f"{name} must be whole, got {values[name]}",
            )
            values[name] = int(values[name])
        return cls(**values)


@dataclass(frozen=True)
class SearchSpace:
    """Model types and inclusive (low, high) ranges that a hyperparameter search samples from."""

    model_types: tuple[str, ...] = MODEL_TYPES
    embedding_size: tuple[int, int] = (16, 128)
    batch_size: tuple[int, int] = (8, 32)
    epochs: tuple[int, int] = (2, 10)
    test_size: tuple[float, float] = (0.1, 0.35)
    validation_split: tuple[float, float] = (0.1, 0.35)

    def __post_init__(self) -> None:
        require(len(self.model_types) > 0, "model_types must not be empty")
        lower_bounds, upper_bounds = zip(*self.ranges.values())
        for model_type in self.model_types:
            RunParams(model_type, *lower_bounds)
            RunParams(model_type, *upper_bounds)
        for name, (low, high) in self.ranges.items():
            require(low <= high, f"the range of {name} is empty: {low} to {high}")
        require(self.test_size[0] > 0, "test_size must be above 0 to compare trials")

    @property
    def ranges(self) -> dict[str, tuple[float, float]]:
        """The numeric ranges, keyed by parameter name."""
        return {name: getattr(self, name) for name in INTEGER_PARAMS + FRACTION_PARAMS}


@dataclass(frozen=True)
class SearchConfig:
    """Budget and strategy for a hyperparameter search.

    ``max_evals`` counts every logged trial on the same train set, including earlier and diverged
    trials. The first ``random_trials`` are sampled at random and run ``parallel_trials`` at a time;
    each later trial is proposed from the previous results. A trial interrupted by infrastructure
    failures is attempted up to ``max_attempts`` times.
    """

    space: SearchSpace = field(default_factory=SearchSpace)
    max_evals: int = 2
    random_trials: int = 20
    parallel_trials: int = 2
    seed: int = SEED
    max_attempts: int = 3

    def __post_init__(self) -> None:
        for name in ("max_evals", "random_trials", "parallel_trials", "max_attempts"):
            require_positive_int(name, getattr(self, name))
        require(
            isinstance(self.seed, int) and self.seed >= 0,
            "seed must be an int from 0 up",
        )


@dataclass(frozen=True)
class RecommenderConfig:
    """Top-level configuration for the end-to-end recommender pipeline."""

    datasets: DatasetConfig = field(default_factory=DatasetConfig)
    search: SearchConfig = field(default_factory=SearchConfig)
    max_k: int = MAX_K
    title_pattern: str = TITLE_PATTERN
    top_n: int = TOP_K
    map_kind: str = "tsne"

    def __post_init__(self) -> None:
        require_choice("map_kind", self.map_kind, MAP_KINDS)
        require_positive_int("max_k", self.max_k)
        require_positive_int("top_n", self.top_n)
        require(bool(self.title_pattern), "title_pattern must not be empty")

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> RecommenderConfig:
        """Build the config from nested mappings and lists, such as parsed JSON."""
        search = dict(settings.get("search", {}))
        search["space"] = SearchSpace(**_lists_to_tuples(search.get("space", {})))
        datasets = DatasetConfig.from_dict(settings.get("datasets", {}))
        return cls(
            **{**settings, "datasets": datasets, "search": SearchConfig(**search)}
        )


def _lists_to_tuples(values: Mapping[str, Any]) -> dict[str, Any]:
    return {key: tuple(v) if isinstance(v, list) else v for key, v in values.items()}
