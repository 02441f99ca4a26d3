"""Train and save individual runs, and run hyperparameter searches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from tastemill.config import SEED, RunParams, SearchConfig
from tastemill.models.model import EmbeddingModel
from tastemill.models.proposals import informed_params, random_params
from tastemill.models.training import EmbeddingTrainer
from tastemill.operators.classification_metrics import compute_loss_and_accuracy
from tastemill.operators.features import PAIR_COLUMNS
from tastemill.operators.scaling import QuantileScalerModel
from tastemill.operators.splits import split_into_roles, shuffle_for_roles
from tastemill.plans.attempts import diagnose, with_retries
from tastemill.plans.datasets import Datasets
from tastemill.session import run_concurrently, iter_concurrent_results
from tastemill.sources.runs import EvaluationBasis, RunStore, Trial, select_best_trial
from tastemill.sources.storage import (
    ManagedFolder,
    short_lived_scratch,
    short_lived_shuffles,
    stage,
)
from tastemill.sources.tables import checksum


class NoFinishedTrialError(RuntimeError):
    """Raised when every trial in a search fails despite a non-empty training set."""


@dataclass(frozen=True)
class TrainedRun:
    """A finished run ready to be saved, with an optional checkpoint (``state``) to delete afterwards."""

    trial: Trial
    artifacts: dict[str, DataFrame]
    state: ManagedFolder | None = None

    def move_to(self, store: RunStore) -> None:
        """Save the run, then delete its checkpoint, which now duplicates the stored weights."""
        store.save(self.trial, self.artifacts)
        if self.state:
            self.state.remove()


def train_run(
    store: RunStore,
    run_id: int,
    params: RunParams,
    rows: DataFrame,
    held_out: DataFrame,
    scaler: QuantileScalerModel | None = None,
    seed: int = SEED,
    basis: EvaluationBasis | None = None,
    keep_state: bool = True,
) -> TrainedRun:
    """Train on ``rows`` and evaluate on ``held_out`` using ``evaluate_run``.

    The latest epoch is checkpointed in the store's folder, so repeating an interrupted call resumes
    training. If ``keep_state`` is False, ``TrainedRun.move_to`` deletes the final checkpoint,
    provided this call wrote it.
    """
    state_folder = f"{store.folder}/training/run-{run_id}"
    trainer = EmbeddingTrainer(params, scaler, state_folder=state_folder, seed=seed)
    model, state = trainer.fit_with_state(rows)
    run = evaluate_run(run_id, params, model, held_out, basis)
    return run if keep_state else replace(run, state=state)


def evaluate_run(
    run_id: int,
    params: RunParams,
    model: EmbeddingModel,
    rows: DataFrame,
    basis: EvaluationBasis | None = None,
) -> TrainedRun:
    """Evaluate ``model`` on ``rows`` and return a run whose objective is the negative accuracy.

    ``basis`` identifies the evaluation data; by default ``rows`` is treated as a test set.
    """
    with short_lived_shuffles(rows.sparkSession):
        scored = model.transform(rows.drop("draw", "role", "epoch_s"))
        predictions = stage(
            scored.select(*PAIR_COLUMNS, "label", "score"), compact=True
        )
    accuracy, basis = run_concurrently(
        rows.sparkSession,
        lambda: compute_loss_and_accuracy(predictions).first().accuracy,
        lambda: basis or compute_evaluation_basis("test", predictions),
    )
    if accuracy is None:
        trial = Trial(run_id, params, basis=basis, failure="no rows to measure on")
    else:
        trial = Trial(run_id, params, -accuracy, basis=basis)
    return TrainedRun(trial, {**model.artifacts(), "predictions": predictions})


def compute_evaluation_basis(
    split_name: str, rows: DataFrame, count_cols: Sequence[str] = ()
) -> EvaluationBasis:
    """Identify the evaluation data by its split name and a checksum of the labeled ``rows``.

    For 'holdout', ``rows`` is the full dataset that the holdout split is sampled from.
    """
    return EvaluationBasis(
        split_name, checksum(rows.select(*PAIR_COLUMNS, "label", *count_cols))
    )


def compute_search_basis(datasets: Datasets) -> EvaluationBasis:
    """Return the evaluation basis shared by all runs that hold out part of this training set."""
    return compute_evaluation_basis("holdout", datasets.train, datasets.scaler.columns)


def tune(
    datasets: Datasets,
    store: RunStore,
    search: SearchConfig = SearchConfig(),
    train_fn: Callable[..., TrainedRun] = train_run,
    inherited: Sequence[Trial] = (),
) -> Trial | None:
    """Run trials until this training set has ``search.max_evals``, then publish and return the best.

    Each trial holds out a ``test_size`` fraction of the training set and is logged with that set's
    checksum. Runs on other data remain in the store but are excluded from the trial budget,
    parameter suggestions and model selection unless listed in ``inherited``. Afterwards,
    ``RunStore.searched`` lists the trials in this search.

    Trials are logged in id order, so a resumed search produces the same log as an uninterrupted
    one. A trial that diverges is logged as failed with that cause, and the search continues.
    Transient failures are retried from the last epoch. Any other failure aborts the search without
    counting against the budget. Raises ``NoFinishedTrialError`` if no trial succeeded, or returns
    None if the training set is empty. ``train_fn`` has the same interface as ``train_run``.
    """
    basis = compute_search_basis(datasets)
    all_trials = store.trials()
    history = [
        trial for trial in all_trials if trial.basis == basis or trial in inherited
    ]
    if len(history) < search.max_evals:
        scaler = datasets.scaler
        next_run_id = max((t.run_id for t in all_trials), default=0) + 1
        columns = [*PAIR_COLUMNS, "label", *scaler.columns]

        def run_attempt(run_id: int, params: RunParams) -> TrainedRun:
            rows = split_into_roles(shuffled, params.test_size, params.validation_split)
            held_out = rows.filter("role = 'holdout'")
            return train_fn(
                store, run_id, params, rows, held_out, scaler, search.seed, basis
            )

        def run_trial(run_id: int, params: RunParams) -> TrainedRun:
            attempt_fn = partial(run_attempt, run_id, params)
            try:
                return with_retries(store, run_id, search.max_attempts, attempt_fn)
            except FloatingPointError as divergence_error:
                failure = ": ".join(diagnose(divergence_error))
                return TrainedRun(
                    Trial(run_id, params, basis=basis, failure=failure), {}
                )

        with short_lived_scratch():
            shuffled = shuffle_for_roles(datasets.train.select(columns), search.seed)
            while suggestions := _suggest_next_trials(history, next_run_id, search):
                with short_lived_scratch():
                    trial_fns = [
                        partial(run_trial, *suggestion) for suggestion in suggestions
                    ]
                    for run in iter_concurrent_results(store.spark, *trial_fns):
                        save_fn = partial(run.move_to, store)
                        with_retries(
                            store, run.trial.run_id, search.max_attempts, save_fn
                        )
                        history.append(run.trial)
                next_run_id += len(suggestions)
    store.publish(history)
    best = select_best_trial(history)
    if best is None and not datasets.train.isEmpty():
        causes = "; ".join(
            f"run {trial.run_id}: {trial.failure}" for trial in history[-5:]
        )
        raise NoFinishedTrialError(
            f"all {len(history)} trials failed, so raise max_evals ({causes})"
        )
    return best


def _suggest_next_trials(
    history: Sequence[Trial], next_run_id: int, search: SearchConfig
) -> list[tuple[int, RunParams]]:
    """Suggest a batch of independent random trials, or one trial based on all previous results."""
    if len(history) >= search.max_evals:
        return []
    n_random = min(search.random_trials, search.max_evals) - len(history)
    if n_random <= 0:
        return [(next_run_id, informed_params(search, next_run_id, history))]
    run_ids = range(next_run_id, next_run_id + min(n_random, search.parallel_trials))
    return [(run_id, random_params(search, run_id, history)) for run_id in run_ids]
