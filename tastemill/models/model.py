"""A trained model: two embedding tables and, for most model types, a few dense layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    format_string,
    isnotnull,
    lit,
    posexplode,
    raise_error,
    when,
)

from tastemill.config import ENTITIES, RunParams, require
from tastemill.functions.arrow import from_bytes, to_matrix
from tastemill.functions.heads import Layer
from tastemill.functions.scores import sigmoid
from tastemill.functions.vectors import array_literal, pack_vector
from tastemill.models.network import Network, compute_raw_outputs
from tastemill.models.scoring import score_by_user
from tastemill.operators.blocks import fits_in_task
from tastemill.operators.features import attach_counts
from tastemill.operators.joins import lookup_join
from tastemill.operators.scaling import QuantileScalerModel, compute_rating_count_knots
from tastemill.sources.runs import RunStore, Trial
from tastemill.sources.tables import require_columns, create_small_df


class EmbeddingModel(Model):
    """Scores user-item pairs. An id without a vector is scored with a zero vector.

    ``factors`` maps 'user' and 'item' to a table of ``<entity>_id, vec``. A hybrid model also
    has a ``scaler`` for its count features, and requires those columns, raw or already scaled, on
    the rows it scores. If ``log_odds`` is false, the raw output is already the probability of a like.
    """

    def __init__(
        self,
        network: Network,
        factors: Mapping[str, DataFrame],
        layers: Sequence[Layer] = (),
        scaler: QuantileScalerModel | None = None,
        history: DataFrame | None = None,
        log_odds: bool = True,
    ):
        super().__init__()
        actual = [(np.shape(kernel), np.shape(bias)) for kernel, bias in layers]
        expected = [(shape, shape[1:]) for shape in network.shapes]
        require(
            actual == expected,
            f"{network} needs layers shaped {expected}, not {actual}",
        )
        self.network = network
        self.factors = dict(factors)
        self.layers = [
            (np.array(kernel, float), np.array(bias, float)) for kernel, bias in layers
        ]
        self.scaler = scaler
        self.history = history
        self.log_odds = log_odds

    @classmethod
    def restore(
        cls, store: RunStore, trial: Trial | None, ratings: DataFrame | None = None
    ) -> EmbeddingModel:
        """Load a stored run's model, or return an empty model if there is no run.

        Missing embeddings and layers that do not match the run's parameters fail immediately;
        vectors of the wrong size fail when they are read. A hybrid run stored without its scaler
        gets one for the user's rating count, fitted on ``ratings``.
        """
        if trial:
            require(
                not store.lacks_vectors(trial),
                f"run {trial.run_id} has no stored vectors",
            )
        params = trial.params if trial else RunParams("dot", 1, 1, 1)
        scaler, n_meta = None, 0
        if params.model_type == "hybrid":
            scaler = _restore_scaler(store.artifact("scaler_knots", trial), ratings)
            n_meta = len(scaler.columns) if scaler else 1
        network = Network(params.model_type, params.embedding_size, n_meta)
        layers = []
        if network.shapes:
            layers_df = store.artifact("dense_layers", trial).orderBy("layer_no")
            layers = [
                (row.kernel, row.bias)
                for row in layers_df.take(len(network.shapes) + 1)
            ]
        validated_vec = require_vector_size(params.embedding_size)
        factors = {
            entity: store.artifact(f"{entity}_factors", trial).withColumn(
                "vec", validated_vec
            )
            for entity in ENTITIES
        }
        return cls(
            network, factors, layers, scaler, log_odds=bool(trial and trial.log_odds)
        )

    def artifacts(self) -> dict[str, DataFrame]:
        """Return the tables for ``RunStore.save``: those ``restore`` needs, plus the history."""
        spark = self.factors["user"].sparkSession
        tables = {f"{entity}_factors": self.factors[entity] for entity in ENTITIES}
        if self.layers:
            rows = [
                (n, k.tolist(), b.tolist())
                for n, (k, b) in enumerate(self.layers, start=1)
            ]
            schema = "layer_no int, kernel array<array<float>>, bias array<float>"
            tables["dense_layers"] = create_small_df(spark, schema, rows).coalesce(1)
        if self.scaler:
            tables["scaler_knots"] = self.scaler.to_table(spark).coalesce(1)
        if self.history is not None:
            tables["epoch_metrics"] = self.history.coalesce(1)
        return tables

    def for_ids(
        self, entity: str, ids: DataFrame, keep_unknown: bool = False
    ) -> EmbeddingModel:
        """Return a copy of the model restricted to these distinct user or item ids.

        With ``keep_unknown``, ids without a vector are imputed with the entity's mean vector.
        """
        key = f"{entity}_id"
        factors = self.factors[entity]
        selected = ids.select(key).join(
            factors, key, "left" if keep_unknown else "inner"
        )
        if keep_unknown:
            means = dict(
                factors.select(posexplode("vec")).groupBy("pos").avg("col").collect()
            )
            mean_vector = [
                means.get(pos, 0.0) for pos in range(self.network.embedding_size)
            ]
            selected = selected.withColumn(
                "vec", coalesce("vec", array_literal(mean_vector, "float"))
            )
        return self.with_factors(entity, selected)

    def with_factors(self, entity: str, factors: DataFrame) -> EmbeddingModel:
        """Return a copy of the model with its user or item vectors replaced."""
        model = self.copy()
        model.factors = {**self.factors, entity: factors}
        return model

    def with_counts(self, pairs: DataFrame, ratings: DataFrame) -> DataFrame:
        """Add the rating count features that this model uses, if any, computed from ``ratings``."""
        count_columns = self.scaler.columns if self.scaler else []
        entities = [entity for entity in ENTITIES if f"{entity}_count" in count_columns]
        return attach_counts(pairs, ratings, entities, self.scaler)

    def raw_scores(self, pairs: DataFrame) -> DataFrame:
        """Add the pre-sigmoid output as ``score``, and ``known``: whether both ids have vectors.

        Embedding tables that fit in a task are broadcast and joined last, so their vectors are
        never shuffled with the rows. If only the item table fits, rows are not joined to vectors
        at all; see ``score_by_user``.
        """
        rows = with_meta_features(pairs, self.required_scaler())
        is_small = {entity: fits_in_task(self.factors[entity]) for entity in ENTITIES}
        if is_small["item"] and not is_small["user"]:
            rows = score_by_user(
                rows, self.factors, self.layers, self.network.embedding_size
            )
            output_columns = [
                col(f"_{name}").alias(name) for name in ("known", "score")
            ]
            return rows.select(*pairs.columns, *output_columns)
        for entity in sorted(ENTITIES, key=is_small.get):
            key = f"{entity}_id"
            vector = pack_vector("vec").alias(f"_{entity}")
            table = self.factors[entity].select(key, vector)
            if is_small[entity]:
                rows = rows.join(broadcast(table), key, "left")
            else:
                rows = lookup_join(rows, table, key)
        known = isnotnull("_user") & isnotnull("_item")
        return rows.select(
            *pairs.columns, known.alias("known"), self._output().alias("score")
        )

    def chances(self, pairs: DataFrame) -> DataFrame:
        """Like ``raw_scores``, with ``score`` as the probability that the user likes the item."""
        scored = self.raw_scores(pairs)
        return (
            scored.withColumn("score", sigmoid(col("score")))
            if self.log_odds
            else scored
        )

    def required_scaler(self) -> QuantileScalerModel | None:
        """Return the scaler, checking that it is set exactly when the model has count features."""
        require(
            bool(self.scaler) == bool(self.network.n_meta),
            "the hybrid model has no scaler",
        )
        return self.scaler

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add only the ``score`` from ``chances``, cast to float to match stored predictions."""
        return (
            self.chances(dataset)
            .drop("known")
            .withColumn("score", expr("float(score)"))
        )

    def _output(self) -> Column:
        network, layers = self.network, self.layers

        @arrow_udf("double")
        def output(user: pa.Array, item: pa.Array, meta: pa.Array) -> pa.Array:
            users, items = (
                from_bytes(packed, network.embedding_size) for packed in (user, item)
            )
            return pa.array(compute_raw_outputs(users, items, to_matrix(meta), layers))

        return output("_user", "_item", "meta")


def with_meta_features(df: DataFrame, scaler: QuantileScalerModel | None) -> DataFrame:
    """Add ``meta``: the scaled counts appended to the two vectors, or empty without a scaler."""
    require_columns(df, ["user_id", "item_id"], "the model's input")
    if scaler is None:
        return df.withColumn("meta", array().cast("array<double>"))
    if any(f"{column}_scaled" not in df.columns for column in scaler.columns):
        df = scaler.transform(df)
    return df.withColumn("meta", build_scaled_array(scaler.columns))


def build_scaled_array(columns: Sequence[str]) -> Column:
    """Combine the scaled counts into an array. Nulls from a scaler fitted on no rows become 0."""
    return array(*[coalesce(f"{column}_scaled", lit(0.0)) for column in columns])


def fit_activity_scaler(ratings: DataFrame) -> QuantileScalerModel:
    """Fit a quantile scaler for ``user_count`` over all rows of ``ratings``."""
    return QuantileScalerModel.from_table(
        compute_rating_count_knots(ratings, ["user"]), ["user_count"]
    )


def require_vector_size(size: Column | int) -> Column:
    """Return the ``vec`` column, failing the job if a vector does not have ``size`` entries."""
    message = format_string(
        "a vector has %d entries instead of %d", F.size("vec"), lit(size)
    )
    return when(F.size("vec") == size, col("vec")).otherwise(raise_error(message))


def _restore_scaler(
    knots: DataFrame, ratings: DataFrame | None
) -> QuantileScalerModel | None:
    stored_scaler = QuantileScalerModel.from_table(knots)
    if stored_scaler.columns:
        return stored_scaler
    return None if ratings is None else fit_activity_scaler(ratings)
