"""Negative sampling: generate unseen user-item pairs to balance the classes.

The candidate pool is counted but never materialized. One shuffle collects each user's seen items
per item block. The requested number of negatives is then allocated to users in proportion to their
pool sizes, and each sampled index is routed to the block that contains it. Apart from counting each
distinct profile against the tag sets, the cost scales with the number of ratings and sampled
negatives, not users times items. Blocks are range partitions of a single global item ordering, so
the block size does not affect the sample.
"""

from __future__ import annotations

import random
from functools import cached_property, partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    get,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tastemill.config import NEGATIVE_STRATEGIES, SEED, require_choice
from tastemill.functions.draws import RANDOM_BITS, random_key
from tastemill.functions.vectors import array_literal
from tastemill.operators import eligibility
from tastemill.operators.blocks import Blocks
from tastemill.operators.features import PAIR_COLUMNS, attach_tags, count_classes
from tastemill.operators.joins import lookup_join
from tastemill.operators.sampling import TimestampSampler, sample_exact
from tastemill.session import run_concurrently, parallelism
from tastemill.sources.storage import stage

# Per-strategy SQL predicate selecting the rows that contribute to a user's profile.
_PROFILE_CONDITIONS = {
    "dissimilar": "true",
    "dissimilar_to_liked": "label = 1",
    "uniform": "false",
}
_PROFILE_SCHEMA = "user_id bigint, block int, n_rows bigint, seen array<bigint>, profile array<string>"
_COUNTS_SCHEMA = "eligible_here bigint, holes_here bigint"
_ROUTED_SCHEMA = (
    "user_id bigint, fallback boolean, profile array<string>, block int, places array<bigint>, "
    "turns array<bigint>"
)
_SAMPLED_SCHEMA = "user_id bigint, draw_no int, item_id bigint, fallback boolean"
# Users are bucketed by random key (the `lot` column), so the driver only collects bucket totals.
_BUCKETS_PER_TASK = 16


class PoolTooSmallError(ValueError):
    """Raised when there are fewer candidate pairs than requested negatives."""


class NegativePool:
    """Candidate negatives: unseen pairs of the users and items in ``interactions``.

    With 'dissimilar', a user's pool is the unseen items that share no tag with any of their
    items; 'dissimilar_to_liked' considers only their liked items. A user with no candidates falls
    back to random unseen items, one per interaction. With 'uniform' every unseen item is eligible.
    Pairs in ``also_seen`` are also excluded, but do not contribute to user profiles.
    """

    def __init__(
        self,
        interactions: DataFrame,
        movies: DataFrame,
        strategy: str = "dissimilar",
        seed: int = SEED,
        also_seen: DataFrame | None = None,
    ):
        require_choice("strategy", strategy, NEGATIVE_STRATEGIES)
        self._seed = seed
        items = stage(attach_tags(interactions.select("item_id").distinct(), movies))
        self._items = Blocks.by_range(items, [array_join("tags", "|"), "item_id"])
        self._n_items = items.count()
        self._n_tasks = parallelism(items.sparkSession)
        self._lot_bits = (_BUCKETS_PER_TASK * self._n_tasks).bit_length()
        rows = interactions.select(*PAIR_COLUMNS, "label")
        profile_condition = _PROFILE_CONDITIONS[strategy]
        if also_seen is not None:
            excluded_pairs = lookup_join(
                also_seen.select(PAIR_COLUMNS), items, "item_id", "left_semi"
            )
            rows = rows.unionByName(excluded_pairs, allowMissingColumns=True)
            profile_condition += " AND label IS NOT NULL"
        sampler_cls = (
            _SingleBlockSampler if self._items.count == 1 else _MultiBlockSampler
        )
        self._layout = sampler_cls(self._items, rows, profile_condition)
        self._users = stage(self._with_pool_sizes(self._layout.users))

    @property
    def sizes(self) -> DataFrame:
        """Per-user pool statistics: ``n_rows, n_unseen, n_dissimilar, fallback, pool_size``."""
        return self._users.select(
            "user_id", "n_rows", "n_unseen", "n_dissimilar", "fallback", "pool_size"
        )

    @property
    def size(self) -> int:
        """The total number of pairs across all user pools."""
        return self._lot_starts[-1]

    def candidates(self) -> DataFrame:
        """Return every pair that is eligible by its tags, excluding fallback items."""
        users = self._spread("NOT fallback").withColumn("quota", col("n_dissimilar"))
        return self._pick(users).select(PAIR_COLUMNS)

    def fallback_draws(self) -> DataFrame:
        """Sample unseen items for users without candidates, as ``user_id, draw_no, item_id``.

        Each user gets one item per interaction, capped at the total number of items. Items repeat
        only when a user has fewer unseen items than that quota.
        """
        quota = least("n_rows", lit(self._n_items))
        users = self._spread("fallback").withColumn("quota", quota)
        return self._pick(users).drop("fallback")

    def draw(self, n: int) -> DataFrame:
        """Sample exactly ``n`` distinct ``user_id, item_id, fallback`` rows with equal probability.

        Uses systematic sampling: pools are concatenated in random order and ``n`` evenly spaced
        points are chosen from a random offset. A user's quota is the number of points in their pool.
        """
        if n > self.size:
            raise PoolTooSmallError(
                f"{n} negatives are needed, but the pool has only {self.size} pairs"
            )
        total_size = max(1, self.size)
        offset = random.Random(self._seed).randrange(total_size)

        def count_points_before(end: str) -> str:
            return f"(CAST({end} AS DECIMAL(18)) * {max(0, n)} + {offset}) div {total_size}"

        bucket_offset = get(array_literal(self._lot_starts, "bigint"), col("lot"))
        bucket_cumsum = "sum(pool_size) OVER (PARTITION BY lot ORDER BY draw, user_id)"
        quota = f"{count_points_before('pool_end')} - {count_points_before('pool_end - pool_size')}"
        users = self._spread("pool_size > 0").withColumn(
            "pool_end", bucket_offset + expr(bucket_cumsum)
        )
        return self._pick(users.withColumn("quota", expr(quota))).drop("draw_no")

    @cached_property
    def _lot_starts(self) -> list[int]:
        """Prefix sums of pool sizes: each bucket's start offset, followed by the grand total."""
        bucket_sizes = dict(self._users.groupBy("lot").sum("pool_size").collect())
        buckets = range(1 << self._lot_bits)
        return list(
            accumulate((bucket_sizes.get(bucket, 0) for bucket in buckets), initial=0)
        )

    def _with_pool_sizes(self, users: DataFrame) -> DataFrame:
        return (
            users.filter("n_rows > 0")
            .withColumn("draw", random_key(self._seed, "line", "user_id"))
            .selectExpr(
                "* EXCEPT (n_seen)",
                f"int(shiftright(draw, {RANDOM_BITS - self._lot_bits})) AS lot",
                f"{self._n_items} - n_seen AS n_unseen",
                "n_dissimilar = 0 AS fallback",
            )
            .selectExpr(
                "* EXCEPT (profile)",
                "if(fallback, array(), profile) AS profile",
                "if(fallback, least(n_rows, n_unseen), n_dissimilar) AS pool_size",
            )
        )

    def _spread(self, condition: str) -> DataFrame:
        """Filter users and repartition across all tasks, as each small row yields many samples."""
        return self._users.filter(condition).repartition(self._n_tasks, "lot")

    def _pick(self, users: DataFrame) -> DataFrame:
        return self._layout.pick(users.filter("quota > 0 AND n_unseen > 0"), self._seed)


class _SingleBlockSampler:
    """Sampler for when all items fit in one task, so each user row is processed without routing."""

    def __init__(self, items: Blocks, rows: DataFrame, profile_condition: str):
        self._items = items
        histories = _build_user_histories(
            rows.withColumn("block", lit(0)), profile_condition
        )
        counts = items.apply(
            histories,
            "user_id",
            eligibility.add_both,
            f"{_PROFILE_SCHEMA}, {_COUNTS_SCHEMA}",
        )
        total_exprs = "bigint(size(seen)) AS n_seen", "eligible_here AS n_dissimilar"
        self.users = counts.selectExpr(
            "user_id", "n_rows", "profile", "seen", *total_exprs
        )

    def pick(self, users: DataFrame, seed: int) -> DataFrame:
        choices_expr = "array(if(fallback, n_unseen, n_dissimilar)) AS choices"
        requests = users.selectExpr(
            "user_id", "fallback", "profile", "seen", "quota", choices_expr
        )
        return self._items.apply(
            requests, "user_id", partial(eligibility.pick_items, seed), _SAMPLED_SCHEMA
        )


class _MultiBlockSampler:
    """Sampler for items that span multiple blocks.

    Eligible items are counted per block once per distinct profile. Those a user has already seen
    (``holes``) are then subtracted.
    """

    def __init__(self, items: Blocks, rows: DataFrame, profile_condition: str):
        self._items = items
        rows = lookup_join(
            rows, items.table.select("item_id", "block"), "item_id", "inner"
        )
        histories = _build_user_histories(rows, profile_condition)
        block_profiles = stage(
            items.apply(histories, "user_id", eligibility.add_profiles, _PROFILE_SCHEMA)
        )
        self._seen = block_profiles.select("user_id", "block", "seen")
        users = block_profiles.groupBy("user_id").agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(size(seen)) AS n_seen"),
            expr(
                "sort_array(array_distinct(flatten(collect_list(profile)))) AS profile"
            ),
        )
        users = stage(users)
        self._pools = stage(self._count_pools(users))

        seen_with_profiles = self._seen.join(
            users.select("user_id", "profile"), "user_id"
        )
        exclusions = self._count(seen_with_profiles, "user_id").groupBy("user_id")
        exclusions = exclusions.agg(
            expr("sum(holes_here) AS n_holes"),
            expr("map_from_entries(collect_list((block, holes_here))) AS holes"),
            expr("map_from_entries(collect_list((block, size(seen)))) AS all_holes"),
        )
        users = self._with_pools(users.join(exclusions, "user_id"), "total")
        self.users = users.selectExpr(
            "* EXCEPT (total, n_holes)", "total - n_holes AS n_dissimilar"
        )

    def pick(self, users: DataFrame, seed: int) -> DataFrame:
        excluded_expr = "nvl(if(fallback, all_holes[block], holes[block]), 0)"
        choices_expr = (
            f"transform(by_block, (n, block) -> n - {excluded_expr}) AS choices"
        )
        requests = self._with_pools(stage(users), "by_block")
        requests = requests.selectExpr(
            "user_id", "fallback", "profile", "quota", choices_expr
        )
        routed = requests.mapInArrow(
            partial(eligibility.route_picks, seed), _ROUTED_SCHEMA
        )
        routed = routed.join(self._seen, ["user_id", "block"], "left")
        return self._items.apply(
            routed, "user_id", eligibility.find_picks, _SAMPLED_SCHEMA
        )

    def _count_pools(self, users: DataFrame) -> DataFrame:
        """Count eligible items ``by_block`` and in ``total`` for each profile and the empty one."""
        profiles = users.selectExpr(
            "explode(array(profile, array())) AS profile"
        ).distinct()
        rows = self._items.address_all(profiles).withColumn("pool", xxhash64("profile"))
        rows = rows.selectExpr(
            "pool", "block", "CAST(array() AS array<bigint>) AS seen", "profile"
        )
        block_counts = sort_array(collect_list(struct("block", "eligible_here")))
        aggs = block_counts["eligible_here"].alias("by_block"), F.sum(
            "eligible_here"
        ).alias("total")
        return self._count(rows, "pool").groupBy("pool").agg(*aggs)

    def _count(self, rows: DataFrame, key: str) -> DataFrame:
        schema = f"{rows.schema.toNullable().toDDL()}, {_COUNTS_SCHEMA}"
        return self._items.apply(rows, key, eligibility.add_counts, schema)

    def _with_pools(self, users: DataFrame, column: str) -> DataFrame:
        keyed_users = users.withColumn("pool", xxhash64("profile"))
        return lookup_join(
            keyed_users, self._pools.select("pool", column), "pool"
        ).drop("pool")


def _build_user_histories(rows: DataFrame, profile_condition: str) -> DataFrame:
    """Aggregate to one row per user and block. The item sets contain only that block's items."""
    return rows.groupBy("user_id", "block").agg(
        expr("count(label) AS n_rows"),
        expr("collect_set(item_id) AS seen"),
        expr(f"collect_set(if({profile_condition}, item_id, NULL)) AS profile_items"),
    )


def sample_negatives(
    interactions: DataFrame,
    movies: DataFrame,
    n: int,
    strategy: str = "dissimilar",
    seed: int = SEED,
    also_seen: DataFrame | None = None,
) -> DataFrame:
    """Sample ``n`` pairs from a ``NegativePool`` and return them as interactions with label 0.

    If ``interactions`` has ``epoch_s``, each new row gets the timestamp of a random interaction.
    """

    def sample_pairs() -> DataFrame:
        return (
            NegativePool(interactions, movies, strategy, seed, also_seen)
            .draw(n)
            .select(PAIR_COLUMNS)
        )

    if "epoch_s" not in interactions.columns:
        return stage(sample_pairs(), compact=True).withColumn("label", lit(0))
    spark = interactions.sparkSession
    pairs, timestamp_sampler = run_concurrently(
        spark, sample_pairs, partial(TimestampSampler, interactions)
    )
    return stage(timestamp_sampler.assign(pairs, n, seed), compact=True).withColumn(
        "label", lit(0)
    )


def keep_negatives(interactions: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Downsample the negatives to at most ``n`` random rows, keeping all positives."""
    negatives = sample_exact(
        interactions.filter("label = 0"), n, seed, "kept negatives"
    )
    return interactions.filter("label = 1").unionByName(negatives)


def balance(
    interactions: DataFrame,
    movies: DataFrame,
    strategy: str = "dissimilar",
    seed: int = SEED,
    also_seen: DataFrame | None = None,
) -> DataFrame:
    """Balance the two classes and add an ``observed`` flag, which is false for synthetic rows.

    All positives are kept. Negatives are randomly downsampled if there are too many, and topped up
    with synthetic ones if there are too few.
    """
    n_positive, _, deficit = count_classes(interactions).first()
    observed = interactions.withColumn("observed", lit(True))
    if deficit == 0:
        return observed
    if deficit < 0:
        return keep_negatives(observed, n_positive, seed)
    synthetic = sample_negatives(
        interactions, movies, deficit, strategy, seed, also_seen
    )
    return observed.unionByName(synthetic.withColumn("observed", lit(False)))
