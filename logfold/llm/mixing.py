"""Mix sources to target weights using capped water-filling.

Each source is allocated a share of the budget in proportion to its weight, capped at `max_epochs` times
its own size. A capped source's shortfall is redistributed among the others, again by weight. A source
allocated 2.4 epochs contributes all its documents twice, plus a seeded sample of 40% of its size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.llm.spread import draw, join_lookup_table, with_exclusive_prefix_sum
from logfold.llm.text import word_count
from logfold.session import materialize

MAX_EPOCHS = 3


def _source_key() -> Column:
    """Return a null-safe join key for `source`, so that documents without a source join like any others."""
    return F.coalesce(F.concat(F.lit(":"), "source"), F.lit("")).alias("source_key")


@dataclass(frozen=True)
class MixturePlan:
    """A materialized table that specifies, per source, how many times its documents are included.

    Each is included `whole_epochs` times, and once more if its seeded random draw is at most `last_draw`.
    """

    sources: DataFrame
    seed: int

    def repetitions(self, docs: DataFrame) -> DataFrame:
        """Return each row as a `doc` struct, with its `source_size`, `target` and number of `copies`.

        Requires `doc_id` and `source` columns. Rows are not shuffled unless the sources table is too large to
        broadcast. Rows whose source is not in the plan are dropped.
        """
        keyed = docs.select(
            F.struct("*").alias("doc"),
            _source_key(),
            draw("doc_id", seed=self.seed).alias("draw"),
        )
        copies = F.col("whole_epochs") + F.when(
            F.col("draw") <= F.col("last_draw"), 1
        ).otherwise(0)
        joined = join_lookup_table(
            keyed, self.sources, ["source_key"], "inner", spread_by=["draw"]
        )
        return joined.select(
            "doc", "source_size", "target", copies.cast("int").alias("copies")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row as many times as the plan specifies, leaving its columns unchanged."""
        repeated = self.repetitions(docs).select(
            "doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        )
        return repeated.select("doc.*")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized (doc_id, source, size) table, where size is the word count, or 0 for a null text."""
    return materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )


def _solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the size per unit of weight at which the sources, each capped at its `capacity`, fill the budget.

    Each iteration caps the sources that reach capacity and redistributes the remainder among the others, so the
    level only increases. It is infinite if all sources together cannot fill the budget.
    """
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= F.col("capacity")
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, F.col("capacity"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        next_level = (budget - (capped_size or 0)) / uncapped_weight
        if next_level <= level:
            return level
        level = next_level


def _compute_target_sizes(
    sizes: DataFrame, weights: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    valid_weights = weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        totals.join(source_weights, "source_key", "left").withColumn(
            "capacity", F.col("source_size") * float(max_epochs)
        )
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    level = _solve_water_filling(sources.dropna(subset="weight"), budget)
    target = F.when(F.col("weight").isNull(), 0.0).otherwise(
        F.least("capacity", F.col("weight") * level)
    )
    return sources.select("source_key", "source_size", target.alias("target"))


def plan_mixture(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of materialized (doc_id, source, size) rows according to (source, weight) targets.

    The budget defaults to the total input size. The fractional epoch takes a source's documents in random draw
    order until its target is met, so the error is at most half a document. No per-source data is collected to the
    driver, and a large source is sorted in slices.

    A null source is treated as a separate source and a null size as 0. A source without a positive, finite weight
    contributes nothing; duplicate weights resolve to the maximum. Rows with duplicate or null ids all count, and
    share one draw. If the caps make the budget unreachable, every weighted source contributes `max_epochs` epochs.
    """
    draws = sizes.select(
        _source_key(),
        F.zeroifnull("size").alias("size"),
        draw("doc_id", seed=seed).alias("draw"),
    )
    whole_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    targets = _compute_target_sizes(draws, weights, budget, max_epochs).withColumn(
        "whole_epochs", whole_epochs
    )

    sizes_by_draw = draws.groupBy("source_key", "draw").agg(F.sum("size").alias("size"))
    cumulative_sizes = with_exclusive_prefix_sum(
        sizes_by_draw, "source_key", F.col("size"), ["draw"], "before"
    )
    remainder = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    last_draws = (
        join_lookup_table(
            cumulative_sizes, targets, ["source_key"], "inner", spread_by=["draw"]
        )
        .filter(F.col("before") + F.col("size") / 2 < remainder)
        .groupBy("source_key")
        .agg(F.max("draw").alias("last_draw"))
    )
    return MixturePlan(
        materialize(targets.join(last_draws, "source_key", "left")), seed
    )
