"""Mix data sources using weights that vary over the course of training.

A source's schedule defines its weight at evenly spaced knots from the start to the end of training,
with linear interpolation in between. The schedule's integral determines how many words the source
contributes. Its running integral is the source's cumulative demand, which is inverted to find when
each document is scheduled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.staging import materialize
from reelmill.llm.texts import digest, text_or_empty, words
from reelmill.operators.ordered import with_running_total
from reelmill.operators.rows import broadcast_if_small, require_no_violations
from reelmill.session import checkpoint_with_metrics


@dataclass(frozen=True)
class Budget:
    """Sampling budget for the data mix.

    Attributes:
        volume: Word count of the mix, as a multiple of the corpus word count.
        max_epochs: Maximum number of times a document may be used. If a source cannot meet its
            target within this limit, the shortfall is redistributed to the others by weight.
        seed: Random seed for the document order within each source.
    """

    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    ranked = with_running_total(sources, [], ["unnamed", "source"], F.lit(1))
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in schedules)
    )
    schedule_index = (F.col("total_before") % len(schedules)).cast("int")
    return ranked.select(
        "source", F.get(schedule_array, schedule_index).alias("weights")
    )


def plan_curriculum(
    docs: DataFrame, schedules: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Plan how often and when each document is used, without shuffling the text.

    Documents are never split, so a source misses its target by at most half a document. A null
    source is treated as a separate source, and sources without a schedule are not sampled. Texts
    that are null or have no words are never used. Duplicate rows are counted separately, and ids
    only affect the order.

    Args:
        docs: DataFrame with `doc_id`, `source` and `text` columns.
        schedules: One row per `source` with an array of non-negative `weights`. All arrays must
            have the same length, which must be at least two.
        budget: Sampling budget for the mix.

    Returns:
        One row per input row: `doc_id`, `source`, a content hash `row_key`, `size` in words, the
        source's `source_size` and `target`, and `positions`, which holds, for each use, the number
        of words in the mix scheduled before the document's midpoint. Other columns are dropped.
    """
    word_count = F.size(words(text_or_empty())).cast("long").alias("size")
    row_id = F.monotonically_increasing_id().alias("number")
    doc_sizes = materialize(
        docs.select("doc_id", "source", _row_key(budget.seed), word_count, row_id)
    )
    demand, total_rates = _compute_demand(doc_sizes, schedules, budget)
    with_offsets = with_running_total(
        doc_sizes, ["source"], ["row_key", "number"], F.col("size")
    )
    with_demand = with_offsets.join(
        demand, F.col("source").eqNullSafe(F.col("name")), "left"
    )

    midpoint = F.col("total_before") + F.col("size") / 2
    epoch_offsets = F.array(
        *(midpoint + epoch * F.col("source_size") for epoch in range(budget.max_epochs))
    )
    sampled_offsets = F.filter(
        epoch_offsets, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled_offsets, lambda offset: _curriculum_position(offset, total_rates)
    ).alias("positions")
    return with_demand.select(
        "doc_id", "source", "row_key", "size", "source_size", "target", positions
    )


def mix(docs: DataFrame, schedules: DataFrame, budget: Budget = Budget()) -> DataFrame:
    """Return each row of `docs` once per use in `plan_curriculum`, range-sorted by position."""
    plan = plan_curriculum(docs, schedules, budget)
    positions = plan.select("row_key", F.explode("positions").alias("position"))
    keyed = docs.select(_row_key(budget.seed), F.struct("*").alias("row"))
    sampled = positions.join(keyed.dropDuplicates(["row_key"]), "row_key")
    return sampled.orderBy("position", "row_key").select("row.*")


def _row_key(seed: int) -> Column:
    """Return a seeded digest of the whole row, also used as a random sort key within its source."""
    row = F.struct("*").withField("text", digest(F.col("text")))
    return digest(F.concat(F.lit(str(seed)), F.to_json(row))).alias("row_key")


def _integrate_schedule(rates: Column, num_knots: int) -> list[Column]:
    """Return a schedule's cumulative integral at each knot, with training time normalized to 1."""
    areas = [F.lit(0.0)]
    for segment in range(num_knots - 1):
        areas.append(
            areas[-1] + (rates[segment] + rates[segment + 1]) / (2 * (num_knots - 1))
        )
    return areas


def _compute_demand(
    doc_sizes: DataFrame, schedules: DataFrame, budget: Budget
) -> tuple[DataFrame, list[float]]:
    """Return the per-source demand and the total word rate across sources at each knot.

    The DataFrame has one row per source `name`, with its `target`, word `rates` and cumulative
    `demand`.
    """
    schedules, num_knots = _checked(schedules)
    source_sizes = doc_sizes.groupBy(F.col("source").alias("name")).agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(
        source_sizes.join(
            schedules, F.col("name").eqNullSafe(F.col("source")), "left"
        ).withColumn(
            "weight",
            F.coalesce(
                _integrate_schedule(F.col("weights"), num_knots)[-1], F.lit(0.0)
            ),
        )
    )
    weight = F.col("weight")
    capacity = F.col("source_size") * float(budget.max_epochs)
    words_per_weight = _solve_words_per_weight(sources, capacity, budget.volume)
    target = F.when(weight > 0, F.least(capacity, weight * words_per_weight)).otherwise(
        0.0
    )
    rates = F.transform(
        "weights", lambda knot_weight: F.try_divide(knot_weight * target, weight)
    )
    source_rates = sources.select(
        "name", "source_size", target.alias("target"), rates.alias("rates")
    )
    total_rates = source_rates.agg(
        *(F.sum(F.col("rates")[knot]) for knot in range(num_knots))
    ).first()
    demand = source_rates.withColumn(
        "demand", F.array(*_integrate_schedule(F.col("rates"), num_knots))
    )
    return broadcast_if_small(demand), [rate or 0.0 for rate in total_rates]


def _checked(schedules: DataFrame) -> tuple[DataFrame, int]:
    """Return the validated schedules and their knot count. Raise `DataError` if any is invalid."""
    per_source = schedules.groupBy("source").agg(
        F.first(F.col("weights").cast("array<double>")).alias("weights"),
        F.count("*").alias("rows"),
    )
    per_source, metrics = checkpoint_with_metrics(
        per_source, knots=F.max(F.array_size("weights"))
    )
    num_knots = max(metrics["knots"] or 0, 2)
    has_valid_weights = F.forall(
        "weights", lambda weight: (weight >= 0) & (weight < math.inf)
    )
    is_valid = (
        has_valid_weights
        & (F.array_size("weights") == num_knots)
        & (F.col("rows") == 1)
    )
    rule = (
        f"each source needs one schedule of {num_knots} weights that are not negative"
    )
    require_no_violations(per_source.filter(~F.coalesce(is_valid, F.lit(False))), rule)
    return per_source, num_knots


def _solve_words_per_weight(
    sources: DataFrame, capacity: Column, volume: float
) -> float:
    """Find the words per unit of weight by water-filling, compensating for exhausted sources."""
    weight, level = F.col("weight"), 0.0
    while True:
        is_exhausted = (weight > 0) & (capacity <= weight * level)
        corpus_size, exhausted_capacity, remaining_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_exhausted, capacity)),
            F.sum(F.when(~is_exhausted, weight)),
        ).first()
        if not remaining_weight:
            return math.inf
        next_level = (
            volume * corpus_size - (exhausted_capacity or 0)
        ) / remaining_weight
        if next_level <= level:
            return level
        level = next_level


def _curriculum_position(offset: Column, total_rates: list[float]) -> Column:
    """Return the cumulative demand of all sources when this source's reaches `offset` words."""
    num_segments = len(total_rates) - 1
    segment = F.size(
        F.filter(F.slice("demand", 2, num_segments - 1), lambda demand: demand < offset)
    )
    area = (offset - F.get("demand", segment)) * num_segments
    rate = F.get("rates", segment)
    slope = F.get("rates", segment + 1) - F.get("rates", segment)
    # Solve rate * fraction + slope * fraction^2 / 2 = area in a form that also works for slope 0.
    root = F.sqrt(F.greatest(rate * rate + 2 * slope * area, F.lit(0.0)))
    fraction = F.least(F.try_divide(2 * area, rate + root), F.lit(1.0))

    rates = F.lit(total_rates)
    start_rate = F.get(rates, segment)
    end_rate = F.get(rates, segment + 1)
    start_demand = F.get(
        F.array(*_integrate_schedule(rates, len(total_rates))), segment
    )
    return (
        start_demand
        + fraction
        * (start_rate + (end_rate - start_rate) * fraction / 2)
        / num_segments
    )
