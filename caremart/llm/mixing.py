"""Temperature sampling: flatten the token distribution across sources and sample to a budget.

A source with token share ``p`` is weighted in proportion to ``p ** exponent``: 1 keeps the natural
distribution and 0 makes it uniform. The exponent is lowered until the weights reach a target
entropy, or until the smallest source would exceed the epoch limit.

Each source's documents are hashed into a fixed number of blocks. Every epoch visits the blocks in a
new random order, and the last epoch stops when the source's token quota is reached. Window
partitions are bounded by the number of blocks. Only block totals are shuffled, unless there are too
many sources to broadcast their schedules. In that case, documents are joined to the schedules on
source and block, which avoids skew from large sources. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.llm.frames import (
    fits_broadcast,
    broadcast_or_join_groups,
    unique_column_name,
)
from caremart.operators.joins import join_aggregate
from caremart.storage import materialize

# Each pass over the source totals evaluates every midpoint reachable in six bisection steps.
_HALVINGS_PER_PASS, _PASSES = 6, 4
DEFAULT_NUM_BLOCKS = 4096


@dataclass(frozen=True)
class MixTarget:
    """Target entropy and size limits for a data mixture.

    Attributes:
        entropy: Target entropy of the weights, as a fraction of the entropy of uniform weights. A
            corpus that already meets this target keeps its natural distribution.
        max_epochs: Maximum number of passes over a source. Takes precedence over ``entropy``.
        budget_tokens: Total tokens in the mixture. Defaults to the size of the corpus.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget_tokens: int | None = None

    def __post_init__(self):
        if (
            not 0 <= self.entropy <= 1
            or self.max_epochs <= 0
            or (self.budget_tokens or 0) < 0
        ):
            raise ValueError(f"impossible target: {self}")


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    blocks: int = DEFAULT_NUM_BLOCKS,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each source to its weighted share of the token budget.

    Each source ends up within half a block of its quota. The result depends only on the input rows
    and the seed. ``tokens`` is a document's token count, by default the word count of ``text``.

    A null source is treated as its own source. Null token counts are treated as 0, and sources with
    no tokens are excluded. Rows with the same id, or with null ids, hash to the same block and are
    sampled together. Documents are never truncated: one is included in the final partial epoch only
    if more than half of its block fits the remaining quota. Empty input produces empty output.

    Returns:
        One row per sampled copy of a document, with the input columns, the source's ``weight``, a
        zero-based ``epoch`` and a ``position`` between 0 and 1. Sorting by position interleaves the
        sources evenly. Existing columns with any of these three names are overwritten.
    """
    token_count = word_count("text") if tokens is None else F.coalesce(tokens, F.lit(0))
    block = _block(seed, id_col, blocks)
    block_sizes = materialize(
        docs.select(
            F.col(source_col).alias("source"),
            block.alias("block"),
            token_count.alias("tokens"),
        )
        .groupBy("source", "block")
        .agg(F.sum("tokens").alias("tokens"))
    )
    totals = materialize(
        block_sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    )
    schedules = materialize(
        _build_sampling_schedules(
            block_sizes, compute_source_weights(totals, target), seed
        )
    )

    schedule_col = unique_column_name(docs, "schedule")
    epoch_col = unique_column_name(docs, "use")
    schedule = F.col(schedule_col)
    schedule_struct = F.struct("*").alias(schedule_col)
    same_source = F.col(source_col).eqNullSafe(schedule["source"])
    if fits_broadcast(schedules):
        scheduled_df = docs.join(
            F.broadcast(schedules.select(schedule_struct)), same_source
        )
    else:
        block_schedules = join_aggregate(
            block_sizes.drop("tokens"), schedules, ["source"], "inner"
        )
        scheduled_df = docs.join(
            block_schedules.select(schedule_struct),
            same_source & (block == schedule["block"]),
        )

    full_epochs = schedule["whole_epochs"]
    cutoff_key = schedule["last_turn"]
    in_last_epoch = (
        _block_shuffle_key(seed, F.col(source_col), full_epochs, block) <= cutoff_key
    )
    num_copies = full_epochs + F.coalesce(in_last_epoch.cast("long"), F.lit(0))
    progress = F.col(epoch_col) + _to_unit_interval(
        _block_shuffle_key(seed, F.col(source_col), F.col(epoch_col), block)
    )
    position = F.try_divide(
        progress, full_epochs + F.coalesce(_to_unit_interval(cutoff_key), F.lit(0.0))
    )
    epochs = F.when(num_copies > 0, F.sequence(F.lit(0).cast("long"), num_copies - 1))
    return (
        scheduled_df.withColumn(epoch_col, F.explode(epochs))
        .withColumns(
            {
                "weight": schedule["weight"],
                "epoch": F.col(epoch_col),
                "position": position,
            }
        )
        .drop(schedule_col, epoch_col)
    )


def with_positions(
    mixed_df: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    blocks: int = DEFAULT_NUM_BLOCKS,
    seed: int = 0,
) -> DataFrame:
    """Recompute ``position`` for a mixture that was stored with only the document columns.

    Identical rows are treated as successive epochs of one document, and only those rows are
    shuffled to assign epoch numbers. Positions match those of ``mix_sources`` to within one block.
    """
    epoch_col, key_col, span_col, count_col = (
        unique_column_name(mixed_df, name) for name in ("use", "key", "span", "size")
    )
    source = F.col(source_col)
    row_hash = F.xxhash64(F.struct("*"))

    def epoch_progress(epoch: Column) -> Column:
        shuffle_key = _block_shuffle_key(
            seed, source, epoch.cast("long"), _block(seed, id_col, blocks)
        )
        return epoch + _to_unit_interval(shuffle_key)

    by_document = mixed_df.withColumn(key_col, row_hash).groupBy(
        source_col, id_col, key_col
    )
    by_source = by_document.agg(F.count("*").alias(count_col)).groupBy(
        F.xxhash64(source).alias(key_col)
    )
    spans = by_source.agg(
        F.max(epoch_progress(F.col(count_col) - 1)).alias(span_col),
        F.sum(count_col).alias(count_col),
    )
    keyed_df = mixed_df.withColumn(key_col, F.xxhash64(source))
    joined_df = broadcast_or_join_groups(
        keyed_df, materialize(spans), key_col, count_col, by=id_col
    ).drop(key_col, count_col)

    # A document repeats only if its source's span reaches the document's block in the second epoch.
    is_repeated = epoch_progress(F.lit(1)) <= F.col(span_col)
    row_number = F.row_number().over(
        Window.partitionBy(source_col, id_col, key_col).orderBy(key_col)
    )
    repeated_df = (
        joined_df.where(is_repeated)
        .withColumn(key_col, row_hash)
        .withColumn(epoch_col, row_number - 1)
    )
    numbered_df = (
        joined_df.where(~is_repeated)
        .withColumn(epoch_col, F.lit(0))
        .unionByName(repeated_df.drop(key_col))
    )
    return numbered_df.withColumn(
        "position", F.try_divide(epoch_progress(F.col(epoch_col)), span_col)
    ).drop(epoch_col, span_col)


def compute_source_weights(
    totals: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Compute ``exponent``, ``weight`` and token ``quota`` for each source with ``tokens > 0``."""
    sources = totals.where(F.col("tokens") > 0)
    num_sources, total_tokens, min_tokens = sources.agg(
        F.count("*"), F.sum("tokens"), F.min("tokens")
    ).first()
    exponent, normalizer, budget = 1.0, 1.0, 0
    share = F.col("tokens") / (total_tokens or 1)
    if num_sources:
        budget = total_tokens if target.budget_tokens is None else target.budget_tokens
        if budget > target.max_epochs * total_tokens:
            raise ValueError(
                f"{target.max_epochs} epochs of {total_tokens} tokens cannot fill {budget}"
            )
        exponent, normalizer = _bisect_exponent(
            sources.select(share.alias("share")),
            entropy=target.entropy * math.log(num_sources),
            smallest_share=min_tokens / total_tokens,
            max_smallest_weight=target.max_epochs * min_tokens / max(budget, 1),
        )
    weight = F.pow(share, exponent) / normalizer
    quota = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect_exponent(
    shares: DataFrame, entropy: float, smallest_share: float, max_smallest_weight: float
) -> tuple[float, float]:
    """Return the lowest exponent within both limits, and the sum of ``share ** exponent``.

    Both the entropy and the smallest source's weight increase as the exponent decreases.
    """
    low, high, normalizer = 0.0, 1.0, 1.0
    num_intervals = 2**_HALVINGS_PER_PASS
    for _ in range(_PASSES):
        grid = [
            low + (high - low) * step / num_intervals
            for step in range(1, num_intervals)
        ]
        power = F.pow("share", "exponent")
        sums_df = (
            shares.withColumn("exponent", F.explode(F.lit(grid)))
            .groupBy("exponent")
            .agg(F.sum(power), F.sum(power * F.log("share")))
        )
        sums = {
            exponent: (power_sum, log_moment)
            for exponent, power_sum, log_moment in sums_df.collect()
        }
        for _ in range(_HALVINGS_PER_PASS):
            mid = (low + high) / 2
            power_sum, log_moment = sums[mid]
            entropy_reached = (
                math.log(power_sum) - mid * log_moment / power_sum >= entropy - 1e-12
            )
            if entropy_reached or smallest_share**mid / power_sum > max_smallest_weight:
                low = mid
            else:
                high, normalizer = mid, power_sum
    return high, normalizer


def _build_sampling_schedules(
    block_sizes: DataFrame, weights: DataFrame, seed: int
) -> DataFrame:
    """Return each source's weight, full epoch count and shuffle key cutoff for its partial epoch."""
    budgets = weights.select(
        "source",
        "weight",
        F.expr("quota div tokens").alias("whole_epochs"),
        (F.col("quota") % F.col("tokens")).alias("rest"),
    )
    shuffle_key = _block_shuffle_key(
        seed, F.col("source"), F.col("whole_epochs"), F.col("block")
    )
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("source").orderBy("turn")
    )
    return (
        join_aggregate(block_sizes, budgets, ["source"], "inner")
        .withColumn("turn", shuffle_key)
        .withColumn("fits", cumulative_tokens - F.col("tokens") / 2 < F.col("rest"))
        .groupBy("source", "weight", "whole_epochs")
        .agg(F.max(F.when(F.col("fits"), F.col("turn"))).alias("last_turn"))
    )


def _block(seed: int, id_col: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(blocks))


def _block_shuffle_key(
    seed: int, source: Column, epoch: Column, block: Column
) -> Column:
    """Return the pseudorandom sort key that orders a source's blocks within an epoch."""
    return F.xxhash64(F.lit(seed), source, epoch, block)


def _to_unit_interval(shuffle_key: Column) -> Column:
    return shuffle_key / float(2**64) + 0.5
