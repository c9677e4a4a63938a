"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of its shuffled documents, repeated for the allowed number of epochs. A
copy's virtual finish time is the source's cumulative word count, including that copy, divided by
the source's target. Ordering by finish time keeps the sources at their target proportions
throughout the mix. All running totals are range-partitioned, so neither a very large source nor a
large number of sources ends up in a single task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.running_totals import with_running_totals
from firmlake.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    get_shuffle_partitions,
    store,
)
from firmlake.llm.words import WORD
from firmlake.operators.joins import lookup_join

_ROW_KEY = f"struct<document {DOCUMENT_KEY}, source string>"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` is either a mapping from source to weight, where missing sources get zero, or a
    sequence assigned round-robin to the sources in code point order, nulls last. The total budget
    is ``budget_share`` times the corpus word count. Each target is capped at ``max_epochs`` times
    its source's word count, and the excess is redistributed to the other sources by weight.
    ``seed`` determines the document order.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken, source, positions) for each row.

    ``size`` is the word count, ``taken`` is the number of words sampled including repeats, and
    ``positions`` holds the word offset of each copy in the mix. Documents are never split, so a
    source deviates from its target by less than one of its documents. The budget is never exceeded.

    Null is treated as a separate source. Null, empty and blank texts have size 0 and are not
    sampled; long texts are counted in full. Null ids and duplicate rows get no special handling.
    Ties in finish time are broken by source and then by shuffled order, so results are
    deterministic regardless of input partitioning. Columns other than doc_id, text and source are
    ignored, and empty input produces empty output.
    """
    doc_sizes, targets, schedule, _ = _build_schedule(documents, config)
    positions = schedule.groupBy("row").agg(
        F.sort_array(F.collect_list("position")).alias("positions")
    )
    return (
        lookup_join(
            doc_sizes.join(positions, "row", "left"),
            targets,
            ["source"],
            nulls_match=True,
        )
        .withColumn("positions", F.coalesce("positions", F.array()))
        .selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "size * array_size(positions) AS taken",
            "source",
            "positions",
        )
    )


def mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix planned by :func:`plan_mix`: one full row per sampled copy, in schedule order.

    Rows with the same id, text and source are treated as interchangeable.
    """
    _, _, schedule, budget = _build_schedule(documents, config)
    join_key = F.struct(document_key(), _source_column()).cast(_ROW_KEY)
    keyed_rows = documents.select(join_key.alias("key"), F.struct("*").alias("whole"))
    scheduled_keys = schedule.select(
        F.struct("document", "source").alias("key"), "position"
    )
    # Positions are spread evenly over the budget, so range partitioning needs no sampling pass.
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    return (
        scheduled_keys.join(keyed_rows.dropDuplicates(["key"]), "key")
        .repartitionById(
            n_partitions, (F.col("position") / (budget + 1) * n_partitions).cast("int")
        )
        .sortWithinPartitions("position")
        .select("whole.*")
    )


def compute_source_targets(
    source_sizes: DataFrame, config: MixConfig, budget: float
) -> DataFrame:
    """Add ``target`` to (source, source_size), allocating the budget by weight up to each cap.

    Uses water-filling: as the level (words per unit of weight) rises, sources reach their caps in
    order. Treating each prefix of that order as capped gives a candidate level for the remaining
    sources, and the true level is the largest candidate.
    """
    weighted_sources = store(
        _with_weights(source_sizes, config.weights).withColumn(
            "cap", F.col("source_size") * float(config.max_epochs)
        )
    )
    running_totals = with_running_totals(
        weighted_sources.filter("weight > 0").withColumn(
            "full_at", F.expr("cap / weight")
        ),
        ["full_at", "source"],
        words_used=F.col("cap"),
        weight_used=F.col("weight"),
    )
    remaining_weight = F.greatest(
        _total(weighted_sources, "weight") - F.col("weight_used"), "weight"
    )
    words_per_weight = (
        running_totals.select(
            F.max((budget - F.col("words_used")) / remaining_weight)
        ).first()[0]
        or 0.0
    )
    target = F.least("cap", F.col("weight") * words_per_weight)
    return weighted_sources.select("source", "source_size", target.alias("target"))


def _total(df: DataFrame, column: str) -> float:
    return df.select(F.sum(column)).first()[0] or 0


def _source_column() -> Column:
    return F.col("source").cast("string")


def _with_weights(
    source_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return source_sizes.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    with_null_flag = source_sizes.withColumn("unnamed", F.isnull("source"))
    ranked = with_running_totals(with_null_flag, ["unnamed", "source"], rank=F.lit(1))
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", weight_array[(F.col("rank") % len(weights)).cast("int")]
    )


def _build_schedule(
    documents: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame, DataFrame, float]:
    """Return the document sizes, source targets, scheduled copies and word budget."""
    doc_sizes = store(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            document_key().alias("document"),
            _source_column().alias("source"),
            F.zeroifnull(F.regexp_count("text", F.lit(WORD)))
            .cast("long")
            .alias("size"),
        )
    )
    source_sizes = store(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    budget = config.budget_share * _total(source_sizes, "source_size")
    targets = compute_source_targets(source_sizes, config, budget)

    with_sort_key = doc_sizes.filter("size > 0").withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "document")
    )
    queued = with_running_totals(
        with_sort_key, ["draw", "document", "row"], ["source"], ahead=F.col("size")
    )
    # Drop copies that start at or past their source's target, even if others leave budget unused.
    copies = store(
        lookup_join(queued, targets, ["source"], nulls_match=True)
        .withColumn(
            "epoch", F.explode(F.lit(list(range(math.ceil(config.max_epochs)))))
        )
        .withColumn("start", F.expr("epoch * source_size + ahead"))
        .filter("start < target")
        .withColumn("finish", F.expr("(start + size) / target"))
        .select("row", "document", "source", "size", "start", "finish")
    )
    schedule = with_running_totals(
        copies, ["finish", "source", "start"], position=F.col("size")
    )
    return (
        doc_sizes,
        targets,
        schedule.filter(F.col("position") + F.col("size") <= budget),
        budget,
    )
