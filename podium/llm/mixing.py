"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

Each source is assigned a target word count, and its documents are replicated as many whole times as fit
into that target. To fill the remainder, documents are ranked by random odds divided by the odds of their
inclusion probability, and those with the smallest ranks get one extra copy. The sample size is measured in
words, like the targets, so a source misses its target by at most half a document.

To avoid sorting an entire source, a histogram of the ranks locates the bucket containing the cutoff, and
only that bucket is sorted. For a source with n documents, the histogram and bucket each have about sqrt(n) rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lag,
    least,
    lit,
    log1p,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from podium.functions.measures import coalesce_zero, sum_if
from podium.llm.expressions import coalesce_empty, word_count
from podium.operators.ordered_groups import rank_overall
from podium.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Sampling configuration for mixing sources.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned
    cyclically to the sources in code point order, nulls last. The total word budget is ``volume`` times the
    corpus word count. Each source is capped at ``max_copies`` times its own size, and the excess is redistributed
    by weight. Within a source, the probability of an extra copy is proportional to ``importance`` applied to the
    document size. The default downweights very short documents without strongly favouring very long ones.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    volume: float = 1.5
    max_copies: int = 2
    importance: Callable[[Column], Column] = log1p
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "a mix needs weights and a volume that are not negative, and at least one copy"
            )


def allocate_copies(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return (doc_id, source, size, source_size, target, copies) for each row of ``docs`` (doc_id, text, source).

    Sizes and targets are word counts. Null is treated as a separate source. A document with no words gets only
    its source's whole copies, and a source with no words gets none. Sampling depends only on seed, id and size,
    so it is deterministic. Duplicate rows, and same-size rows with a null id, tie and are sampled together.
    """
    doc_sizes = _compute_doc_sizes(docs)
    allocated = _with_copies(doc_sizes, _build_sampling_plan(doc_sizes, config), config)
    return allocated.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Replicate each row of ``docs`` according to ``allocate_copies``. Text is read twice, not materialized."""
    rows = docs.select(
        struct("*").alias("row"), "doc_id", "source", word_count("text").alias("size")
    )
    allocated = _with_copies(
        rows, _build_sampling_plan(_compute_doc_sizes(docs), config), config
    )
    return allocated.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )


def _with_copies(doc_sizes: DataFrame, plan: DataFrame, config: MixConfig) -> DataFrame:
    extra_copy = coalesce_zero((_pareto_rank(config) <= col("last_rank")).cast("int"))
    return _join_source(doc_sizes, plan).withColumn(
        "copies", col("whole_copies") + extra_copy
    )


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's target and cutoff rank (``last_rank``), which is null if no document is sampled."""
    targets = materialize(_compute_source_targets(doc_sizes, config))
    rank = col("rank")
    remainder = col("remainder")

    def rank_candidates(per_source: DataFrame) -> DataFrame:
        candidates = (
            _join_source(doc_sizes, per_source)
            .withColumn("rank", _pareto_rank(config))
            .filter(rank.isNotNull())
        )
        return candidates.withColumn(
            "bucket", floor(sqrt("n_docs") * rank / (1 + rank))
        )

    bucket_window = Window.partitionBy("source").orderBy("bucket")
    cutoff_buckets = (
        rank_candidates(targets)
        .groupBy("source", "remainder", "bucket")
        .agg(F.sum("size").alias("words"), F.max(rank).alias("highest"))
        .withColumn("words_before", F.sum("words").over(bucket_window) - col("words"))
        .withColumn("rank_before", lag("highest").over(bucket_window))
        .filter(col("words_before") < remainder)
        .groupBy("source")
        .agg(
            F.max(
                struct(
                    col("bucket").alias("last_bucket"), "words_before", "rank_before"
                )
            ).alias("last")
        )
        .select("source", "last.*")
    )

    rank_window = Window.partitionBy("source").orderBy(rank)
    midpoint = col("words_before") + F.sum("words").over(rank_window) - col("words") / 2
    cutoff_ranks = (
        rank_candidates(materialize(_join_source(targets, cutoff_buckets)))
        .filter(col("bucket") == col("last_bucket"))
        .groupBy("source", "remainder", "words_before", "rank_before", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "reached", when(midpoint <= remainder, rank).otherwise(col("rank_before"))
        )
        .groupBy("source")
        .agg(F.max("reached").alias("last_rank"))
    )
    return materialize(_join_source(targets, cutoff_ranks))


def _pareto_rank(config: MixConfig) -> Column:
    """Return random odds divided by inclusion odds: 0 if the inclusion probability is 1, null if it is 0."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "size"), 12) + 0.5
    ) / 2.0**52
    expected = coalesce_zero(
        try_divide(
            col("remainder") * config.importance(col("size")), col("important_words")
        )
    )
    inclusion_prob = least(expected, lit(1.0))
    return uniform / (1 - uniform) * try_divide(1 - inclusion_prob, inclusion_prob)


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    size = col("size")
    source_size = col("source_size")
    # Sum as decimals so the result is independent of row order and the ranks are deterministic.
    weighted_words = F.sum(
        (config.importance(size) * size).cast("decimal(28, 4)")
    ).cast("double")
    sources = doc_sizes.groupBy("source").agg(
        count("*").alias("n_docs"),
        F.sum(size).alias("source_size"),
        weighted_words.alias("important_words"),
    )
    sources = materialize(
        _with_weights(sources, config.weights).withColumn(
            "ceiling", source_size * config.max_copies
        )
    )
    target = least(
        col("weight") * _solve_words_per_weight(sources, config.volume),
        col("ceiling").cast("double"),
    )
    return (
        sources.withColumn("target", target)
        .withColumn(
            "whole_copies",
            coalesce_zero(floor(try_divide("target", source_size))).cast("int"),
        )
        .withColumn("remainder", col("target") - col("whole_copies") * source_size)
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = rank_overall(
        sources, [isnull("source"), coalesce_empty("source")], unique=[], name="place"
    )
    weight_array = lit([float(weight) for weight in weights])
    return ranked.withColumn("weight", weight_array[(col("place") - 1) % len(weights)])


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Find the words per unit of weight that meet the budget, by water-filling until no more sources hit their cap."""
    level = 0.0
    while True:
        is_capped = col("ceiling") < col("weight") * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            sum_if(is_capped, "ceiling"),
            sum_if(~is_capped, "weight"),
        ).first()
        next_level = (
            (volume * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _join_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    """Null-safe left join on source. Spark broadcasts a small materialized table; otherwise AQE handles skew."""
    per_source = per_source.withColumnRenamed("source", "same_source")
    return df.join(
        per_source, col("source").eqNullSafe(col("same_source")), "left"
    ).drop("same_source")
