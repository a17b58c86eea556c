"""Link strings within edit distance 1 without pairwise comparison.

Split a string into a prefix and a suffix, optionally dropping the character at the split point. Two
strings are within one insertion, deletion or substitution if and only if they can produce the same
prefix and suffix. All strings sharing a split therefore match, and linking each to the minimum node
among them gives the same connected components as linking all pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    left,
    length,
    lit,
    right,
    sequence,
    substr,
    when,
    xxhash64,
)

from podium.sources.scratch import materialize

# Number of segments per string, used to narrow down the position of an edit.
_NUM_SEGMENTS = 3

# A ``rest`` hash seen this many times in the sample is a hot key, too large to shuffle to one task.
_HOT_KEY_SAMPLE_COUNT = 10
_SAMPLE_FRACTION = 0.001


def find_one_edit_edges(df: DataFrame, blocking_cols: Sequence[str]) -> DataFrame:
    """Return edges (node, other) with the same connectivity as all same-block pairs within edit distance 1.

    ``df`` must contain ``blocking_cols``, ``text`` and a unique bigint ``node``. It is scanned three times.
    """
    candidates = materialize(_find_candidate_segments(df, blocking_cols))
    splits = _hash_splits(
        materialize(candidates.join(df.select("node", "text"), "node"))
    )
    node_bounds = splits.groupBy("rest", "cut").agg(
        F.min("node").alias("other"), F.max("node").alias("greatest")
    )
    shared_splits = materialize(
        node_bounds.filter(col("other") < col("greatest")).drop("greatest")
    )
    return (
        splits.join(shared_splits, ["rest", "cut"])
        .filter(col("node") != col("other"))
        .select("node", "other")
    )


def _find_candidate_segments(df: DataFrame, blocking_cols: Sequence[str]) -> DataFrame:
    """Prefilter ``_explode_segments`` to rows that may share a ``rest`` hash, in one shuffle that omits the text.

    Segments with a hot ``rest`` key are always kept, and are salted to avoid skew. Sampling is used only to
    detect hot keys: missing one slows the job but produces the same edges.
    """
    sample_counts = (
        _explode_segments(df.sample(_SAMPLE_FRACTION, seed=0), blocking_cols)
        .groupBy("rest")
        .count()
    )
    hot_keys = materialize(sample_counts.filter(col("count") >= _HOT_KEY_SAMPLE_COUNT))
    salted_window = Window.partitionBy("rest", "spread")
    # If no string drops a character, only exact duplicates match. Non-empty ones also match in another group.
    is_required = bool_or((col("dropped") == 1) | col("is_empty")).over(salted_window)
    return (
        _explode_segments(df, blocking_cols)
        .select(
            "rest", "node", "dropped", "part", (col("text") == "").alias("is_empty")
        )
        .join(hot_keys, "rest", "left")
        .withColumn("spread", when(isnotnull("count"), col("node")))
        .withColumn(
            "is_shared",
            isnotnull("spread") | ((count("*").over(salted_window) > 1) & is_required),
        )
        .filter("is_shared")
        .select("rest", "node", "dropped", "part")
    )


def _explode_segments(df: DataFrame, blocking_cols: Sequence[str]) -> DataFrame:
    """Return one row per string and range of split points, with ``rest``, a hash of the text outside that range.

    An edit affects one segment of the longer string and leaves the remainder unchanged. A segment therefore
    needs splitting only if another string has the same remainder, which prunes nearly all splits.
    """
    remainder_hash = xxhash64(
        *blocking_cols,
        "end",
        left("text", "start"),
        right("text", _longer_length() - col("end"))
    )
    return (
        df.select(*blocking_cols, "node", "text", explode(lit([0, 1])).alias("dropped"))
        .withColumn("part", explode(lit(list(range(_NUM_SEGMENTS)))))
        .withColumns(_segment_bounds())
        .filter(col("start") < col("end"))
        .withColumn("rest", remainder_hash)
    )


def _longer_length() -> Column:
    return length("text") + 1 - col("dropped")


def _segment_bounds() -> dict[str, Column]:
    boundary_indices = {"start": col("part"), "end": col("part") + 1}
    return {
        name: (_longer_length() * index / _NUM_SEGMENTS).cast("int")
        for name, index in boundary_indices.items()
    }


def _hash_splits(segments: DataFrame) -> DataFrame:
    """Encode each split as two 64-bit hashes, so that its shuffle size is independent of string length."""
    split_pos = col("at")
    prefix = left("text", split_pos)
    suffix = substr("text", split_pos + col("dropped") + 1)
    return (
        segments.withColumns(_segment_bounds())
        .withColumn("at", explode(sequence("start", col("end") - 1)))
        .select("node", "rest", xxhash64(split_pos, suffix, prefix).alias("cut"))
    )
