"""Compute cosine similarity for a bounded set of items with any number of features."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, least, lit, sqrt, struct, when

from podium.operators.latest import first_per_key

# Items per tile in the matrix multiplication; bounds task memory regardless of the total item count.
_TILE = 512
_SIMILARITY_DECIMALS = 9


def nearest_neighbours(
    df: DataFrame, item: str, feature_cols: Sequence[str], value_col: str, limit: int
) -> DataFrame:
    """Return each item's ``limit`` nearest neighbours as (item, neighbour, neighbour_no, similarity).

    Similarities are compared to nine decimal places, and ties are broken by neighbour name.
    """
    order_by = [F.round("similarity", _SIMILARITY_DECIMALS).desc(), "neighbour"]
    nearest = first_per_key(
        cosine_similarities(df, item, feature_cols, value_col), [item], order_by, limit
    )
    return nearest.select(
        item, "neighbour", col("position").alias("neighbour_no"), "similarity"
    )


def cosine_similarities(
    df: DataFrame, item: str, feature_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return (item, neighbour, similarity) for each pair of items that share a feature.

    ``df`` must have one positive value per item and feature. A self-join would emit every item pair for
    every feature. Instead, the matrix is partitioned by feature, each task multiplies its block by that
    block's transpose, and Spark sums the partial products.
    """
    entry = struct(
        col(item).alias("item"), col(value_col).cast("double").alias("value")
    )
    dot_products = (
        df.groupBy(*feature_cols)
        .agg(collect_list(entry).alias("entries"))
        .select("entries")
        .mapInArrow(_partial_products, "item string, neighbour string, product double")
        .groupBy("item", "neighbour")
        .agg(F.sum("product").alias("product"))
    )
    is_self = col("item") == col("neighbour")
    norm = F.max(when(is_self, sqrt("product")))
    norm_product = norm.over(Window.partitionBy("item")) * norm.over(
        Window.partitionBy("neighbour")
    )
    return (
        dot_products.withColumn(
            "similarity", least(col("product") / norm_product, lit(1.0))
        )
        .filter(~is_self)
        .select(col("item").alias(item), "neighbour", "similarity")
    )


def _partial_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch["entries"].flatten()
        items = entries.field("item").dictionary_encode()
        feature_idx = pc.list_parent_indices(batch["entries"]).to_numpy()
        item_idx = items.indices.to_numpy()
        values = entries.field("value").to_numpy()
        tile_starts = range(0, len(items.dictionary), _TILE)
        for left_start in tile_starts:
            left = _build_dense_tile(
                feature_idx, item_idx - left_start, values, len(batch)
            )
            for right_start in tile_starts:
                right = (
                    left
                    if right_start == left_start
                    else _build_dense_tile(
                        feature_idx, item_idx - right_start, values, len(batch)
                    )
                )
                products = left.T @ right
                left_idx, right_idx = products.nonzero()
                yield pa.record_batch(
                    {
                        "item": items.dictionary.take(left_idx + left_start),
                        "neighbour": items.dictionary.take(right_idx + right_start),
                        "product": products[left_idx, right_idx],
                    }
                )


def _build_dense_tile(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    in_tile = (columns >= 0) & (columns < _TILE)
    tile = np.zeros((num_rows, columns[in_tile].max() + 1))
    tile[rows[in_tile], columns[in_tile]] = values[in_tile]
    return tile
