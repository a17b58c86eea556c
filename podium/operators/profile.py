"""Profile the columns of multiple datasets in one job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, posexplode

from podium.functions.measures import sum_if
from podium.operators.joins import union_all

_INTEGRAL_TYPES = {"boolean", "tinyint", "smallint", "int", "bigint"}
_COUNT_COLUMNS = ("row_count", "null_count", "distinct_count")


def profile_columns(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per dataset and column with exact row, null and distinct counts."""
    columns_by_type = {}
    for dataset, df in datasets.items():
        for name, data_type in df.dtypes:
            common_type = "bigint" if data_type in _INTEGRAL_TYPES else "string"
            columns_by_type.setdefault(common_type, {}).setdefault(dataset, []).append(
                name
            )
    return union_all(
        _profile_columns_as_type(datasets, columns, data_type)
        for data_type, columns in columns_by_type.items()
    )


def _profile_columns_as_type(
    datasets: Mapping[str, DataFrame],
    columns: Mapping[str, Sequence[str]],
    data_type: str,
) -> DataFrame:
    """Unpivot the columns and count their values, using compact integer column IDs until the final aggregation."""
    unpivoted, labels = [], []
    for dataset, names in columns.items():
        df = datasets[dataset]
        values = posexplode(
            array(*(col(name).cast(data_type) for name in names))
        ).alias("index", "value")
        unpivoted.append(
            df.select(values).select((col("index") + len(labels)).alias("id"), "value")
        )
        labels += [(dataset, name, df.columns.index(name) + 1) for name in names]
    value_counts = (
        union_all(unpivoted)
        .groupBy("id", "value")
        .count()
        .select("id", "count", col("value").isNull().alias("is_null"))
    )
    # Zero-count placeholder rows keep the columns of empty datasets in the profile.
    placeholders = value_counts.sparkSession.range(
        len(labels), numPartitions=1
    ).withColumn("count", lit(0))
    label_cols = [
        lit(list(field_values))[col("id").cast("int")] for field_values in zip(*labels)
    ]
    return (
        union_all([value_counts, placeholders])
        .groupBy("id")
        .agg(
            *label_cols,
            F.sum("count"),
            sum_if(col("is_null"), "count"),
            count_if(~col("is_null"))
        )
        .drop("id")
        .toDF("dataset", "column_name", "column_no", *_COUNT_COLUMNS)
    )
