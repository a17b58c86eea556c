"""Standardise codes and labels that differ from a canonical value only in case or surrounding whitespace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from podium.functions.medals import MEDALS
from podium.functions.text import ascii_lower, trim_whitespace
from podium.operators.joins import union_all

GENDERS = ("Men", "Women", "Mixed", "Open")
REPAIRED_COLUMNS = ("discipline_id", "medal", "country", "gender")


def find_repairs(
    medal_rows: DataFrame, disciplines: DataFrame, countries: DataFrame
) -> DataFrame:
    """Map each column's non-canonical values (``found``) to canonical ones (``repaired``), with row counts.

    Ambiguous values that match more than one canonical value are skipped.
    """
    single_row_df = medal_rows.sparkSession.range(1, numPartitions=1)
    allowed_values = {
        "discipline_id": disciplines.select("discipline_id"),
        "medal": single_row_df.select(explode(lit(list(MEDALS)))),
        "country": countries.select("country_id"),
        "gender": single_row_df.select(explode(lit(list(GENDERS)))),
    }
    canonical_values = union_all(
        df.toDF("value").withColumn("column_name", lit(name))
        for name, df in allowed_values.items()
    )
    match_key = ascii_lower(trim_whitespace(col("value"))).alias("plain")
    lookup_df = canonical_values.groupBy("column_name", match_key).agg(
        F.min("value").alias("repaired"), count("*").alias("meanings")
    )
    return (
        medal_rows.groupBy(*REPAIRED_COLUMNS)
        .count()
        .unpivot("count", list(REPAIRED_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(match_key, F.sum("count").alias("row_count"))
        .join(lookup_df.filter(col("meanings") == 1), ["column_name", "plain"])
        .filter(col("value") != col("repaired"))
        .select("column_name", col("value").alias("found"), "repaired", "row_count")
    )


def apply_repairs(medal_rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """Replace values in ``medal_rows`` using the mapping returned by ``find_repairs``."""
    df = medal_rows
    for name in REPAIRED_COLUMNS:
        column_repairs = repairs.filter(col("column_name") == name).select(
            col("found").alias(name), "repaired"
        )
        df = (
            df.join(column_repairs, name, "left")
            .withColumn(name, coalesce("repaired", name))
            .drop("repaired")
        )
    return df.select(*medal_rows.columns)
