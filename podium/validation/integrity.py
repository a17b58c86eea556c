"""Integrity checks for the raw layer: event completeness, referential integrity and key uniqueness."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from podium.functions.measures import sum_columns
from podium.functions.medals import (
    COUNT_COLUMNS,
    EVENT_KEY,
    MEDALS,
    has_country,
    medal_flags,
)
from podium.functions.text import fingerprint
from podium.operators.joins import union_all
from podium.sources.scratch import materialize

# Gold-silver-bronze counts for a standard event, one with two bronzes, a tie for gold and a tie for silver.
USUAL_MEDAL_SETS = ("1-1-1", "1-1-2", "2-0-1", "1-2-0")

# The primary key of each lookup table, and each dataset's foreign keys with the table they reference.
LOOKUP_KEYS = {
    "editions": "edition_id",
    "disciplines": "discipline_id",
    "countries": "country_id",
}
_EDITION_AND_DISCIPLINE = {"edition_id": "editions", "discipline_id": "disciplines"}
FOREIGN_KEYS = {
    "editions": {"host_country": "countries"},
    "edition_disciplines": _EDITION_AND_DISCIPLINE,
    "edition_events": _EDITION_AND_DISCIPLINE,
    "edition_event_medals": {**_EDITION_AND_DISCIPLINE, "country": "countries"},
    "edition_medal_summary": {"edition_id": "editions", "noc": "countries"},
    "edition_discipline_medal_summary": {
        **_EDITION_AND_DISCIPLINE,
        "country": "countries",
    },
}

# The columns that should uniquely identify a dataset's rows within an edition.
NATURAL_KEYS = {
    "edition_disciplines": ["discipline_id"],
    "edition_events": ["result_id"],
    "edition_event_medals": ["result_id", "medal", "participant"],
    "edition_medal_summary": ["noc"],
    "edition_discipline_medal_summary": ["discipline_id", "country"],
}


def event_medal_sets(
    edition_events: DataFrame, medal_rows: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return events that are missing from ``edition_events``, have no medals or have unusual medal counts."""
    event_key = [*scope, *EVENT_KEY]
    measure_columns = ["listings", *COUNT_COLUMNS]
    listings = edition_events.select(*event_key, lit(1).alias("listings"))
    medals = medal_rows.select(
        *event_key, *medal_flags(worth=has_country().cast("int"))
    )
    medal_set = concat_ws("-", *COUNT_COLUMNS)
    finding = (
        when(col("listings") == 0, "not_listed")
        .when(medal_set == "0-0-0", "no_medals")
        .when(~medal_set.isin(*USUAL_MEDAL_SETS), "unusual_set")
    )
    return (
        union_all([listings, medals])
        .filter(col("result_id").isNotNull())
        .fillna(0, measure_columns)
        .groupBy(*event_key)
        .agg(*sum_columns(measure_columns))
        .select(*event_key, finding.alias("finding"), *measure_columns)
        .filter(col("finding").isNotNull())
    )


def find_orphan_keys(
    datasets: Mapping[str, DataFrame], scope: Sequence[str] = ()
) -> DataFrame:
    """Return foreign key values in the raw ``datasets`` that are missing from their lookup tables.

    Each dataset is scanned once, and its values are aggregated before the anti join. Editions that a site
    lists without an id are excluded.
    """
    child_tables = {
        name: datasets[name].filter(isnotnull("edition_id")) for name in FOREIGN_KEYS
    }
    foreign_key_values = union_all(
        _extract_foreign_key_values(name, df, scope)
        for name, df in child_tables.items()
    )
    lookup_values = union_all(
        datasets[name].select(
            *scope, lit(name).alias("lookup"), col(key).cast("string").alias("value")
        )
        for name, key in LOOKUP_KEYS.items()
    )
    return (
        foreign_key_values.filter(col("value").isNotNull())
        .groupBy(*scope, "dataset", "column_name", "lookup", "value")
        .agg(count("*").alias("row_count"))
        .join(lookup_values, [*scope, "lookup", "value"], "left_anti")
        .select(
            *scope,
            "dataset",
            "column_name",
            col("value").alias("missing_value"),
            "row_count"
        )
    )


def repeated_keys(
    datasets: Mapping[str, DataFrame], scope: Sequence[str] = ()
) -> DataFrame:
    """Count duplicate natural keys, surplus rows and keys with conflicting rows per dataset and edition."""
    duplicates = union_all(
        _find_duplicate_keys(name, datasets[name], scope) for name in NATURAL_KEYS
    )
    return duplicates.groupBy(*scope, "dataset", "edition_id").agg(
        count("*").alias("repeated_keys"),
        F.sum(col("rows") - 1).alias("surplus_rows"),
        count_if("conflicting").alias("conflicting_keys"),
    )


def validate_medal_rows(
    medal_rows: DataFrame, editions: DataFrame, disciplines: DataFrame
) -> list[DataFrame]:
    """Split medal rows into valid and rejected DataFrames.

    Rejected rows are those the transformation would drop or leave incomplete, and include a ``reason`` column.
    """
    reason = (
        when(~has_country(), "no_country")
        .when(isnull("medal") | ~col("medal").isin(*MEDALS), "other_medal")
        .when(col("known_edition").isNull(), "unknown_edition")
        .when(col("edition_year").isNull(), "no_year")
        .when(col("known_discipline").isNull(), "unknown_discipline")
    )
    known_editions = editions.select(
        "edition_id", "edition_year", lit(True).alias("known_edition")
    )
    known_disciplines = disciplines.select(
        "discipline_id", lit(True).alias("known_discipline")
    )
    checked_df = (
        medal_rows.join(known_editions, "edition_id", "left")
        .join(known_disciplines, "discipline_id", "left")
        .select(*medal_rows.columns, reason.alias("reason"))
    )
    checked_df = materialize(checked_df)
    is_valid = isnull("reason")
    return [checked_df.filter(is_valid).drop("reason"), checked_df.filter(~is_valid)]


def _extract_foreign_key_values(
    dataset_name: str, df: DataFrame, scope: Sequence[str]
) -> DataFrame:
    key_structs = [
        struct(
            lit(column).alias("column_name"),
            lit(lookup).alias("lookup"),
            col(column).cast("string").alias("value"),
        )
        for column, lookup in FOREIGN_KEYS[dataset_name].items()
    ]
    return df.select(
        *scope, lit(dataset_name).alias("dataset"), inline(array(*key_structs))
    )


def _find_duplicate_keys(
    dataset_name: str, df: DataFrame, scope: Sequence[str]
) -> DataFrame:
    key_columns = [*scope, "edition_id", *NATURAL_KEYS[dataset_name]]
    # A key's min and max row hashes differ if and only if its rows conflict. Comparing them avoids a second shuffle.
    row_hash = fingerprint(
        [name for name in df.columns if name not in (*key_columns, "country_name")]
    )
    has_conflict = F.min(row_hash) != F.max(row_hash)
    return (
        df.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(count("*").alias("rows"), has_conflict.alias("conflicting"))
        .filter(col("rows") > 1)
        .select(
            *scope,
            lit(dataset_name).alias("dataset"),
            "edition_id",
            "rows",
            "conflicting"
        )
    )
