"""Explicit schemas for all stored datasets. Reads never use schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PUBLISHED_COUNTS = "gold bigint, silver bigint, bronze bigint, total bigint"
_COMPARED_COUNTS = "edition_id bigint, calculated bigint, published bigint"
_COMPARED_MEDALS = f"gold_calc bigint, silver_calc bigint, bronze_calc bigint, total_calc bigint, {_PUBLISHED_COUNTS}"
_MEDAL_TABLE = (
    "edition_year int, season string, discipline_id string, discipline string, gender string, "
    "country string, gold bigint, silver bigint, bronze bigint, total bigint, weighted bigint"
)

RAW_LAYER = {
    "disciplines": (
        "discipline_id string, discipline string, sport string, season string, on_programme boolean, "
        "sport_id string"
    ),
    "countries": "country_id string, country_name string, competed_in_modern_games boolean, country_group_id string",
    "editions": (
        "edition_id bigint, edition_year int, season string, host_country string, competition string, "
        "note string, url string, participant_note string, medal_events_note string, "
        "participant_count bigint, country_count bigint, medal_event_count bigint, discipline_count bigint"
    ),
    "edition_disciplines": "edition_id bigint, discipline_id string",
    "edition_events": "edition_id bigint, discipline_id string, result_id bigint, event_name string, gender string",
    "edition_event_medals": (
        "edition_id bigint, discipline_id string, result_id bigint, event_name string, medal string, "
        "participant string, country string, gender string"
    ),
    "edition_medal_summary": f"edition_id bigint, noc string, {_PUBLISHED_COUNTS}",
    "edition_discipline_medal_summary": (
        f"edition_id bigint, discipline_id string, country string, {_PUBLISHED_COUNTS}"
    ),
}

INPUTS = {
    "site_pages": (
        "fetch_id bigint, site string, page_path string, fetched_at timestamp, http_status int, html string"
    ),
    "result_updates": (
        "update_id bigint, edition_id bigint, discipline_id string, result_id bigint, event_name string, "
        "gender string, awards array<struct<medal: string, participant: string, country: string>>, "
        "revised_at timestamp, received_at timestamp"
    ),
    "site_medal_table": f"site string, {_MEDAL_TABLE}",
}

CHECK_RESULTS = {
    "check_discipline_counts": _COMPARED_COUNTS,
    "check_event_counts": _COMPARED_COUNTS,
    "check_uncompared_counts": (
        "check_name string, edition_id bigint, reason string, calculated bigint, published bigint"
    ),
    "check_medal_totals": f"edition_id bigint, country string, {_COMPARED_MEDALS}",
    "check_discipline_medal_totals": f"edition_id bigint, discipline_id string, country string, {_COMPARED_MEDALS}",
    "check_summary_levels": f"edition_id bigint, country string, {_COMPARED_MEDALS}",
    "check_event_medal_sets": (
        "edition_id bigint, discipline_id string, result_id bigint, finding string, listings bigint, "
        "gold bigint, silver bigint, bronze bigint"
    ),
    "check_references": "dataset string, column_name string, missing_value string, row_count bigint",
    "check_repeated_keys": (
        "dataset string, edition_id bigint, repeated_keys bigint, surplus_rows bigint, conflicting_keys bigint"
    ),
}

DERIVED = {
    **CHECK_RESULTS,
    "findings": (
        "check_name string, edition_id bigint, country string, measure string, calculated bigint, "
        "published bigint"
    ),
    "medals": (
        "edition_year int, season string, discipline_id string, discipline string, event_name string, "
        "gender string, medal string, country string, participant string"
    ),
    "medal_table": _MEDAL_TABLE,
    "performance_report": (
        "report string, line_no int, edition_year int, season string, discipline_id string, discipline string, "
        "gold bigint, total bigint, weighted bigint, gold_rank int, total_rank int, weighted_rank int, "
        "gold_perc double, total_perc double, weighted_perc double, winner string"
    ),
    "accepted_medals": RAW_LAYER["edition_event_medals"],
    "rejected_medals": f"{RAW_LAYER['edition_event_medals']}, reason string",
    "repaired_medals": RAW_LAYER["edition_event_medals"],
    "repairs": "column_name string, found string, repaired string, row_count bigint",
    "result_versions": (
        "result_id bigint, version_no int, update_id bigint, valid_from timestamp, valid_to timestamp, "
        "award_count int"
    ),
    "share_forecasts": (
        "season string, discipline_id string, country string, edition_year int, previous_share double, "
        "actual_share double, predicted_share double"
    ),
    "share_forecast_errors": "season string, forecasts bigint, model_error double, previous_share_error double",
    "repeat_predictions": (
        "season string, participant string, country string, edition_year int, won_again boolean, probability double"
    ),
    "repeat_prediction_quality": (
        "season string, athletes bigint, repeat_rate double, mean_probability double, area_under_roc double"
    ),
}

SCHEMAS = {**INPUTS, **RAW_LAYER, **DERIVED}

# A layer ingested from web pages spans multiple sites and retains the country names from discipline pages.
PER_SITE_SCHEMAS = {
    **{
        name: f"site string, {columns}"
        for name, columns in {**RAW_LAYER, **DERIVED}.items()
    },
    "edition_discipline_medal_summary": (
        "site string, edition_id bigint, discipline_id string, country_name string, country string, "
        f"{_PUBLISHED_COUNTS}"
    ),
}


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``. Raise if any column is missing."""
    target_schema = StructType.fromDDL(schema)
    if missing_cols := set(target_schema.names) - set(df.columns):
        raise ValueError(f"the rows lack the declared columns {sorted(missing_cols)}")
    return df.to(target_schema)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty and can prune from query plans."""
    return spark.createDataFrame([], schema).limit(0)
