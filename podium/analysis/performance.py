"""Performance of a single country by games, discipline and event.

Ranks and available medals are computed over all countries before filtering to the target country. ``scope``
lists the columns, such as ``site``, that partition the input into independent datasets. Input counts must
include ``total`` and ``weighted``, which are summed rather than recomputed.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    first,
    isnotnull,
    lit,
    min_by,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from podium.analysis.standings import MEASURES, RANK_COLUMNS, standings
from podium.analysis.tally import tally_dated_medals
from podium.functions.measures import sign_label, share_within, sum_if, sum_columns
from podium.functions.medals import DISCIPLINE_KEY, GAMES_KEY
from podium.operators.calendar import with_calendar
from podium.operators.joins import union_all
from podium.operators.ordered_groups import rank_overall

SHARE_COLUMNS = tuple(f"{measure}_perc" for measure in MEASURES)

_NAMED_DISCIPLINE_KEY = (*DISCIPLINE_KEY, "discipline")
# Report section -> (descending sort column or None, output columns).
_GAMES_PARTS = {
    "standings_winner": (None, [*MEASURES, *RANK_COLUMNS, "winner"]),
    "share_of_edition": ("weighted_perc", [*RANK_COLUMNS, *SHARE_COLUMNS]),
}
_DISCIPLINE_PARTS = {
    "best_disciplines": ("total", MEASURES),
    "share_of_discipline": ("total_perc", SHARE_COLUMNS),
}


def get_country_finishes(
    counts: DataFrame, country: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the country's standing at each games and the winner by weighted score (ties broken by country code)."""
    return (
        _get_country_standings(counts, country, scope)
        .drop(*SHARE_COLUMNS)
        .orderBy(*scope, *GAMES_KEY)
    )


def compute_games_shares(
    counts: DataFrame, country: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the country's medal shares and ranks at each games, sorted by weighted share descending."""
    shares = _get_country_standings(counts, country, scope).select(
        *scope, *GAMES_KEY, "country", *chain(*zip(SHARE_COLUMNS, RANK_COLUMNS))
    )
    return shares.orderBy(*scope, desc("weighted_perc"), *GAMES_KEY)


def best_disciplines(
    counts: DataFrame, country: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the country's medals per discipline, highest total first. ``counts`` must include ``discipline``."""
    discipline_totals = (
        counts.filter(_is_country(country))
        .groupBy(*scope, *_NAMED_DISCIPLINE_KEY)
        .agg(*sum_columns(MEASURES))
    )
    return discipline_totals.orderBy(*scope, desc("total"), *DISCIPLINE_KEY)


def compute_discipline_shares(
    counts: DataFrame, country: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the country's medal share per discipline in descending order, with 0 where it has no medals."""
    shares = _get_country_discipline_stats(
        counts.filter(isnotnull("season")), country, scope
    ).drop(*MEASURES)
    return shares.orderBy(*scope, desc("total_perc"), *DISCIPLINE_KEY)


def report(
    medal_table: DataFrame, country: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Union the four analyses above as separately sorted and numbered sections. Each pair shares a table scan."""
    by_games = _get_country_standings(medal_table, country, scope).withColumn(
        "report", explode(lit(list(_GAMES_PARTS)))
    )
    by_discipline = (
        _get_country_discipline_stats(medal_table, country, scope)
        .withColumn("report", explode(lit(list(_DISCIPLINE_PARTS))))
        .filter(
            when(col("report") == "best_disciplines", isnotnull("total")).otherwise(
                isnotnull("season")
            )
        )
    )
    sections = _GAMES_PARTS | _DISCIPLINE_PARTS
    section = col("report")
    sort_key = coalesce(
        *(
            when(section == name, col(sort_col))
            for name, (sort_col, _) in sections.items()
            if sort_col
        )
    )
    section_window = Window.partitionBy(*scope, section).orderBy(
        sort_key.desc(), "edition_year", *_NAMED_DISCIPLINE_KEY
    )
    value_cols = [
        when(
            section.isin(
                [
                    name
                    for name, (_, output_cols) in sections.items()
                    if column in output_cols
                ]
            ),
            col(column),
        ).alias(column)
        for column in (*MEASURES, *RANK_COLUMNS, *SHARE_COLUMNS, "winner")
    ]
    report_lines = union_all([by_games, by_discipline]).withColumn(
        "line_no", row_number().over(section_window)
    )
    line_key = [*scope, "report", "line_no"]
    return report_lines.select(
        *line_key, "edition_year", *_NAMED_DISCIPLINE_KEY, *value_cols
    ).orderBy(*line_key)


def compute_event_shares(
    medal_rows: DataFrame, editions: DataFrame, country: str
) -> DataFrame:
    """Rank the events in which the country has won a medal by its all-time medal share."""
    event_key = [*DISCIPLINE_KEY, "event_name"]
    shares = _compute_country_share(
        medal_rows.filter(col("event_name").isNotNull()), editions, country, event_key
    )
    return rank_overall(
        shares.filter(col("medals") > 0), [-col("share")], event_key, "share_rank"
    )


def worst_disciplines(
    medal_rows: DataFrame, editions: DataFrame, country: str
) -> DataFrame:
    """Rank disciplines by the country's medal share, lowest first, and include each discipline's leader."""
    shares = (
        tally_dated_medals(medal_rows, editions, [*DISCIPLINE_KEY, "country"])
        .groupBy(*DISCIPLINE_KEY)
        .agg(
            *_build_share_aggregates(_is_country(country)),
            min_by("country", struct(-col("total"), "country")).alias("leader"),
        )
    )
    return rank_overall(
        shares, [col("share"), -col("available")], DISCIPLINE_KEY, "worst_rank"
    )


def dominance_shift(
    medal_rows: DataFrame, editions: DataFrame, country: str
) -> DataFrame:
    """Compare the country's medal share between the first and second half of each discipline's contested years."""
    yearly_shares = _compute_country_share(
        medal_rows, editions, country, [*DISCIPLINE_KEY, "edition_year"]
    )
    is_first_half = col("step") <= size("calendar") / 2
    return (
        with_calendar(yearly_shares, DISCIPLINE_KEY, "edition_year")
        .filter(size("calendar") >= 2)
        .groupBy(*DISCIPLINE_KEY)
        .agg(
            F.min(when(~is_first_half, col("edition_year"))).alias("split_year"),
            (
                sum_if(is_first_half, "medals") / sum_if(is_first_half, "available")
            ).alias("early_share"),
            (
                sum_if(~is_first_half, "medals") / sum_if(~is_first_half, "available")
            ).alias("late_share"),
        )
        .withColumn("shift", col("late_share") - col("early_share"))
        .withColumn("trend", sign_label(col("shift"), "rose", "fell"))
    )


def _is_country(country: str) -> Column:
    return col("country") == country


def _get_country_standings(
    counts: DataFrame, country: str, scope: Sequence[str]
) -> DataFrame:
    """Return the country's standings with its medal shares and the winner of each games."""
    partition_cols = [*scope, *GAMES_KEY]
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("weighted"), "country"
    )
    derived_cols = {
        share_col: share_within(partition_cols, measure)
        for share_col, measure in zip(SHARE_COLUMNS, MEASURES)
    }
    derived_cols["winner"] = first("country").over(rank_window)
    all_standings = standings(counts, scope).withColumns(
        {name: _null_if_games_unknown(expr) for name, expr in derived_cols.items()}
    )
    return all_standings.filter(_is_country(country))


def _get_country_discipline_stats(
    counts: DataFrame, country: str, scope: Sequence[str]
) -> DataFrame:
    """Return the country's totals and shares per discipline. Totals are null where it has no rows."""
    return counts.groupBy(*scope, *_NAMED_DISCIPLINE_KEY).agg(
        *(
            F.sum(when(_is_country(country), col(name))).alias(name)
            for name in MEASURES
        ),
        *(
            try_divide(sum_if(_is_country(country), name), F.sum(name)).alias(share_col)
            for name, share_col in zip(MEASURES, SHARE_COLUMNS)
        ),
    )


def _null_if_games_unknown(value: Column) -> Column:
    """Null out ``value`` for unknown editions: they are ranked together but have no meaningful winner or shares."""
    return when(col("season").isNotNull(), value)


def _compute_country_share(
    medal_rows: DataFrame, editions: DataFrame, country: str, group_cols: Sequence[str]
) -> DataFrame:
    counts = tally_dated_medals(
        medal_rows.withColumn("is_own", _is_country(country)),
        editions,
        [*group_cols, "is_own"],
    )
    return counts.groupBy(*group_cols).agg(*_build_share_aggregates(col("is_own")))


def _build_share_aggregates(is_target_country: Column) -> list[Column]:
    medals_won = sum_if(is_target_country, "total")
    medals_available = F.sum("total")
    return [
        medals_won.alias("medals"),
        medals_available.alias("available"),
        (medals_won / medals_available).alias("share"),
    ]
