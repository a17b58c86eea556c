"""Test jobs against hand-calculated results on small tables, and test job options."""

from datetime import datetime, timezone

import pytest

from podium.catalog import jobs
from tests.support.tables import assert_same_rows, to_tuples, write_tables


def medal(edition_id, medal_type, country, discipline_id="RUN", participant=None):
    return (
        edition_id,
        discipline_id,
        edition_id,
        "Sprint",
        medal_type,
        participant,
        country,
        "Men",
    )


def edition(edition_id, year, season="Summer", disciplines=None, events=None):
    published_counts = {"discipline_count": disciplines, "medal_event_count": events}
    return {
        "edition_id": edition_id,
        "edition_year": year,
        "season": season,
        **published_counts,
    }


DECIDED_AT = datetime(2026, 3, 17, 12, tzinfo=timezone.utc)
SOURCE_TABLES = {
    "editions": [
        edition(1, 2000, disciplines=2, events=3),
        edition(2, 2004, disciplines=2, events=1),
        edition(3, 2008),
    ],
    "disciplines": [("RUN", "Running"), ("ROW", "Rowing")],
    "edition_disciplines": [(1, "RUN"), (1, "ROW"), (2, "RUN"), (3, "RUN")],
    "edition_events": [(1, "RUN", 1), (1, "ROW", 9), (2, "RUN", 2)],
    "edition_event_medals": [
        *(medal(1, "Gold", "USA"), medal(1, "Silver", "AAA"), medal(1, "Bronze", None)),
        *(medal(1, "Silver", "AAA", "ROW"), medal(1, "Bronze", "BBB", "ROW")),
        medal(2, "Silver", "USA"),
        *(medal(3, "Gold", "USA"), medal(3, "Gold", "AAA")),
    ],
    "edition_medal_summary": [
        *((1, "USA", 1, 0, 0, 1), (1, "AAA", 0, 2, 0, 3), (1, "BBB", 0, 0, 0, 0)),
        *((3, "USA", 1, 0, 0, 1), (3, "AAA", 1, None, 0, 1)),
    ],
    "result_updates": [
        (
            1,
            3,
            "RUN",
            3,
            "Sprint",
            "Men",
            [("Gold", None, "AAA")],
            DECIDED_AT,
            DECIDED_AT,
        )
    ],
}
EXPECTED_STANDINGS = [
    (2000, "Summer", "USA", 1, 1, 7, 1, 2, 2),
    (2000, "Summer", "AAA", 0, 2, 8, 2, 1, 1),
    (2000, "Summer", "BBB", 0, 1, 2, 2, 2, 3),
    (2004, "Summer", "USA", 0, 1, 4, 1, 1, 1),
    (2008, "Summer", "AAA", 1, 1, 7, 1, 1, 1),
    (2008, "Summer", "USA", 1, 1, 7, 1, 1, 1),
]
RUNNING = ("Summer", "RUN", "Running")
ROWING = ("Summer", "ROW", "Rowing")
EXPECTED_RESULTS = {
    "check_discipline_counts": [(2, 1, 2)],
    "check_event_counts": [(1, 2, 3)],
    "check_medal_totals": [
        (1, "AAA", 0, 2, 0, 2, 0, 2, 0, 3),
        (1, "BBB", 0, 0, 1, 1, 0, 0, 0, 0),
        (1, None, 0, 0, 1, 1, 0, 0, 0, 0),
        (2, "USA", 0, 1, 0, 1, 0, 0, 0, 0),
    ],
    "explain_medal_mismatches": [
        (1, "AAA", "wrong_total", 2, 3),
        (1, "BBB", "published_as_none", 1, 0),
        (1, None, "no_country", 1, 0),
        (2, "USA", "not_published", 1, 0),
    ],
    "medals_detail": [
        (2000, *RUNNING, "Sprint", "Men", "Gold", "USA", None),
        (2000, *RUNNING, "Sprint", "Men", "Silver", "AAA", None),
        (2000, *ROWING, "Sprint", "Men", "Silver", "AAA", None),
        (2000, *ROWING, "Sprint", "Men", "Bronze", "BBB", None),
        (2004, *RUNNING, "Sprint", "Men", "Silver", "USA", None),
        (2008, *RUNNING, "Sprint", "Men", "Gold", "USA", None),
        (2008, *RUNNING, "Sprint", "Men", "Gold", "AAA", None),
    ],
    "transform_medal_layer": [
        (2000, *ROWING, "Men", "AAA", 0, 1, 0, 1, 4),
        (2000, *ROWING, "Men", "BBB", 0, 0, 1, 1, 2),
        (2000, *RUNNING, "Men", "USA", 1, 0, 0, 1, 7),
        (2000, *RUNNING, "Men", "AAA", 0, 1, 0, 1, 4),
        (2004, *RUNNING, "Men", "USA", 0, 1, 0, 1, 4),
        (2008, *RUNNING, "Men", "AAA", 1, 0, 0, 1, 7),
        (2008, *RUNNING, "Men", "USA", 1, 0, 0, 1, 7),
    ],
    "standings": EXPECTED_STANDINGS,
    "standings_as_of": EXPECTED_STANDINGS[:-1],
    "standings_winner": [
        (*EXPECTED_STANDINGS[0], "AAA"),
        (*EXPECTED_STANDINGS[3], "USA"),
        (*EXPECTED_STANDINGS[5], "AAA"),
    ],
    "share_of_edition": [
        (2004, "Summer", "USA", None, 1, 1.0, 1, 1.0, 1),
        (2008, "Summer", "USA", 0.5, 1, 0.5, 1, 0.5, 1),
        (2000, "Summer", "USA", 1.0, 1, 0.25, 2, 7 / 17, 2),
    ],
    "best_disciplines": [(*RUNNING, 2, 3, 18)],
    "share_of_discipline": [(*RUNNING, 2 / 3, 0.6, 18 / 29), (*ROWING, None, 0.0, 0.0)],
    "title_runs": [],
}

# Map each job to an option override and the equivalent replacement in its SQL query.
COUNTRY_OVERRIDE = ({"country": "AAA"}, ("'USA'", "'AAA'"))
OPTIONS = {
    **dict.fromkeys(
        [
            "standings_winner",
            "share_of_edition",
            "best_disciplines",
            "share_of_discipline",
        ],
        COUNTRY_OVERRIDE,
    ),
    **dict.fromkeys(
        ["worst_disciplines", "event_share", "dominance_shift", "analyse_medal_layer"],
        COUNTRY_OVERRIDE,
    ),
    "country_performance_report": COUNTRY_OVERRIDE,
    "similar_countries": ({"limit": 2}, ("<= 5", "<= 2")),
    "title_runs": ({"shortest": 1}, (">= 2", ">= 1")),
}


@pytest.fixture(scope="module")
def games_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("games"), **SOURCE_TABLES)


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, games_dir, job):
    assert_same_rows(jobs()[job](spark, games_dir), EXPECTED_RESULTS[job])


def test_sample_size_and_frequency_threshold_are_configurable(
    spark, games_dir, tmp_path
):
    sample_df = jobs()["audit_sample"](spark, games_dir, size=1)
    assert_same_rows(sample_df.select("edition_id", "draw_no"), [(1, 1), (2, 1)])

    winners = [
        medal(1, "Gold", "USA", participant=name) for name in ["Ana"] * 9 + ["Bo"]
    ]
    frequent_df = jobs()["approx_frequent_winners"](
        spark, write_tables(tmp_path, edition_event_medals=winners), share=0.5
    )
    assert [row.participant for row in frequent_df.collect()] == ["Ana"]


@pytest.mark.parametrize(
    "instant", ["2026-03-17 11:59:59.999999", "2026-03-17T12:30+01:00"]
)
def test_standings_as_of_ignores_corrections_decided_after_cutoff(
    spark, games_dir, instant
):
    assert_same_rows(
        jobs()["standings_as_of"](spark, games_dir, instant), EXPECTED_STANDINGS
    )


@pytest.mark.parametrize("schemes", [["9-1-1"], ["9-1-1", "7-4-2"]])
def test_places_gained_always_uses_standard_weights_as_baseline(
    spark, games_dir, schemes
):
    comparison_df = jobs()["weighting_comparison"](spark, games_dir, schemes)

    rank_changes_df = comparison_df.filter("places_gained != 0").select(
        "scheme", "edition_year", "country", "places_gained"
    )
    assert_same_rows(
        rank_changes_df, [("9-1-1", 2000, "USA", 1), ("9-1-1", 2000, "AAA", -1)]
    )


def test_future_data_from_other_season_does_not_leak_into_predictions(spark, tmp_path):
    editions = [edition(n, 1950 + 4 * n, "Winter") for n in range(4)] + [
        edition(n, 1990 + 4 * n) for n in range(4, 8)
    ]
    winter_medals = [
        medal(n, "Gold", "USA", participant=name)
        for n in range(4)
        for name in ("Ana", f"Once {n}")
    ]

    def get_winter_predictions(summer_winner_template):
        summer_medals = [
            medal(n, "Gold", "USA", participant=summer_winner_template.format(n))
            for n in range(4, 8)
        ]
        tables = {
            "editions": editions,
            "edition_event_medals": winter_medals + summer_medals,
            "countries": [("USA", "States")],
        }
        data_dir = write_tables(tmp_path / summer_winner_template.split()[0], **tables)
        return to_tuples(
            jobs()["predict_repeat_medal"](spark, data_dir).filter("season = 'Winter'")
        )

    predictions = get_winter_predictions("Always")
    assert len(predictions) == 2
    assert_same_rows(get_winter_predictions("Newcomer {}"), predictions)
