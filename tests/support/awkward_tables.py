"""Small raw-layer tables sampled from low-cardinality values to produce many ties, duplicates, nulls and unknown keys.

All names and results are synthetic.
"""

import random
from datetime import datetime, timedelta, timezone

COUNTRIES = ["USA"] * 4 + [
    "URS",
    "RUS",
    "RUS",
    "AAA",
    "AAA",
    "BBB",
    "ÅLA",
    "ZZ9",
    "usa",
    " USA",
    "",
    "—",
    None,
]
DISCIPLINES = ["RUN"] * 4 + ["SKI"] * 3 + ["ROW", "ROW", "BOB", "run", "???"]
MEDALS = ["Gold", "Silver", "Bronze"] * 5 + ["gold", "Diploma"]
GENDERS = ["Men"] * 4 + ["Women"] * 3 + ["Mixed", "women", "", None]
EVENT_NAMES = [
    "Sprint, Men",
    "Sprint, Men",
    "Sprint, Women",
    "sprint, men",
    "Relay",
    "",
    None,
]
PARTICIPANTS = [
    *(
        "Ana Lee",
        "Ana Lee",
        "ANA  LEE",
        "Ána Lee",
        "A\N{COMBINING ACUTE ACCENT}na\N{NO-BREAK SPACE}Lee",
    ),
    *("Anna Lee", "Anna Leek", "Bo Ray", "Bo Ray", "Cy Fox", "Di Oak"),
    *("Unitaria", "Unitaria II", "Aland Eight", "X", "", None),
]
# Edition 90 is missing from the editions table, and edition 12 has no detail rows.
EDITION_IDS = [*range(1, 12), 90]

_START = datetime(2026, 1, 31, tzinfo=timezone.utc)


def build_tables(seed=1):
    rng = random.Random(seed)
    events = [
        (
            rng.choice(EDITION_IDS),
            rng.choice(DISCIPLINES),
            result_id,
            rng.choice(EVENT_NAMES),
            rng.choice(GENDERS),
        )
        for result_id in [*range(100, 190), 100, 101, None, None]
    ]
    edition_events = _with_duplicates(rng, events[4:])
    edition_disciplines = _with_duplicates(rng, sorted({event[:2] for event in events}))
    medal_rows = [
        (*event[:4], *award, event[4])
        for event in events
        for award in _random_awards(rng)
    ]
    # Add an edition and a discipline with no valid medals.
    medal_rows.append((13, "ART", 300, "Painting", "Diploma", "Bo Ray", "USA", "Men"))
    return {
        "disciplines": [
            ("RUN", "Running", "Athletics", "Summer", True, "AT"),
            ("ROW", "Rowing", "Athletics", "Summer", None, "AT"),
            ("SKI", None, None, "Summer", True, None),
            ("BOB", "Bobsleigh", "Sliding", "Winter", False, "SL"),
        ],
        "countries": [
            ("USA", "Unitaria", True, "USA"),
            ("URS", "Old Rusland", True, "RUS"),
            ("RUS", "Rusland", True, "RUS"),
            ("AAA", "Aland", None, "URS"),
            ("BBB", None, False, "BBB"),
            ("NIL", "Neverwon", False, "NIL"),
        ],
        "editions": _editions(rng, edition_disciplines, edition_events),
        "edition_disciplines": edition_disciplines,
        "edition_events": edition_events,
        "edition_event_medals": _with_duplicates(rng, medal_rows),
        "edition_medal_summary": _with_duplicates(
            rng,
            [
                (
                    rng.choice(EDITION_IDS),
                    rng.choice(COUNTRIES),
                    *_random_published_counts(rng),
                )
                for _ in range(150)
            ],
        ),
        "edition_discipline_medal_summary": _with_duplicates(
            rng,
            [
                (
                    *rng.choice(edition_disciplines),
                    rng.choice(COUNTRIES),
                    *_random_published_counts(rng),
                )
                for _ in range(200)
            ],
        ),
        "result_updates": _random_updates(rng),
    }


def _random_awards(rng):
    sweep_country = rng.choice(COUNTRIES) if rng.random() < 0.15 else None
    medals = (
        MEDALS[:3] if rng.random() < 0.4 else rng.choices(MEDALS, k=rng.randrange(6))
    )
    return [
        (medal, rng.choice(PARTICIPANTS), sweep_country or rng.choice(COUNTRIES))
        for medal in medals
    ]


def _editions(rng, edition_disciplines, edition_events):
    summer_editions = [
        (year, "Summer") for year in (1996, 2000, 2000, 2004, 2012, 2016, None)
    ]
    winter_editions = [
        (year, "Winter") for year in (2000, 2002, 2006, 2010, 2014, 2018)
    ]

    def sample_published_count(rows, edition_id):
        count = sum(row[0] == edition_id for row in rows)
        return rng.choice([count, count, count + 1, 0, None])

    return [
        {
            "edition_id": edition_id,
            "edition_year": year,
            "season": season,
            "host_country": rng.choice(["USA", "USA", "AAA", "NIL", "/flag.png", None]),
            "competition": "1 – 9 May",
            "url": f"/editions/{edition_id}",
            "discipline_count": sample_published_count(edition_disciplines, edition_id),
            "medal_event_count": sample_published_count(edition_events, edition_id),
        }
        for edition_id, (year, season) in enumerate(
            summer_editions + winter_editions, 1
        )
    ]


def _random_published_counts(rng):
    counts = rng.choices([0, 0, 0, 1, 1, 2, None], k=3)
    total = sum(count or 0 for count in counts)
    return *counts, rng.choice([total, total, total, total + 1, None])


def _random_updates(rng):
    updates = []
    base_awards = _random_awards(rng) + [("Gold", None, "USA"), (None, "Bo Ray", "AAA")]
    for update_id in rng.sample(range(1000), 80):
        revised_at = _START + timedelta(hours=12 * rng.randrange(4))
        received_at = revised_at + timedelta(
            seconds=rng.choice([0, 3600, 86_400, 86_401, 30 * 86_400])
        )
        awards = rng.choice(
            [
                _random_awards(rng),
                _random_awards(rng),
                rng.sample(base_awards, len(base_awards)),
                base_awards + base_awards[:1],
                [],
            ]
        )
        event_key = (
            rng.choice(EDITION_IDS),
            rng.choice(DISCIPLINES),
            rng.choice([*range(100, 120), 300, 500, 501]),
        )
        labels = (rng.choice(EVENT_NAMES), rng.choice(GENDERS))
        updates.append(
            (update_id, *event_key, *labels, awards, revised_at, received_at)
        )
    return _with_duplicates(rng, updates)


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def site_medal_table():
    """Build medal table rows with inconsistent totals and scores, two names for one code, and a site without USA."""
    rng = random.Random(11)
    rows = [
        (
            site,
            rng.choice([0, 2000, 2004]),
            rng.choice(["Summer", "Winter", None]),
            rng.choice(["RUN", "SKI"]),
            rng.choice(["Name", "Other name", None]),
            rng.choice(GENDERS),
            rng.choice(countries),
            *rng.choices([0, 0, 1, 2], k=5),
        )
        for site, countries in {
            "a": ["USA", "usa", "AAA"],
            "b": ["USA", ""],
            "c": ["AAA"],
        }.items()
        for _ in range(40)
    ]
    return _with_duplicates(rng, rows)
