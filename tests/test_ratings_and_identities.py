import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, permutations
from statistics import fmean

import numpy as np
import pytest

from podium.plans import athletes, countries, trends
from tests.support.plain_graphs import reference_components, within_one_edit
from tests.support.tables import POINTS, assert_same_rows, read_awards, read_records


def get_best_medal_points(awards):
    """Return the points for each country's best medal, keyed by (season, discipline, year, edition, result)."""
    points_by_event = defaultdict(Counter)
    for row in awards:
        if row.result_id is not None:
            country_points = points_by_event[
                row.season, row.discipline_id, row.year, row.edition_id, row.result_id
            ]
            country_points[row.country] = max(
                country_points[row.country], POINTS[row.medal]
            )
    return points_by_event


def test_country_strength_matches_exact_pagerank_solution(spark, data_dir):
    events_by_discipline = defaultdict(list)
    expected = []
    for (_, discipline, *_), country_points in get_best_medal_points(
        read_awards(data_dir)
    ).items():
        events_by_discipline[discipline].append(country_points)
    for discipline, events in events_by_discipline.items():
        country_codes = sorted(set().union(*events))
        n = len(country_codes)
        defeats = np.zeros((n, n))
        for country_points in events:
            for a, b in permutations(country_points, 2):
                defeats[country_codes.index(a), country_codes.index(b)] += (
                    country_points[b] > country_points[a]
                )
        defeats[defeats.sum(axis=1) == 0] = 1
        transition_matrix = defeats / defeats.sum(axis=1, keepdims=True)
        pagerank = np.linalg.solve(
            np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
        )
        expected += [
            (discipline, code, float(strength))
            for code, strength in zip(country_codes, pagerank)
        ]

    assert_same_rows(countries.country_strength(spark, data_dir), expected)


def test_rating_history_matches_pairwise_elo_reference(spark, data_dir):
    events_by_year = defaultdict(list)
    ratings = defaultdict(lambda: defaultdict(lambda: 1500.0))
    expected = []
    for event_key, points in get_best_medal_points(
        read_awards(data_dir, dated=True)
    ).items():
        events_by_year[event_key[:3]].append(points)
    for (season, discipline, year), events in sorted(events_by_year.items()):
        elo = ratings[season, discipline]
        residuals_by_country = defaultdict(list)
        for points in events:
            for country, opponent in permutations(points, 2):
                score = (
                    0.5
                    if points[country] == points[opponent]
                    else float(points[country] > points[opponent])
                )
                residuals_by_country[country].append(
                    score - 1 / (1 + 10 ** ((elo[opponent] - elo[country]) / 400))
                )
        for code, residuals in residuals_by_country.items():
            elo[code] += 64 * fmean(residuals)
            expected.append((season, discipline, year, code, len(residuals), elo[code]))

    assert_same_rows(trends.country_rating_history(spark, data_dir), expected)


def normalize_name(name):
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFD", name)
        if not unicodedata.category(c).startswith("M")
    )
    return re.sub("[ \t\n\v\f\r\N{NO-BREAK SPACE}]+", " ", unaccented.lower()).strip(
        " "
    )


@pytest.mark.parametrize("data_dir", ["awkward_dir", "medium_dir"], indirect=True)
def test_participant_identities_match_brute_force_name_comparison(spark, data_dir):
    blocks, expected = defaultdict(Counter), []
    for row in read_records(data_dir, "edition_event_medals"):
        if row.country is not None and row.participant is not None:
            blocks[row.discipline_id, row.country][row.participant] += 1
    for block_key, counts in blocks.items():
        normalized = {name: normalize_name(name) for name in counts}
        edges = [
            (a, b)
            for a, b in combinations(counts, 2)
            if within_one_edit(normalized[a], normalized[b])
        ]
        for names in reference_components(counts, edges):
            canonical = min((-counts[name], name) for name in names)[1]
            expected += [
                (
                    *block_key,
                    name,
                    counts[name],
                    canonical,
                    len(names),
                    sum(map(counts.get, names)),
                )
                for name in names
            ]

    assert any(variant_count > 2 for *_, variant_count, _ in expected)
    assert_same_rows(athletes.participant_identities(spark, data_dir), expected)
