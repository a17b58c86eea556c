"""Check that sketches and samples stay within their stated error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from podium.plans import athletes, countries, validation
from tests.support.tables import (
    POINTS,
    read_awards,
    read_dicts,
    read_records,
    to_tuples,
    write_tables,
)


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_medalists_within_error_bounds(spark, data_dir):
    winners = defaultdict(list)
    for row in read_awards(data_dir):
        groups = [
            ("discipline", row.country, row.discipline_id),
            ("country", row.country, None),
            ("all", None, None),
        ]
        for group in groups if row.participant is not None else []:
            winners[group].append((row.participant, row.country))

    rows = to_tuples(athletes.approx_distinct_medalists(spark, data_dir))

    assert Counter(row[:4] for row in rows) == Counter(
        (*group, len(medals)) for group, medals in winners.items()
    )
    for row in rows:
        exact_count = len(set(winners[row[:3]]))
        assert row[4] >= 1 and abs(row[4] - exact_count) <= max(0.05 * exact_count, 3)


def test_approx_score_quantiles_within_error_bounds(spark, data_dir):
    scores = defaultdict(Counter)
    for row in read_awards(data_dir, dated=True):
        scores[row.season, row.year // 10 * 10][row.edition_id, row.country] += POINTS[
            row.medal
        ]

    rows = to_tuples(countries.approx_score_quantiles(spark, data_dir))

    assert sorted(row[:3] for row in rows) == sorted(
        (*group, len(values)) for group, values in scores.items()
    )
    for season, decade, count, *estimates in rows:
        values = scores[season, decade].values()
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.002) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.002) * count - 1
            )


def test_approx_frequent_winners_within_error_bounds(spark, data_dir):
    medals = Counter(
        (row.participant, row.country)
        for row in read_awards(data_dir)
        if row.participant is not None
    )
    total = medals.total()

    estimates = {
        row[:2]: row[2]
        for row in to_tuples(athletes.approx_frequent_winners(spark, data_dir))
    }

    assert (
        estimates.keys()
        >= {winner for winner, count in medals.items() if count >= 0.0005 * total}
        != set()
    )
    for winner, estimate in estimates.items():
        assert (
            medals[winner] >= 0.0004 * total
            and abs(estimate - medals[winner]) <= 0.0001 * total
        )


def test_audit_sample_covers_every_edition_and_is_uniform(spark, data_dir):
    events = defaultdict(set)
    samples = defaultdict(list)
    for row in read_records(data_dir, "edition_events"):
        if row.result_id is not None:
            events[row.edition_id].add(row.result_id)

    for edition_id, draw_no, result_id, population in sorted(
        to_tuples(validation.audit_sample(spark, data_dir))
    ):
        samples[edition_id].append(result_id)
        assert (draw_no, population) == (
            len(samples[edition_id]),
            len(events[edition_id]),
        )

    positions = []
    for edition_id, results in events.items():
        assert samples[edition_id] == sorted(set(samples[edition_id]))
        assert len(samples[edition_id]) == min(5, len(results))
        positions += [
            (sorted(results).index(result) + 0.5) / len(results)
            for result in samples[edition_id]
        ]
    assert abs(fmean(positions) - 0.5) <= 1.5 / math.sqrt(len(positions))


def test_audit_sample_depends_on_seed_but_not_row_order_or_duplicates(
    spark, awkward_dir, tmp_path
):
    events = read_dicts(awkward_dir, "edition_events")
    reordered_dir = write_tables(
        tmp_path, edition_events=events[::-1] + events[:9] * 20
    )
    sample = set(to_tuples(validation.audit_sample(spark, awkward_dir)))

    assert set(to_tuples(validation.audit_sample(spark, reordered_dir))) == sample
    assert set(to_tuples(validation.audit_sample(spark, awkward_dir, seed=1))) != sample
