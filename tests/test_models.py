import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from podium.models import clusters, repeat_medal
from podium.plans import learning
from podium.sources.layer import Layer
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    read_awards,
    read_dicts,
    read_records,
    to_tuples,
    write_tables,
)


def write_tables_with_medals(source_dir, output_dir, awards):
    lookups = {
        name: read_dicts(source_dir, name)
        for name in ("editions", "countries", "disciplines")
    }
    return write_tables(
        output_dir, edition_event_medals=[vars(row) for row in awards], **lookups
    )


def medals_by_year(awards):
    medals = defaultdict(lambda: defaultdict(Counter))
    for row in awards:
        medals[row.season, row.discipline_id][row.year][row.country] += 1
    return medals


def test_forecasts_cover_all_prior_winners_without_target_leakage(
    spark, awkward_dir, tmp_path
):
    awards = read_awards(awkward_dir, dated=True)
    medals, expected = medals_by_year(awards), []
    for discipline, by_year in medals.items():
        *prior_years, target_year = sorted(by_year)
        for country in (
            set().union(*map(by_year.get, prior_years)) if len(by_year) >= 4 else []
        ):
            shares = [
                by_year[year][country] / by_year[year].total()
                for year in (prior_years[-1], target_year)
            ]
            expected.append((*discipline, country, target_year, *shares))
    for row in awards:
        if row.year == max(medals[row.season, row.discipline_id]):
            row.country = "NEW"

    forecasts_df = learning.forecast_medal_share(spark, awkward_dir)
    perturbed_df = learning.forecast_medal_share(
        spark, write_tables_with_medals(awkward_dir, tmp_path, awards[::-1])
    )

    assert expected
    assert_same_rows(forecasts_df.drop("predicted_share"), expected)
    assert set(to_tuples(forecasts_df.drop("actual_share"))) == set(
        to_tuples(perturbed_df.drop("actual_share"))
    )


def test_forecasts_outperform_previous_share_baseline(spark, medium_dir, tmp_path):
    pdf = learning.forecast_medal_share(spark, medium_dir, str(tmp_path)).toPandas()
    report = Layer(spark, str(tmp_path)).read("share_forecast_errors").toPandas()
    model_sse, baseline_sse = (
        ((pdf[name] - pdf.actual_share) ** 2).sum()
        for name in ("predicted_share", "previous_share")
    )

    assert pdf.predicted_share.between(0, 1).all()
    assert model_sse < baseline_sse
    assert (
        report.model_error.sum(),
        report.previous_share_error.sum(),
    ) == pytest.approx((model_sse, baseline_sse))


def test_repeat_predictions_cover_penultimate_games_without_target_leakage(
    spark, awkward_dir, tmp_path
):
    country_names = {
        row["country_id"]: row["country_name"]
        for row in read_dicts(awkward_dir, "countries")
    }
    athletes = [
        row
        for row in read_awards(awkward_dir, dated=True)
        if row.participant is not None
        and not (
            country_names.get(row.country)
            and row.participant.startswith(country_names[row.country])
        )
    ]
    wins = {(row.season, row.participant, row.country, row.year) for row in athletes}
    years = {
        season: sorted({win[3] for win in wins if win[0] == season})
        for season in ("Summer", "Winter")
    }
    expected = [
        (*win, (*win[:3], years[win[0]][-1]) in wins)
        for win in wins
        if win[3] == years[win[0]][-2]
    ]
    for row in athletes:
        if row.year == years[row.season][-1]:
            row.participant = "Newcomer"

    predictions_df = learning.predict_repeat_medal(spark, awkward_dir)
    perturbed_df = learning.predict_repeat_medal(
        spark, write_tables_with_medals(awkward_dir, tmp_path, athletes)
    )

    assert_same_rows(predictions_df.drop("probability"), expected)
    assert_same_rows(predictions_df.drop("won_again"), perturbed_df.drop("won_again"))


def test_repeat_predictions_are_calibrated_and_exceed_auc_threshold(spark, large_dir):
    pdf = learning.predict_repeat_medal(spark, large_dir).toPandas()
    n_pos = pdf.won_again.sum()
    n_neg = (~pdf.won_again).sum()

    assert len(pdf) >= 10_000
    assert pdf.probability.mean() == pytest.approx(pdf.won_again.mean(), abs=0.03)
    assert (pdf.probability.rank()[pdf.won_again].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    ) > 0.58


def test_auc_counts_ties_as_half(spark):
    rows = [
        ("Summer", True, 0.9),
        ("Summer", True, 0.5),
        ("Summer", False, 0.5),
        ("Summer", False, 0.1),
    ]
    rows.append(("Winter", True, 0.2))

    metrics_df = repeat_medal.quality(
        make_dataframe(
            spark, rows, "season string, won_again boolean, probability double"
        )
    )

    assert_same_rows(
        metrics_df, [("Summer", 4, 0.5, 0.5, 0.875), ("Winter", 1, 1.0, 0.2, None)]
    )


def test_clusters_are_compact_and_independent_of_row_order(spark, small_dir, tmp_path):
    awards = read_awards(small_dir)
    counts = pd.crosstab(
        pd.Series([row.country for row in awards]),
        pd.Series([row.discipline_id for row in awards]),
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result_df = learning.country_profile_clusters(spark, small_dir)

    pdf = result_df.toPandas().set_index("country").sort_index()
    distances = (
        (profiles - profiles.groupby(pdf.cluster_no).transform("mean")) ** 2
    ).sum(axis=1)
    assert pdf.medals.to_dict() == counts.sum(axis=1).to_dict()
    assert set(pdf.cluster_no) == set(range(6))
    assert np.allclose(pdf.distance, distances)
    assert (
        distances.sum() <= 0.85 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    assert_same_rows(
        learning.country_profile_clusters(
            spark, write_tables_with_medals(small_dir, tmp_path, awards[::-1])
        ),
        result_df,
    )
    two_clusters_df = learning.country_profile_clusters(spark, small_dir, clusters=2)
    assert {row.cluster_no for row in two_clusters_df.collect()} == {0, 1}


@pytest.mark.parametrize("different", [2, 4])
def test_assigns_one_cluster_per_distinct_profile(spark, different):
    medals = [
        {"country": f"C{n}", "discipline_id": "D0", "medal": "Gold"}
        for n in range(30)
        for _ in range(n % 3 + 1)
    ]
    medals += [
        {"country": f"X{n}", "discipline_id": f"D{n}", "medal": "Gold"}
        for n in range(1, different)
    ]

    rows = clusters.cluster_countries(
        make_dataframe(spark, medals, "edition_event_medals"), clusters=4, seed=0
    ).collect()

    assert len({row.cluster_no for row in rows}) == different
    assert {row.distance for row in rows} == {0.0}


def test_suggestions_recover_held_out_disciplines(spark, medium_dir, tmp_path):
    awards = read_awards(medium_dir)
    disciplines_by_country = defaultdict(set)
    rng = random.Random(0)
    active_ids = {
        row.discipline_id
        for row in read_records(medium_dir, "disciplines")
        if row.on_programme is not False
    }
    for row in awards:
        disciplines_by_country[row.country].add(row.discipline_id)
    candidates = {
        code: sorted(ids & active_ids)
        for code, ids in sorted(disciplines_by_country.items())
    }
    held_out = {
        code: rng.choice(ids) for code, ids in candidates.items() if len(ids) >= 3
    }
    train_rows = [
        row for row in awards if held_out.get(row.country) != row.discipline_id
    ]
    suggestions = defaultdict(list)

    for row in learning.suggest_disciplines(
        spark, write_tables_with_medals(medium_dir, tmp_path, train_rows)
    ).collect():
        suggestions[row.country].append(row.discipline_id)

    for country, disciplines in suggestions.items():
        assert len(set(disciplines)) == len(disciplines) <= 5
        assert set(disciplines) <= active_ids - (
            disciplines_by_country[country] - {held_out.get(country)}
        )
    random_hit_rate = fmean(
        5 / (len(active_ids - disciplines_by_country[country]) + 1)
        for country in held_out
    )
    assert (
        fmean(
            discipline in suggestions[country]
            for country, discipline in held_out.items()
        )
        > 4 * random_hit_rate
    )
