"""PageRank and Elo ratings for countries, based on head-to-head results.

Spark first aggregates all events to one row per country pair. The data size per discipline then
depends on the number of country codes rather than medals, and the iterative computation runs in
NumPy, one discipline per call.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from podium.analysis.rivalries import OUTCOME_COLUMNS, PAIR_KEY, meetings, pairings
from podium.analysis.tally import with_games
from podium.functions.medals import DISCIPLINE_KEY

DAMPING = 0.85
# The error shrinks by a factor of DAMPING per iteration, so this is enough to converge to double precision.
_PAGERANK_ITERATIONS = 240

INITIAL_RATING = 1500.0
ELO_K_FACTOR = 64.0
# A lead of this many points makes a win ten times as likely as a loss.
RATING_SCALE = 400.0


def compute_pagerank_strengths(medal_rows: DataFrame) -> DataFrame:
    """Compute PageRank per discipline, with edges from each country to those that finished ahead of it."""
    # Include self-pairs so that countries that never shared a podium are still rated.
    pairs = meetings(pairings(medal_rows, with_itself=True), ["discipline_id"]).drop(
        "meetings", "tied"
    )
    return pairs.groupBy("discipline_id").applyInPandas(
        _compute_pagerank, "discipline_id string, country string, strength double"
    )


def compute_elo_history(medal_rows: DataFrame, editions: DataFrame) -> DataFrame:
    """Compute each country's Elo rating per season and discipline after every year in which it had pairings."""
    dated_pairings = with_games(
        pairings(medal_rows), editions, ["discipline_id", *PAIR_KEY], OUTCOME_COLUMNS
    )
    pairs = meetings(
        dated_pairings.where(col("edition_year").isNotNull()),
        [*DISCIPLINE_KEY, "edition_year"],
    )
    return pairs.groupBy(*DISCIPLINE_KEY).applyInPandas(
        _compute_elo,
        "season string, discipline_id string, edition_year int, country string, pairings bigint, rating double",
    )


def _build_bidirectional_edges(
    pairs: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the country codes and the source and destination indices of all a -> b edges, then all b -> a edges."""
    src, countries = pd.factorize(
        np.concatenate([pairs["country_a"], pairs["country_b"]]), sort=True
    )
    return countries, src, np.roll(src, len(pairs))


def _compute_pagerank(key: tuple, pairs: pd.DataFrame) -> pd.DataFrame:
    pairs = pairs.sort_values(list(PAIR_KEY))
    countries, src, dst = _build_bidirectional_edges(pairs)
    num_countries = len(countries)
    losses = np.concatenate([pairs["b_ahead"], pairs["a_ahead"]])
    total_losses = np.bincount(src, losses, num_countries)
    transition_probs = losses / np.maximum(total_losses[src], 1)
    strength = np.full(num_countries, 1 / num_countries)
    for _ in range(_PAGERANK_ITERATIONS):
        dangling_contrib = strength[total_losses == 0].sum() / num_countries
        incoming_contribs = np.bincount(
            dst, strength[src] * transition_probs, num_countries
        )
        strength = (1 - DAMPING) / num_countries + DAMPING * (
            dangling_contrib + incoming_contribs
        )
    return pd.DataFrame(
        {"discipline_id": key[0], "country": countries, "strength": strength}
    )


def _compute_elo(key: tuple, pairs: pd.DataFrame) -> pd.DataFrame:
    pairs = pairs.sort_values(list(PAIR_KEY))
    countries, src, dst = _build_bidirectional_edges(pairs)
    years = np.tile(pairs["edition_year"], 2)
    meeting_counts = np.tile(pairs["meetings"], 2)
    actual_scores = (
        np.concatenate([pairs["a_ahead"], pairs["b_ahead"]])
        + np.tile(pairs["tied"], 2) / 2
    )
    ratings = np.full(len(countries), INITIAL_RATING)
    history = []
    for year in np.unique(years):
        year_mask = years == year
        expected_scores = meeting_counts[year_mask] / (
            1
            + 10 ** ((ratings[dst[year_mask]] - ratings[src[year_mask]]) / RATING_SCALE)
        )
        num_pairings = np.bincount(src[year_mask], meeting_counts[year_mask])
        score_diffs = np.bincount(
            src[year_mask], actual_scores[year_mask] - expected_scores
        )
        (active_idx,) = num_pairings.nonzero()
        ratings[active_idx] += (
            ELO_K_FACTOR * score_diffs[active_idx] / num_pairings[active_idx]
        )
        history += [
            (*key, year, countries[i], int(num_pairings[i]), ratings[i])
            for i in active_idx
        ]
    return pd.DataFrame(
        history,
        columns=[*DISCIPLINE_KEY, "edition_year", "country", "pairings", "rating"],
    )
