"""Test that the recommender aggregates all votes without shuffling one row per vote."""

import random
from collections import Counter, defaultdict

import pytest

from sojourn.models.recommendations import get_top_voted_pages, compute_cluster_votes
from tests.support import (
    assert_same_rows,
    make_dataframe,
    settings,
    collect_tuples,
    measure_rows_shuffled_and_written,
)


@pytest.fixture(scope="module")
def history():
    """Generate synthetic visits skewed towards a few popular pages and a few very active users."""
    rng = random.Random(1)
    return {
        (user, int(2000 ** rng.random()))
        for user in range(1500)
        for _ in range(200 if user < 5 else rng.choice((1, 1, 2, 5, 15)))
    }


def test_large_clusters_give_exact_top_pages_with_bounded_shuffle(spark, history):
    visits_df = make_dataframe(spark, history, "user_id long, page long")
    actual = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows_shuffled, _ = measure_rows_shuffled_and_written(
            spark,
            lambda: actual.extend(collect_tuples(get_top_voted_pages(visits_df, 5))),
        )

    members_df, votes_df = compute_cluster_votes(visits_df)
    scores_by_cluster = defaultdict(dict)
    scores_by_user = defaultdict(Counter)
    for cluster, page, score in collect_tuples(votes_df):
        scores_by_cluster[cluster][page] = score
    for user, cluster in collect_tuples(members_df):
        scores_by_user[user].update(scores_by_cluster[cluster])
    expected = []
    for user, page_scores in scores_by_user.items():
        unseen = sorted(
            (-page_scores[page], page)
            for page in page_scores
            if (user, page) not in history
        )
        expected += [(user, page, -score) for score, page in unseen[:5]]
    assert_same_rows(actual, expected)
    assert rows_shuffled < 60 * len(history)
