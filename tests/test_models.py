"""Test model holdout accuracy, data leakage, and handling of edge-case and minimal inputs."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from sojourn.functions.times import add_minutes
from sojourn.models import agent_families
from sojourn.models.agent_families import discover_agent_families
from sojourn.models.automation import detect_automated_users, human_daily_summary
from sojourn.models.forecast import forecast_daily_sessions
from sojourn.models.holdout import read_model_scores
from sojourn.models.next_page import predict_next_page
from sojourn.models.recommendations import (
    get_top_voted_pages,
    compute_cluster_votes,
    recommend_pages,
)
from sojourn.models.returns import predict_user_return
from sojourn.models.segments import segment_users
from sojourn.models.session_length import estimate_durations
from sojourn.sources.extracts import read_table
from tests.odd_extract import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    collection,
    make_dataframe,
    replica,
    session,
    make_replica_row,
    collect_tuples,
)


class HoldoutDataset:
    """A sessions DataFrame with a plain-Python train/holdout split of its cleaned sessions."""

    def __init__(self, rows):
        self.rows = rows
        first_by_id = {
            row.session_id: row for row in sorted(rows.collect(), reverse=True)
        }
        self.sessions = [
            row
            for key, row in first_by_id.items()
            if key is not None and row.start_time
        ]
        self.cut = max(row.start_time for row in self.sessions).date() - timedelta(
            days=27
        )
        self.past = [row for row in self.sessions if row.start_time.date() < self.cut]
        self.holdout = [
            row for row in self.sessions if row.start_time.date() >= self.cut
        ]

    def with_other_holdout(self, column, value):
        is_holdout = col("start_time").cast("date") >= self.cut
        return self.rows.withColumn(
            column, when(is_holdout, value).otherwise(col(column))
        )


def path(row):
    return [url for url in row.pages_visited or [] if url]


def group_by_user(sessions):
    sessions_by_user = defaultdict(list)
    for row in sessions:
        if row.user_id is not None:
            sessions_by_user[row.user_id].append(row)
    return sessions_by_user


@pytest.fixture(scope="module")
def sample(spark, sample_extract):
    return HoldoutDataset(read_table(spark, sample_extract, "user_sessions"))


@pytest.fixture(scope="module", params=["sample", "odd", "single"])
def source(request, spark, sample):
    if request.param == "sample":
        return sample
    if request.param == "odd":
        return HoldoutDataset(
            collection(spark, *generate_edge_case_tables()["user_sessions"])
        )
    return HoldoutDataset(
        collection(spark, session(1, "a", user_id=1, pages_visited=["/a", "/b"]))
    )


def test_estimates_duration_for_every_session(source, sample):
    model = estimate_durations(source.rows)
    predictions = {row.session_id: row for row in model.predictions.collect()}
    assert len(predictions) == len(source.sessions)
    for record in source.sessions:
        seconds = (
            (record.end_time - record.start_time).total_seconds()
            if record.end_time
            else 0
        )
        role = "test" if record.start_time.date() >= source.cut else "train"
        expected = (role, seconds) if 60 <= seconds <= 7200 else ("missing", None)
        assert predictions[record.session_id][1:3] == expected

    train, test = (
        [r for r in predictions.values() if r.row_role == role]
        for role in ("train", "test")
    )
    for row in predictions.values():
        assert (
            60 <= row.predicted_seconds <= 7200
            if train
            else row.predicted_seconds is None
        )
    if source is sample:
        median_seconds = median(row.actual_seconds for row in train)
        mae = mean(abs(row.predicted_seconds - row.actual_seconds) for row in test)
        assert mae == pytest.approx(model.scores["error"])
        assert mae < 0.7 * mean(
            abs(median_seconds - row.actual_seconds) for row in test
        )


def test_holdout_end_times_do_not_leak_into_duration_estimates(sample):
    modified_df = sample.with_other_holdout(
        "end_time", add_minutes(col("start_time"), 119)
    )
    original, modified = (
        estimate_durations(df).predictions for df in (sample.rows, modified_df)
    )
    assert_same_rows(
        *(
            collect_tuples(df, "session_id", "predicted_seconds")
            for df in (original, modified)
        )
    )


def test_forecast_covers_eight_weeks(source, sample):
    rows = sorted(forecast_daily_sessions(source.rows).predictions.collect())
    daily_counts = Counter(row.start_time.date() for row in source.sessions)
    days = [source.cut + timedelta(days=n) for n in range(56)]
    assert [row[:3] for row in rows] == [
        *((day, "backtest", daily_counts[day]) for day in days[:28]),
        *((day, "forecast", None) for day in days[28:]),
    ]
    assert all(0 <= row.predicted_sessions < math.inf for row in rows)
    if source is sample:
        daily_mean = len(source.past) / (source.cut - min(daily_counts)).days
        mae = mean(
            abs(row.predicted_sessions - row.actual_sessions) for row in rows[:28]
        )
        assert mae < 0.7 * mean(
            abs(daily_mean - row.actual_sessions) for row in rows[:28]
        )
        assert (
            0.8
            < sum(row.predicted_sessions for row in rows[28:]) / len(source.holdout)
            < 1.25
        )


def test_holdout_does_not_leak_into_backtest(sample):
    daily_session_id = col("start_time").cast("date").cast("string")
    subset_df = sample.rows.filter(
        col("seq").isin([row.seq for row in sample.sessions[::10]])
    )
    subset = HoldoutDataset(subset_df)
    backtests = (
        forecast_daily_sessions(df).predictions.filter("row_role = 'backtest'")
        for df in (subset_df, subset.with_other_holdout("session_id", daily_session_id))
    )
    assert_same_rows(
        *(collect_tuples(df, "summary_date", "predicted_sessions") for df in backtests)
    )


def test_forecast_uses_history_older_than_one_year_and_persists_scores(spark):
    def forecast_from_two_year_history(initial_daily_count):
        days = [
            day
            for day in range(730)
            for _ in range(initial_daily_count if day < 330 else 5)
        ]
        start_times = (at("2023-01-01") + timedelta(days=day) for day in days)
        rows = (session(n, f"s{n}", start) for n, start in enumerate(start_times))
        return forecast_daily_sessions(collection(spark, *rows))

    flat = forecast_from_two_year_history(5)
    declining = forecast_from_two_year_history(8)
    totals = [
        sum(row.predicted_sessions for row in model.reported(name).collect())
        for name, model in (("flat", flat), ("fallen", declining))
    ]
    assert totals[0] == pytest.approx(56 * 5) and totals[1] < 0.95 * totals[0]
    assert declining.scores["baseline_error"] == pytest.approx(
        mean([8] * 330 + [5] * 372) - 5
    )
    assert (
        read_model_scores(spark).filter("model = 'fallen'").first().scores
        == declining.scores
    )


def test_every_user_gets_features_and_a_segment(source, sample):
    def extract_features(row):
        return [
            max(((row.end_time or row.start_time) - row.start_time).total_seconds(), 0),
            len(row.pages_visited or []),
            len(row.actions or []),
            any(word in (row.device or "") for word in ("Mobile", "Android", "iPhone")),
        ]

    rows = collect_tuples(segment_users(source.rows).predictions)
    expected_features = [
        (
            user,
            len(sessions),
            *np.mean([extract_features(row) for row in sessions], axis=0).tolist(),
        )
        for user, sessions in group_by_user(source.sessions).items()
    ]
    assert_same_rows([row[:6] for row in rows], expected_features)
    segments = np.array([row[6] for row in rows])
    assert set(segments) <= set(range(5))
    if source is sample:
        points = np.array([[*np.log1p(row[1:5]), row[5]] for row in rows])
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        clusters = [points[segments == n] for n in range(5)]
        assert all(len(cluster) for cluster in clusters)
        assert (
            sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
            < 0.5 * points.size
        )


def test_returning_users_score_higher_than_churned_users(source, sample):
    model = predict_user_return(source.rows)
    rows = model.predictions.collect()
    holdout_users = group_by_user(source.holdout)
    expected = []
    for user, sessions in group_by_user(source.past).items():
        last_date = max(row.start_time for row in sessions).date()
        expected.append(
            (user, len(sessions), (source.cut - last_date).days, user in holdout_users)
        )
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.return_probability <= 1 for row in rows)
    if source is sample:
        positive_scores = [row.return_probability for row in rows if row.returned]
        negative_scores = [row.return_probability for row in rows if not row.returned]
        auc = mean(
            (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
        )
        assert auc > 0.8 and model.scores["auc"] == pytest.approx(auc, abs=0.001)


def test_holdout_labels_do_not_leak_into_return_probabilities(sample):
    modified_df = sample.with_other_holdout("user_id", lit(-1))
    original, modified = (
        predict_user_return(df).predictions for df in (sample.rows, modified_df)
    )
    assert_same_rows(
        *(
            collect_tuples(df, "user_id", "return_probability")
            for df in (original, modified)
        )
    )


def test_next_page_is_most_frequent_successor_in_training_data(source, sample):
    page_views = Counter()
    successors = defaultdict(Counter)
    for pages in map(path, source.past):
        page_views.update(pages)
        for page, next_page in zip(pages, pages[1:]):
            successors[page][next_page] += 1

    def get_most_frequent_url(counts):
        return min(counts, key=lambda url: (-counts[url], url), default=None)

    model = predict_next_page(source.rows)
    assert_same_rows(
        collect_tuples(model.predictions),
        [
            (
                row.session_id,
                *pages[-2:],
                get_most_frequent_url(successors[pages[-2]] or page_views),
            )
            for row in source.holdout
            if len(pages := path(row)) >= 2
        ],
    )
    if source is sample:
        assert model.scores["hit_rate"] > max(
            0.35, 2 * model.scores["baseline_hit_rate"]
        )


@pytest.mark.parametrize("navigation_pages", [2, 25])
def test_recommends_full_list_of_unseen_pages_per_user(
    source, sample, navigation_pages
):
    train_pages, holdout_pages = (
        {
            user: {url for row in rows for url in path(row)}
            for user, rows in group_by_user(split).items()
        }
        for split in (source.past, source.holdout)
    )
    user_counts = Counter(url for urls in train_pages.values() for url in urls)
    popular = sorted(user_counts, key=lambda url: (-user_counts[url], url))[
        navigation_pages:
    ]

    model = recommend_pages(source.rows, navigation_pages=navigation_pages)
    recommendations = group_by_user(sorted(model.predictions.collect()))
    baseline_hits = 0
    assert set(recommendations) <= {user for user, seen in train_pages.items() if seen}
    for user, seen in train_pages.items():
        unseen = [url for url in popular if url not in seen] if seen else []
        urls = [row.url for row in recommendations[user]]
        assert [row.page_no for row in recommendations[user]] == list(
            range(1, min(5, len(unseen)) + 1)
        )
        assert len(set(urls)) == len(urls) and set(urls) <= set(unseen)
        visited = holdout_pages.get(user, set())
        assert [row.visited_later for row in recommendations[user]] == [
            url in visited for url in urls
        ]
        baseline_hits += len(visited.intersection(unseen[:5]))
    assert model.scores["baseline_hits"] == baseline_hits
    if source is sample and navigation_pages == 25:
        assert model.scores["hits"] > 1.2 * baseline_hits


def test_top_voted_pages_match_brute_force_vote_totals(spark):
    rng = random.Random(0)
    history = {
        (user, int(rng.expovariate(1 / 30))) for user in range(80) for _ in range(12)
    }
    visits_df = make_dataframe(spark, history, "user_id long, page long")
    members_df, votes_df = compute_cluster_votes(visits_df)
    scores_by_user = defaultdict(Counter)
    for user, page, score in collect_tuples(
        members_df.join(votes_df, "cluster"), "user_id", "page", "score"
    ):
        if (user, page) not in history:
            scores_by_user[user][page] += score
    expected = [
        (user, page, page_scores[page])
        for user, page_scores in scores_by_user.items()
        for page in sorted(sorted(page_scores), key=page_scores.get, reverse=True)[:5]
    ]
    assert_same_rows(collect_tuples(get_top_voted_pages(visits_df, 5)), expected)


def test_distinguishes_synthetic_bots_from_humans(spark):
    rng = random.Random(7)
    # Each synthetic user profile samples a session's (start hour, duration in seconds, page count).
    human_profiles = [
        lambda: (rng.gauss(14, 3), rng.lognormvariate(7, 1), rng.randint(1, 6)),
        lambda: (rng.gauss(2, 2), rng.uniform(570, 630), 2),
        lambda: (rng.uniform(0, 24), rng.lognormvariate(6, 1), rng.randint(1, 4)),
    ]
    bot_profiles = [
        lambda: (rng.gauss(3, 1), rng.uniform(30, 400), rng.randint(40, 90)),
        lambda: (rng.uniform(0, 24), rng.gauss(300, 10), 1),
    ]
    profiles = (human_profiles + bot_profiles) * 8
    rows = []
    for user, profile in enumerate(profiles):
        for day in range(100):
            hour, seconds, page_count = profile()
            start = at("2024-01-02") + timedelta(days=day, hours=hour)
            row = session(
                len(rows), str(len(rows)), start, start + timedelta(seconds=seconds)
            )
            rows.append(row | {"user_id": user, "pages_visited": ["/"] * page_count})
    users_df = detect_automated_users(collection(spark, *rows))
    flags_by_user = dict(collect_tuples(users_df, "user_id", "is_automated"))
    assert flags_by_user == {
        user: profile in bot_profiles for user, profile in enumerate(profiles)
    }


def test_behavioural_signals_flag_users_with_crawler_user_agents(sample):
    users = detect_automated_users(sample.rows).filter("total_sessions >= 5").collect()
    flagged_ids = {row.user_id for row in users if row.is_automated}
    majority_crawler_ids = {
        row.user_id for row in users if row.crawler_agent_share > 0.5
    }
    any_crawler_ids = {row.user_id for row in users if row.crawler_agent_share > 0}
    assert (
        majority_crawler_ids and majority_crawler_ids <= flagged_ids <= any_crawler_ids
    )


def test_shared_accounts_and_users_with_insufficient_data_are_not_flagged(spark):
    def make_sessions(user, count, get_minutes):
        start_times = [at("2024-01-01") + timedelta(hours=5 * n) for n in range(count)]
        return [
            session(
                user * 100 + n,
                f"{user}-{n}",
                start,
                get_minutes(n) and start + timedelta(minutes=get_minutes(n)),
                user_id=user,
                pages_visited=["/"] * 5,
            )
            for n, start in enumerate(start_times)
        ]

    bot = make_sessions(1, 48, lambda n: 1)
    shared_account = make_sessions(2, 48, lambda n: 5 + n)
    low_volume = make_sessions(3, 2, lambda n: 1)
    null_end_time = make_sessions(4, 48, lambda n: None)
    users_df = detect_automated_users(
        collection(spark, *bot, *shared_account, *low_volume, *null_end_time)
    )
    assert sorted(collect_tuples(users_df, "user_id", "is_automated", "signals")) == [
        (1, True, ["around_the_clock", "uniform_length", "rapid_navigation"]),
        (2, False, ["around_the_clock"]),
        (3, False, ["uniform_length", "rapid_navigation"]),
        (4, False, ["around_the_clock"]),
    ]


def test_human_summary_excludes_exactly_the_flagged_users(source):
    users = detect_automated_users(source.rows).collect()
    flagged_ids = {row.user_id for row in users if row.is_automated}
    sessions_by_day = defaultdict(list)
    for row in source.sessions:
        sessions_by_day[row.start_time.date()].append(row)

    expected = []
    for day, rows in sessions_by_day.items():
        human_rows = [row for row in rows if row.user_id not in flagged_ids]
        durations = [
            (row.end_time - row.start_time).total_seconds()
            for row in human_rows
            if row.end_time
        ]
        average = math.fsum(durations) / len(human_rows) if durations else None
        expected.append(
            (
                day,
                len(human_rows),
                len(group_by_user(human_rows)),
                average,
                len(rows) - len(human_rows),
            )
        )
    assert_same_rows(collect_tuples(human_daily_summary(source.rows)), expected)


def test_agent_families_match_connected_components_of_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(agent_families, "_BLOCK_SETS", 8)
    rng = random.Random(0)
    vocabulary = [first + second for first in "bcdfghklmn" for second in "aeiouy"]
    # Synthetic user agents that all share the same boilerplate token.
    token_sets = {
        frozenset(["compatible", *rng.sample(vocabulary, 3 + n % 3)])
        for n in range(300)
    }
    families = {tokens: {tokens} for tokens in token_sets}
    for a, b in combinations(token_sets, 2):
        if len(a & b) >= 0.5 * len(a | b):
            families |= dict.fromkeys(
                families[a] | families[b], families[a] | families[b]
            )
    agents = {tokens: " ".join(sorted(tokens)) for tokens in token_sets}
    replica_rows = (
        make_replica_row(1, "k", "2024-01-01", device=device)
        for device in agents.values()
    )

    expected = [
        (agents[tokens], min(map(agents.get, families[tokens])))
        for tokens in token_sets
    ]
    assert 100 < len({name for _, name in expected}) < 290
    result_df = discover_agent_families(replica(spark, *replica_rows))
    assert_same_rows(collect_tuples(result_df, "device", "family"), expected)


def test_user_agents_of_same_client_form_one_family(spark):
    # These user agents are synthetic.
    phones = ["Alder", "Birch", "Cedar", "Damson", "Elm", "Fir"]
    families = {
        "shopapp": [
            f"ShopApp/{n}.1 (Android 1{n}; {phone})" for n, phone in enumerate(phones)
        ],
        "https": [f"{phone}Bot/2.0 (+https://crawl.example/about)" for phone in phones],
        "fetcher": ["fetcher/1.0", "Fetcher/2.5", "fetcher/2.5 id/0a1b2c"],
        None: ["", "1.0"],
    }
    agents = [agent for members in families.values() for agent in members] + [
        None,
        "Chrome/1",
    ]
    replica_rows = (
        make_replica_row(n, "k", "2024-01-01", device=agent)
        for n, agent in enumerate(agents)
    )

    result_df = discover_agent_families(replica(spark, *replica_rows))
    assert_same_rows(
        collect_tuples(result_df, "device", "family", "rule_word", "family_agents"),
        [
            (agent, min(members), word, len(members))
            for word, members in families.items()
            for agent in members
        ],
    )
