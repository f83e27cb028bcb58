"""Tests for negative sampling and BPR triples, checked against fully enumerated candidate pools."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from reelrank.operators.split import holdout_last_n
from reelrank.queries import splits
from reelrank.queries.inputs import POOL_CTE
from tests.helpers import assert_near_expectation, rows_of, run_sql

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["medium_dir", "odd_dir", "empty_dir"]
)


def get_movies_by_user(data_dir, source):
    sql = f"WITH {POOL_CTE} SELECT user_id, list(DISTINCT item_id) FROM {source} GROUP BY user_id"
    return {user: set(movies) for user, movies in run_sql(data_dir, sql).fetchall()}


@parametrize_datasets
def test_candidates_are_relevant_movies_followed_by_uniform_negatives(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    pools = get_movies_by_user(data_dir, "pool")
    relevant = get_movies_by_user(data_dir, "relevant")
    candidates_by_user = defaultdict(list)
    for user, *entry in rows_of(splits.eval_candidates(spark, data_dir)):
        candidates_by_user[user].append(entry)
    assert candidates_by_user.keys() == pools.keys()

    negatives, expected_counts = [], Counter()
    for user, pool in pools.items():
        positions, movies, labels = map(list, zip(*candidates_by_user[user]))
        num_relevant, num_negatives = len(relevant[user]), min(200, len(pool))
        assert positions == list(range(1, num_relevant + num_negatives + 1))
        assert labels == [True] * num_relevant + [False] * num_negatives
        assert movies[:num_relevant] == sorted(relevant[user])
        assert len(pool.intersection(movies[num_relevant:])) == num_negatives
        negatives += [
            (user, *entry) for entry in enumerate(movies[num_relevant:], start=1)
        ]
        expected_counts.update(dict.fromkeys(pool, num_negatives / len(pool)))
    assert_near_expectation(Counter(movie for *_, movie in negatives), expected_counts)
    assert rows_of(splits.sample_negatives(spark, data_dir)) == sorted(negatives)


@parametrize_datasets
def test_triples_are_uniform_over_users_and_their_movies(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    catalog = set().union(*get_movies_by_user(data_dir, "train").values())
    liked = get_movies_by_user(data_dir, "train WHERE rating >= 4")
    liked = {user: movies for user, movies in liked.items() if movies != catalog}
    triples = rows_of(splits.sample_bpr_triples(spark, data_dir))
    assert [row[0] for row in triples] == list(range(200_000 if liked else 0))
    assert all(
        positive in liked[user] and negative not in liked[user]
        for _, user, positive, negative in triples
    )
    consecutive_user_repeats = sum(a[1] == b[1] for a, b in zip(triples, triples[1:]))
    assert consecutive_user_repeats <= 2 * len(triples) / max(len(liked), 1)

    expected_counts = [Counter(), Counter(), Counter()]
    for user, movies in liked.items():
        for counts, choices in zip(expected_counts, ({user}, movies, catalog - movies)):
            counts.update(
                dict.fromkeys(choices, len(triples) / len(liked) / len(choices))
            )
    for column_index, counts in enumerate(expected_counts, start=1):
        assert_near_expectation(Counter(row[column_index] for row in triples), counts)
