"""Tests for the per-task SGD updates, checked against hand-computed single steps."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from reelrank.models.descent import REPEATS_PER_RUN, SgdSteps
from reelrank.models.mf import RatingUpdate
from reelrank.models.strata import SLOTS, assign_slots_to_blocks
from tests.helpers import assert_near_expectation

parametrize_update_modes = pytest.mark.parametrize(
    "way", ["together", "one_by_one", "repeatedly"]
)


def run_sgd_step(
    update_cls,
    method_name,
    initial_params,
    row_indices,
    target,
    learning_rate,
    regularization,
):
    params = np.array(initial_params, float)
    update = update_cls(params, learning_rate, regularization)
    scores = getattr(update, method_name)(np.array([row_indices]), np.array([target]))
    return params, update.losses(np.array(scores)).item()


@parametrize_update_modes
def test_single_rating_update_matches_hand_computed_values(way):
    initial_params = [[0.1, 0.1, 0.2], [-0.2, 0.3, -0.1]]
    params, loss = run_sgd_step(
        RatingUpdate, way, initial_params, [0, 1], 5 - 3.5, 0.01, 0.1
    )
    assert loss == pytest.approx(1.59**2)
    assert np.allclose(
        params, [[0.1158, 0.10467, 0.19821], [-0.1839, 0.30129, -0.09672]]
    )


def generate_skewed_steps(num_steps, movies_per_step):
    rng = np.random.default_rng(0)
    users, positives = rng.zipf(1.2, (2, num_steps)) % 500
    movies = np.c_[positives, (positives + rng.integers(1, 500, num_steps)) % 500]
    return SgdSteps.of(
        users, movies[:, :movies_per_step], rng.normal(size=num_steps)
    ).shuffled(rng)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(-2, 2)), min_size=1),
    st.integers(1, 50),
)
def test_rounds_schedule_each_step_once_without_parameter_conflicts(pairs, repeats):
    pairs += pairs[:2] * repeats
    users, movies = np.array(pairs).T
    steps = SgdSteps.of(users, movies[:, None], np.arange(len(pairs)))
    steps = steps.shuffled(np.random.default_rng(0))
    assert sorted(steps.targets) == list(
        range(len(pairs))
    ) and steps.rounds.sum() == len(pairs)
    assert (
        np.r_[steps.users, steps.movies][steps.places] == np.array(pairs)[steps.targets]
    ).all()
    for indices in np.split(steps.places, np.cumsum(steps.rounds)):
        is_repeat_run = (
            len(indices) == REPEATS_PER_RUN and (indices == indices[0]).all()
        )
        assert is_repeat_run or len(np.unique(indices)) == indices.size


def test_round_count_is_close_to_max_steps_per_id():
    steps = generate_skewed_steps(20_000, 2)
    assert len(steps.rounds) < 1.25 * np.bincount(steps.places.ravel()).max()


def test_shuffled_step_order_is_uniform_per_user():
    steps = SgdSteps.of(
        np.array([1, 1, 1, 2, 2]), np.array([[7], [8], [9], [7], [8]]), np.arange(5)
    )
    rng = np.random.default_rng(0)
    orders = (steps.shuffled(rng).targets for _ in range(3000))
    counts = Counter(tuple(order[order < 3]) for order in orders)
    assert_near_expectation(counts, dict.fromkeys(permutations(range(3)), 500))


def test_block_assignment_balances_load_and_isolates_hot_key():
    loads = np.random.default_rng(0).pareto(2.5, SLOTS) * 1000
    loads[5] = loads.sum() / 2
    blocks = assign_slots_to_blocks(loads, 8)
    other_loads = np.delete(np.bincount(blocks, loads), blocks[5])
    assert (
        blocks == blocks[5]
    ).sum() == 1 and other_loads.max() < 1.2 * other_loads.mean()
