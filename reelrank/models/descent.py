"""Plain SGD updates on a parameter matrix, as run by a single task in `sgd`.

Steps are grouped into conflict-free *rounds*, in which no parameter is used twice. A round can be
vectorized with the same result as running it sequentially, and rounds can run in any order.
Shuffling the rounds gives each user and movie a uniformly random order of its own steps. The
exception is a user who rated the same movie dozens of times, such as a shared account: there, a
round is a short run of those repeats.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.functions.arrays import (
    list_element_indices,
    list_offsets,
    index_within_run,
    run_start_indices,
)

# Rounds smaller than NARROW_ROUND are faster to run sequentially, although a sequential step costs
# about SINGLE_STEP_COST times as much as a vectorized one.
NARROW_ROUND, SINGLE_STEP_COST = 7, 6
# Keeps the parameters of a vectorized batch in the CPU cache.
_MAX_BATCH_SIZE = 256
REPEATS_PER_RUN = 32


class SgdSteps(NamedTuple):
    """SGD steps in execution order, with the size of each round in `rounds`.

    Each step has a target and a row of indices in `places`: its user's, then its movies'. They
    index into the concatenation of the distinct `users` and the distinct `movies`.
    """

    users: np.ndarray
    movies: np.ndarray
    places: np.ndarray
    targets: np.ndarray
    rounds: np.ndarray

    @classmethod
    def of(
        cls, user_ids: np.ndarray, movie_ids: np.ndarray, targets: np.ndarray
    ) -> SgdSteps:
        """Schedule steps, each with a user and a row of one or two movies, into few rounds."""
        users, movies = (
            pa.array(ids.ravel()).dictionary_encode() for ids in (user_ids, movie_ids)
        )
        movie_idx = len(users.dictionary) + movies.indices.to_numpy().reshape(
            movie_ids.shape
        )
        param_idx = np.c_[users.indices.to_numpy(), movie_idx]
        round_ids = (
            _label_repeat_runs(param_idx)
            if param_idx.shape[1] == 2
            else np.full(len(param_idx), -1)
        )
        round_ids[round_ids < 0] = (
            round_ids.max() + 1 + _assign_conflict_free_rounds(param_idx[round_ids < 0])
        )
        order = _stable_argsort(round_ids)
        arrays = param_idx.take(order, axis=0), targets[order], np.bincount(round_ids)
        return cls(users.dictionary.to_numpy(), movies.dictionary.to_numpy(), *arrays)

    def shuffled(self, rng: np.random.Generator) -> SgdSteps:
        """Return the same steps with the rounds in a new random order."""
        round_order = rng.permutation(len(self.rounds))
        round_idx, positions = list_element_indices(self.rounds[round_order])
        order = list_offsets(self.rounds)[round_order][round_idx] + positions
        reordered = (
            self.places.take(order, axis=0),
            self.targets[order],
            self.rounds[round_order],
        )
        return SgdSteps(self.users, self.movies, *reordered)


def _label_repeat_runs(param_idx: np.ndarray) -> np.ndarray:
    """Label each full run of REPEATS_PER_RUN steps on one (user, movie) pair; others get -1."""
    pair_keys = param_idx.view(np.int64).ravel()
    order = np.argsort(pair_keys, kind="stable")
    run_ids = np.full(len(pair_keys), -1)
    pair_counts = np.diff(run_start_indices(pair_keys[order]), append=len(pair_keys))
    pair_idx, ranks = list_element_indices(pair_counts)
    run_steps = order[ranks < (pair_counts - pair_counts % REPEATS_PER_RUN)[pair_idx]]
    run_ids[run_steps] = np.arange(len(run_steps)) // REPEATS_PER_RUN
    return run_ids


def _assign_conflict_free_rounds(param_idx: np.ndarray) -> np.ndarray:
    """Greedily assign each step to the round after the last one that uses any of its parameters."""
    # Interleave the steps of frequently used parameters round-robin, so none is delayed for long.
    usage_counts = np.bincount(param_idx.ravel())
    hottest_param = param_idx[
        np.arange(len(param_idx)), usage_counts[param_idx].argmax(axis=1)
    ]
    order = _stable_argsort(hottest_param)
    order = order[_stable_argsort(index_within_run(hottest_param[order]))]
    last_round = [-1] * len(usage_counts)
    assigned = []
    round_ids = np.empty_like(order)
    for a, b, c in zip(
        *(memoryview(param_idx[:, column][order]) for column in (0, 1, -1))
    ):
        # Inlined because calling `max` would cost as much as the rest of the loop body.
        latest = last_round[a] if last_round[a] > last_round[b] else last_round[b]
        last_round[a] = last_round[b] = last_round[c] = latest = 1 + (
            latest if latest > last_round[c] else last_round[c]
        )
        assigned.append(latest)
    round_ids[order] = assigned
    return round_ids


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable `argsort` of small integer keys using the much faster `np.sort`."""
    return np.sort((keys.astype(np.int64) << 32) + np.arange(len(keys))) & 0xFFFFFFFF


class UpdateRule(ABC):
    """A model's update rule, applied in place to `values`, whose rows are a bias and then factors.

    A step scales each of its `width` rows by the weight decay factor `keep` and adds a linear
    combination of the other rows.
    """

    width: int

    def __init__(
        self, values: np.ndarray, learning_rate: float, regularization: float
    ) -> None:
        self.values = values
        self.rate = learning_rate
        self.keep = 1 - learning_rate * regularization
        # Buffers for a single step: its input and output rows, and the matrix that maps them.
        self.before, self.after = np.empty(
            (2, self.width, values.shape[1]), values.dtype
        )
        self.shrinker = np.eye(self.width, dtype=values.dtype) * self.keep
        self.mixer = self.shrinker.copy()
        # NumPy copies a row fastest when it is viewed as a single void-dtype element.
        self.stored, self.taken, self.made = (
            matrix.view(f"V{self.before[0].nbytes}").ravel()
            for matrix in (values, self.before, self.after)
        )

    def take(
        self, rows: np.ndarray, targets: np.ndarray, round_sizes: np.ndarray
    ) -> float:
        """Apply steps to the given `rows` of `values`; return the sum of pre-update losses."""
        round_idx, positions = list_element_indices(round_sizes)
        is_wide = round_sizes[round_idx] >= NARROW_ROUND
        is_batch_start = np.where(
            is_wide, positions % _MAX_BATCH_SIZE == 0, np.r_[True, is_wide[:-1]]
        )
        bounds = [*np.flatnonzero(is_batch_start).tolist(), len(rows)]
        scores = np.empty(len(rows))
        is_repeat = rows[:, 0] == np.roll(rows[:, 0], -1)
        for start, stop, wide, repeated in zip(
            bounds, bounds[1:], is_wide[is_batch_start], is_repeat[is_batch_start]
        ):
            update_fn = (
                (self.repeatedly if repeated else self.together)
                if wide
                else self.one_by_one
            )
            scores[start:stop] = update_fn(rows[start:stop], targets[start:stop])
        return float(self.losses(scores).sum())

    @abstractmethod
    def together(self, rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Apply steps that share no rows as a vectorized batch; return the scores for `losses`."""

    @abstractmethod
    def one_by_one(self, rows: np.ndarray, targets: np.ndarray) -> list[float]:
        """Like `together`, but apply the steps sequentially, so they may share rows."""

    def repeatedly(self, rows: np.ndarray, targets: np.ndarray) -> list[float]:
        """Like `one_by_one`, for steps that all update the same rows."""
        return self.one_by_one(rows, targets)

    @staticmethod
    @abstractmethod
    def losses(scores: np.ndarray) -> np.ndarray:
        """Return the loss of each step."""
