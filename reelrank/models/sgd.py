"""Stratified stochastic gradient descent (Gemulla et al., 2011), shared by both factor models.

Users and movies are each partitioned into B blocks, and an epoch consists of B turns (sub-epochs).
In each turn, every user block is paired with a different movie block. The B tasks therefore share
no parameters, so parallel execution matches serial execution. Every step is a plain SGD update.

User blocks stay in their partitions with their examples, and only movie blocks are shuffled. This
requires co-partitioned RDDs, because a DataFrame loses its partitioning in every Arrow function.
Partitions are cached, and lost ones are recomputed from the last checkpoint. Shuffle files are
deleted once a job has read them, so disk usage does not grow with the number of turns.

On a routed grid, a movie stays in its current partition until a task has examples for it. It is
then shuffled at most about once per example per epoch, regardless of the number of blocks.

Updates to one id cannot run in parallel, so the hottest id sets a lower bound on epoch duration.
`SgdSettings.copy_hot_ids` removes that bound, and is the only way to deviate from a serial fit.
"""

from __future__ import annotations

import logging
import math
import operator
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, closing, contextmanager, nullcontext
from dataclasses import asdict, dataclass
from itertools import chain
from threading import Lock
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.defaults import SEED
from reelrank.functions.arrays import (
    flatten_lists,
    from_matrix,
    list_element_indices,
    list_lengths,
    group_indices_by_value,
    search_sorted,
    run_start_indices,
    to_matrix,
)
from reelrank.models.descent import SgdSteps, UpdateRule
from reelrank.models.factor_model import PARAMETERS_SCHEMA, RANK
from reelrank.models.strata import (
    SIDES,
    SLOTS,
    PagedExamples,
    Grid,
    slot_expr,
    write_pages,
)
from reelrank.sources.storage import (
    mark_checkpoint,
    new_folder_path,
    write_with_metrics,
)
from reelrank.sources.versioned import VersionedFolder
from reelrank.validation import require_at_least

logger = logging.getLogger(__name__)

Batches = Iterator[pa.RecordBatch]
# A record of task state: ((task id, sort key), (kind, is_outgoing, data)).
# The kind is "user" or "movie" for parameter pages, or one of the two constants below.
StateRecord = tuple[tuple[int, int], tuple[str, bool, Any]]
_LOSSES, _EXAMPLES = "losses", "examples"

_STATE_SCHEMA = pa.schema(
    {"task": "int32", "place": "int64", "kind": "utf8", "data": "binary"}
)
_GET_TASK_ID = operator.itemgetter(0)
_PARAMETERS_PER_PAGE = 1 << 12
_MAX_BLOCK_BYTES = 128 << 20
MAX_DEFERRED_BYTES = 64 << 20
# The limit on cached states, and the number of turns between checkpoints that truncate the lineage.
TURNS_PER_JOB, TURNS_PER_CUT = 4, 8


@dataclass(frozen=True)
class SgdSettings:
    """Training settings, stored with the model.

    `examples_per_cell` and `min_blocks` trade off the work per task against the number of turns.
    With `copy_hot_ids`, the hottest ids are replicated to every block and the replicas are averaged
    after each epoch. This spreads their load across all tasks, but dilutes each of their updates.
    """

    learning_rate: float
    regularization: float
    epochs: int
    rank: int = RANK
    seed: int = SEED
    copy_hot_ids: bool = False
    examples_per_cell: int = 500_000
    min_blocks: int = 2

    def __post_init__(self) -> None:
        require_at_least(
            0, learning_rate=self.learning_rate, regularization=self.regularization
        )
        require_at_least(0, seed=self.seed)
        require_at_least(1, epochs=self.epochs, rank=self.rank)
        require_at_least(
            1, examples_per_cell=self.examples_per_cell, min_blocks=self.min_blocks
        )

    def num_blocks(self, num_examples: int, num_ids: int) -> int:
        """Return a block count per side that bounds both work per turn and block size."""
        by_examples = math.sqrt(num_examples / self.examples_per_cell)
        by_size = num_ids * 4 * self.rank / _MAX_BLOCK_BYTES
        return min(math.ceil(max(self.min_blocks, by_examples, by_size)), SLOTS)


class Cell(NamedTuple):
    """The grid cell a task trains on in one turn; `movies` holds its movie block's sorted ids."""

    epoch: int
    user_block: int
    movie_block: int
    movies: np.ndarray


# A page of examples maps column names to values. Each model supplies a sampler that generates the
# SGD steps for a given page and cell.
Page = dict[str, Any]
StepSampler = Callable[[Page, Cell, np.random.Generator], Iterable[SgdSteps]]


def descend(
    start: DataFrame,
    examples: PagedExamples,
    choose_steps: StepSampler,
    update: type[UpdateRule],
    settings: SgdSettings,
    progress_dir: str | None = None,
    shared_pages: CachedPages | None = None,
) -> dict[str, Any]:
    """Train from the initial parameters in `start`, and return the fields of a `FactorModel`.

    On a routed grid, each movie row also lists in `stops` the user blocks with examples for it.

    If `progress_dir` is set, state is saved there after every epoch, and an interrupted run with
    the same examples and settings resumes from the last saved turn. Concurrent fits on the same
    examples can share a cache through `shared_pages`.
    """
    spark = start.sparkSession
    turns_per_epoch = examples.grid.blocks
    progress = VersionedFolder(
        spark, progress_dir or new_folder_path(spark, "progress")
    )
    fingerprint = {"settings": asdict(settings), "examples": examples.checksum}
    if examples.grid.routed:
        fingerprint["routed"] = True
    saved_turns = progress.latest_version() or 0
    total_turns = settings.epochs * turns_per_epoch
    metadata = progress.notes() if saved_turns else {"fit": fingerprint, "history": []}
    if metadata["fit"] != fingerprint:
        raise ValueError(
            f"{progress_dir} holds progress of other settings or training data"
        )

    worker = _Worker(examples.grid, settings, choose_steps, update)
    previous_version = None
    page_cache = (
        nullcontext(shared_pages) if shared_pages else closing(CachedPages(examples))
    )
    with page_cache as pages, closing(_TrainingState(worker, examples, pages)) as state:
        if not saved_turns:
            state.begin(start)
        elif saved_turns < total_turns:
            state.load(spark.read.parquet(progress.folder()))
        for turns_done in range(saved_turns + 1, total_turns + 1):
            state.take_turn(turns_done - 1)
            if turns_done < total_turns and (
                turns_done % turns_per_epoch or not progress_dir
            ):
                continue
            history = state.history(turns_done // turns_per_epoch)
            _log_epochs(history[len(metadata["history"]) :])
            with progress.new_version(
                turns_done, fit=fingerprint, history=history
            ) as version:
                if turns_done == total_turns:
                    version.notes["sizes"] = state.write_model(version.path)
                else:
                    state.write_state(version.path)
            if previous_version:
                previous_version.remove()
            metadata, previous_version = version.notes, version
    parameters = spark.read.schema(PARAMETERS_SCHEMA).parquet(progress.folder())
    model_info = {
        "settings": asdict(settings),
        "history": metadata["history"],
        **metadata["sizes"],
    }
    return {"parameters": parameters, **model_info}


@contextmanager
def descended(
    start: DataFrame,
    examples: PagedExamples,
    choose_steps: StepSampler,
    update: type[UpdateRule],
    settings: SgdSettings,
) -> Iterator[DataFrame]:
    """Train like `descend`, but yield unsaved parameters that are valid only inside the context."""
    worker = _Worker(examples.grid, settings, choose_steps, update)
    with closing(CachedPages(examples)) as pages, closing(
        _TrainingState(worker, examples, pages)
    ) as state:
        state.begin(start)
        for turn in range(settings.epochs * examples.grid.blocks):
            state.take_turn(turn)
        _log_epochs(state.history(settings.epochs))
        yield state.parameters()


def _log_epochs(history: list[list[Any]]) -> None:
    for epoch_stats in history:
        logger.info("epoch %d: %d examples, mean loss %s", *epoch_stats)


class CachedPages:
    """The pages of `examples`, partitioned once by user block and cached."""

    def __init__(self, examples: PagedExamples, is_shared: bool = False) -> None:
        self._examples = examples
        self._is_shared = is_shared
        self._lock = Lock()
        self._dealt: dict[str, RDD[StateRecord]] = {}
        self._shuffled: list[RDD[StateRecord]] = []

    def of_turn(self, turn: int) -> RDD[StateRecord]:
        pages, grid, _ = self._examples
        predicate = "true" if grid.redrawn else f"shift = {grid.schedule(turn)[1]}"
        with self._lock:
            if predicate not in self._dealt:
                records = pages.where(predicate).rdd.map(
                    lambda row: (
                        (row.block, row.page),
                        (_EXAMPLES, False, row.asDict()),
                    )
                )
                partitioned = records.repartitionAndSortWithinPartitions(
                    grid.blocks, _GET_TASK_ID
                )
                self._dealt[predicate] = partitioned.persist(
                    StorageLevel.MEMORY_AND_DISK
                )
                self._shuffled.append(partitioned)
            return self._dealt[predicate]

    def free_shuffles(self) -> None:
        """Delete the cached pages' shuffle files, unless another fit may be reading them."""
        while self._shuffled and not self._is_shared:
            self._shuffled.pop().cleanShuffleDependencies(blocking=True)

    def close(self) -> None:
        for rdd in self._dealt.values():
            rdd.unpersist().cleanShuffleDependencies(blocking=True)


class _TrainingState:
    """Distributed training state, with one partition of state records per user block."""

    def __init__(
        self, worker: _Worker, examples: PagedExamples, pages: CachedPages
    ) -> None:
        self._worker = worker
        self._examples = examples
        self._spark = examples.pages.sparkSession
        # Pickle the worker once; doing so every turn would dominate planning time.
        self._pickled = cloudpickle.dumps(worker)
        self._held: list[RDD[StateRecord]] = []
        self._states: list[RDD[StateRecord]] = []
        self._pages = pages
        self._checkpoint = ExitStack()
        self._has_run = False
        # Cleanup callbacks for the shuffles read by earlier turns, and for the next turn's input.
        self._shuffles = ExitStack()
        self._next_shuffle = ExitStack()

    def begin(self, start: DataFrame) -> None:
        with_slots = start.withColumn("slot", expr(slot_expr("id")))
        self.load(
            with_slots.mapInArrow(self._worker.begin, from_arrow_schema(_STATE_SCHEMA))
        )

    def load(self, state: DataFrame) -> None:
        records = state.rdd.map(
            lambda row: ((row.task, row.place), (row.kind, False, row.data))
        )
        self._held = [records.partitionBy(self._examples.grid.blocks, _GET_TASK_ID)]
        self._next_shuffle.callback(
            self._held[0].cleanShuffleDependencies, blocking=True
        )

    def take_turn(self, turn: int) -> None:
        if self._has_run:
            self._shuffles.close()
            self._pages.free_shuffles()
        self._shuffles.push(self._next_shuffle.pop_all())
        pickled, self._has_run = self._pickled, False
        state = self._with(self._pages.of_turn(turn)).mapPartitionsWithIndex(
            lambda task, records: cloudpickle.loads(pickled).take_turn(
                turn, task, records
            ),
            True,
        )
        self._states.append(state.persist(StorageLevel.MEMORY_AND_DISK))
        # Old and new checkpoints briefly coexist, so large fits run a job first to free shuffles.
        is_large = self._examples.grid.blocks >= TURNS_PER_JOB
        turns_to_checkpoint = -(turn + 1) % TURNS_PER_CUT
        if not turns_to_checkpoint:
            delete_checkpoint = mark_checkpoint(self._spark, state)
            self.history(0)
            self._checkpoint.close()
            self._checkpoint.callback(delete_checkpoint)
        elif len(self._states) > TURNS_PER_JOB or (
            is_large and turns_to_checkpoint == 1
        ):
            self.history(0)
        shuffled = state.mapPartitions(_leaving).partitionBy(
            self._examples.grid.blocks, _GET_TASK_ID
        )
        self._held = [state, shuffled]
        self._next_shuffle.callback(_cleanup_shuffle, state, shuffled)

    def history(self, epochs: int) -> list[list[Any]]:
        """Run pending turns and return [epoch, example count, mean loss] for the first `epochs`."""
        losses = self._states[-1].values().filter(lambda value: value[0] == _LOSSES)
        totals = losses.map(lambda value: np.frombuffer(value[2])).reduce(operator.add)
        self._has_run = True
        while len(self._states) > 1:
            self._states.pop(0).unpersist()
        return [
            [epoch, int(count), loss / count if count else None]
            for epoch, (count, loss) in enumerate(
                totals.reshape(-1, 2)[:epochs].tolist(), 1
            )
        ]

    def write_state(self, folder: str) -> None:
        write_pages(self._as_table(self._states[-1]), folder)

    def parameters(self) -> DataFrame:
        pages = self._as_table(self._with().mapPartitionsWithIndex(self._worker.end))
        return pages.mapInArrow(self._worker.list_parameters, PARAMETERS_SCHEMA)

    def write_model(self, folder: str) -> dict[str, int]:
        sizes = {f"num_{side}s": expr(f"count_if(side = '{side}')") for side in SIDES}
        return write_with_metrics(self.parameters(), folder, **sizes)[1]

    def close(self) -> None:
        for cached in self._states:
            cached.unpersist()
        self._next_shuffle.close()
        self._shuffles.close()
        self._checkpoint.close()

    def _with(self, *others: RDD[StateRecord]) -> RDD[StateRecord]:
        """Union the state with `others`; co-partitioning avoids a shuffle and preserves order."""
        return self._spark.sparkContext.union([*self._held, *others])

    def _as_table(self, records: RDD[StateRecord]) -> DataFrame:
        return self._spark.createDataFrame(
            records.map(_to_state_row), from_arrow_schema(_STATE_SCHEMA)
        )


def _cleanup_shuffle(state: RDD[StateRecord], shuffled: RDD[StateRecord]) -> None:
    """Delete a finished turn's shuffle files, which Spark otherwise keeps until driver GC.

    Spark traverses every lineage path back to a persisted RDD, even past checkpoints, and each turn
    doubles the number of paths. Marking the state as persisted stops the traversal there without
    triggering any computation.
    """
    state.persist(StorageLevel.MEMORY_AND_DISK)
    shuffled.cleanShuffleDependencies(blocking=True)
    state.unpersist()


def _leaving(records: Iterable[StateRecord]) -> Iterator[StateRecord]:
    return (
        (key, (kind, False, data))
        for key, (kind, is_outgoing, data) in records
        if is_outgoing
    )


def _to_state_row(record: StateRecord) -> tuple[int, int, str, bytes]:
    (task, sort_key), (kind, _, data) = record
    return task, sort_key, kind, data


class _Worker(NamedTuple):
    """Executor-side training logic. Task i owns user block i; movie blocks rotate between tasks."""

    grid: Grid
    settings: SgdSettings
    choose_steps: StepSampler
    update: type[UpdateRule]

    @property
    def _record(self) -> np.dtype:
        """The parameter record dtype: `values` is the bias then the factors, `stops` a bitmask."""
        fields = [("id", "<i8"), ("values", "<f4", self.settings.rank + 1)]
        if self.grid.routed:
            fields += [
                ("block", "<i4"),
                ("stops", "<u4", (math.ceil(self.grid.blocks / 32),)),
            ]
        return np.dtype(fields)

    def begin(self, batches: Batches) -> Batches:
        """Assign parameter rows to their tasks for the first turn."""
        for batch in batches:
            for side in SIDES:
                if len(rows := batch.filter(pc.equal(batch["side"], side))):
                    params = np.zeros(len(rows), self._record)
                    params["id"] = rows["id"]
                    params["values"] = np.c_[
                        rows["bias"].to_numpy(), to_matrix(rows["factors"])
                    ]
                    blocks = self.grid.slot_blocks.get(side, np.zeros(SLOTS, int))[
                        rows["slot"]
                    ]
                    if self.grid.routed:
                        _set_routes(params, blocks, rows["stops"])
                    state_rows = map(
                        _to_state_row, self._deal(side, params, blocks, 0, 0)
                    )
                    yield pa.record_batch(
                        list(map(list, zip(*state_rows))), _STATE_SCHEMA
                    )

    def take_turn(
        self, turn: int, task: int, records: Iterator[StateRecord]
    ) -> Iterator[StateRecord]:
        """Train on one cell, page by page, then assign the movies to their next tasks."""
        (epoch, shift), settings = self.grid.schedule(turn), self.settings
        (users, movies), losses, pages = self._gather(records)
        values = np.concatenate([users["values"], movies["values"]])
        update = self.update(values, settings.learning_rate, settings.regularization)
        cell = Cell(epoch, task, (task + shift) % self.grid.blocks, movies["id"].copy())
        user_ids = users["id"].copy()
        rng = np.random.default_rng([settings.seed, *cell[:3]])
        for page in pages:
            for steps in self.choose_steps(page, cell, rng):
                movie_rows = len(users) + search_sorted(cell.movies, steps.movies)
                rows = np.r_[search_sorted(user_ids, steps.users), movie_rows].take(
                    steps.places
                )
                losses[epoch - 1] += len(rows), update.take(
                    rows, steps.targets, steps.rounds
                )
        if not np.isfinite(values).all():
            raise FloatingPointError("training diverged; lower the learning rate")
        users["values"], movies["values"] = np.split(values, [len(users)])

        yield (task, 0), (_LOSSES, False, losses.tobytes())
        for side, params, block in ("user", users, task), (
            "movie",
            movies,
            cell.movie_block,
        ):
            yield from self._deal(
                side, params, np.full(len(params), block), turn + 1, task
            )

    def end(self, task: int, records: Iterator[StateRecord]) -> Iterator[StateRecord]:
        """Emit the final parameters after the last turn, deduplicating replicated ids."""
        for side, params in zip(SIDES, self._gather(records)[0]):
            is_duplicate = np.isin(
                params["id"], self.grid.copied.get(side, []) if task else []
            )
            yield from _paginate(side, params[~is_duplicate], task, task)

    def list_parameters(self, batches: Batches) -> Batches:
        for page in chain.from_iterable(batch.to_pylist() for batch in batches):
            params = np.frombuffer(page["data"], self._record)
            sides = pa.repeat(page["kind"], len(params))
            factors = from_matrix(params["values"][:, 1:])
            columns = [sides, params["id"], params["values"][:, 0], factors]
            yield pa.record_batch(columns, ["side", "id", "bias", "factors"])

    def _deal(
        self,
        side: str,
        params: np.ndarray,
        blocks: np.ndarray,
        turn: int,
        source_task: int,
    ) -> Iterator[StateRecord]:
        """Assign parameters, currently in `blocks`, to their tasks for the given `turn`."""
        grid, (epoch, shift) = self.grid, self.grid.schedule(turn)
        rows = np.arange(len(params))
        if turn % grid.blocks == 0:
            if side == "movie" and grid.redrawn:
                blocks = grid.redrawn_block(epoch, params["id"])
            is_replicated = np.isin(params["id"], grid.copied.get(side, []))
            rows, replica_indices = list_element_indices(
                np.where(is_replicated, grid.blocks, 1)
            )
            blocks = blocks[rows] + replica_indices
        tasks = (blocks - (shift if side == "movie" else 0)) % grid.blocks
        if side == "movie" and grid.routed and turn:
            tasks = (params["block"] - shift) % grid.blocks
            tasks[_find_deferrable_movies(params, tasks)] = source_task
        for task, indices in group_indices_by_value(tasks).items():
            is_all = len(indices) == len(rows) == len(params)
            yield from _paginate(
                side,
                params if is_all else params.take(rows[indices]),
                task,
                source_task,
            )

    def _gather(
        self, records: Iterator[StateRecord]
    ) -> tuple[list[np.ndarray], np.ndarray, Iterable]:
        """Return both blocks sorted by id, per-epoch count and loss, and the lazy example pages."""
        chunks_by_kind = {kind: [] for kind in (*SIDES, _LOSSES)}
        pages = []
        for key, (kind, is_outgoing, data) in records:
            if kind == _EXAMPLES:
                pages = chain([data], (value[2] for _, value in records))
                break
            if not is_outgoing:
                chunks_by_kind[kind].append((key, data))
        users, movies, losses = (
            bytearray().join(data for _, data in sorted(chunks))
            for chunks in chunks_by_kind.values()
        )
        blocks = [
            _average_replicas(np.frombuffer(data, self._record))
            for data in (users, movies)
        ]
        totals = np.frombuffer(losses) if losses else np.zeros(2 * self.settings.epochs)
        return blocks, totals.reshape(-1, 2), pages


def _set_routes(params: np.ndarray, blocks: np.ndarray, stops: pa.Array) -> None:
    words, bits = np.divmod(flatten_lists(stops).astype(np.uint32), 32)
    np.bitwise_or.at(
        params["stops"],
        (list_element_indices(list_lengths(stops))[0], words),
        1 << bits,
    )
    params["block"] = blocks


def _find_deferrable_movies(movies: np.ndarray, tasks: np.ndarray) -> np.ndarray:
    """Return indices of movies that their next task does not need, capped by MAX_DEFERRED_BYTES."""
    is_needed = movies["stops"][np.arange(len(movies)), tasks // 32] >> tasks % 32 & 1
    return np.flatnonzero(is_needed == 0)[: MAX_DEFERRED_BYTES // movies.itemsize]


def _paginate(
    side: str, params: np.ndarray, task: int, source_task: int
) -> Iterator[StateRecord]:
    for offset in range(0, len(params), _PARAMETERS_PER_PAGE):
        data = params[offset : offset + _PARAMETERS_PER_PAGE].tobytes()
        yield (task, (source_task << 32) + offset), (side, task != source_task, data)


def _average_replicas(params: np.ndarray) -> np.ndarray:
    """Return the parameters sorted by id, with each id's replicas replaced by their mean."""
    ids = params["id"].copy()
    if (ids[:-1] < ids[1:]).all():
        return params
    order = np.argsort(ids, kind="stable")
    run_starts = run_start_indices(ids[order])
    merged = params.take(order[run_starts])
    counts = np.diff(run_starts, append=len(params))
    for row in np.flatnonzero(counts > 1):
        merged["values"][row] = params["values"][
            order[run_starts[row] :][: counts[row]]
        ].mean(axis=0)
    return merged
