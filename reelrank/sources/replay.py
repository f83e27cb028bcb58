"""Replay stored tables as input files for file-based jobs, for backfills and dry runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from reelrank.defaults import SEED
from reelrank.operators.ordering import repeat_rows
from reelrank.sources.filesystem import list_names, make_folder, move
from reelrank.sources.storage import new_folder_path

NUM_ARRIVALS = 3
# Readers strip a byte-order mark (BOM) at the start of a file, and any line can end up first in a
# part file. They also skip empty lines, so prepending a newline preserves the BOM.
_BOM_SAFE_LINE_EXPR = (
    r"concat(if(startswith(binary(raw_line), X'EFBBBF'), '\n', ''), string(raw_line))"
)


def unpack_lines(lines_df: DataFrame) -> str:
    """Write `raw_line` values as text partitioned by `file_name`, and return the output folder.

    Each source file becomes a subfolder of part files, so no file has to go through a single task.
    Bytes are written unchanged, regardless of encoding.
    """
    folder = new_folder_path(lines_df.sparkSession, "files")
    lines_df.selectExpr("file_name", _BOM_SAFE_LINE_EXPR).write.partitionBy(
        "file_name"
    ).text(folder)
    return folder


def unpack_lines_in_order(lines_df: DataFrame) -> str:
    """Like `unpack_lines`, but write part files that follow `line_no` order when sorted by name."""
    folder = new_folder_path(lines_df.sparkSession, "files")
    lines_df.orderBy("line_no").selectExpr(_BOM_SAFE_LINE_EXPR).write.text(folder)
    return folder


class ReplayInbox:
    """An input folder that receives the entries of a staging folder in batches."""

    def __init__(self, spark: SparkSession, staging_dir: str) -> None:
        self.inbox = new_folder_path(spark, "inbox")
        self._spark = spark
        self._waiting = staging_dir
        make_folder(spark, self.inbox)

    @classmethod
    def of_lines(cls, lines_df: DataFrame) -> ReplayInbox:
        """Replay a table of raw lines as its original text files, in file name order."""
        return cls(lines_df.sparkSession, unpack_lines(lines_df))

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        num_partitions: int = NUM_ARRIVALS,
        late_copies: bool = False,
    ) -> ReplayInbox:
        """Replay all rows of a stored table as hash-partitioned Parquet files.

        Duplicate rows arrive together, unless `late_copies` spreads them across partitions.
        """
        folder = new_folder_path(df.sparkSession, "parts")
        columns = df.columns
        partition_key = F.hash(lit(SEED), *columns).cast("bigint")
        if late_copies:
            counts_df = df.groupBy(*columns).agg(expr("count(*) AS copies"))
            df = repeat_rows(counts_df, numbered_as="_repeat")
            partition_key = partition_key + col("_repeat")
        partitioned_df = df.select(
            *columns, pmod(partition_key, num_partitions).alias("part")
        )
        partitioned_df.write.parquet(folder, partitionBy="part")
        return cls(df.sparkSession, folder)

    def num_waiting(self) -> int:
        """Return the number of entries not yet delivered."""
        return len(list_names(self._spark, self._waiting))

    def deliver(self, remaining_batches: int = 1) -> None:
        """Move the next 1/`remaining_batches` of the pending entries, rounded up, to the inbox."""
        names = list_names(self._spark, self._waiting)
        for name in names[: -(-len(names) // remaining_batches)]:
            target = f"{self.inbox}/delivery-{name.partition('=')[2]}"
            move(self._spark, f"{self._waiting}/{name}", target)


def replay(
    run_job: Callable[[], object], *sources: ReplayInbox, arrivals: int = NUM_ARRIVALS
) -> None:
    """Deliver the sources in `arrivals` batches, restarting the job after each batch."""
    for remaining_batches in range(arrivals, 0, -1):
        for source in sources:
            source.deliver(remaining_batches)
        run_job()
