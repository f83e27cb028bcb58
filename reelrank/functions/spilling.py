"""Disk spilling for vectors that a task reads repeatedly but cannot fit in memory."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from tempfile import SpooledTemporaryFile
from typing import IO

import numpy as np

from reelrank.functions.arrays import group_indices_by_value

BYTES_PER_PAGE = 1 << 20


def create_spill_file() -> IO[bytes]:
    """Create a temp file, deleted on close, that spills to Spark's local disks beyond one page."""
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return SpooledTemporaryFile(
        BYTES_PER_PAGE, dir=local_dirs[os.getpid() % len(local_dirs)] or None
    )


class SpilledMatrix:
    """Row-wise concatenation of matrices that overwrites `file` and is read back page by page."""

    def __init__(self, file: IO[bytes], matrices: Iterable[np.ndarray]) -> None:
        self._file = file
        self._count = 0
        self._page = np.empty((1, 0))
        file.seek(0)
        for matrix in matrices:
            if not self._count:
                rows_per_page = max(BYTES_PER_PAGE // max(matrix[:1].nbytes, 1), 1)
                self._page = np.empty((rows_per_page, matrix.shape[1]), matrix.dtype)
            elif matrix.shape[1] != self._page.shape[1]:
                raise ValueError("vectors differ in length")
            file.write(matrix.ravel().data)
            self._count += len(matrix)

    def __len__(self) -> int:
        return self._count

    def pages(
        self, row_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (page, indices into `row_ids`, offsets in page) for each page with requested rows.

        The page buffer is reused, so a page is valid only until the next one is read.
        """
        page_ids, offsets = np.divmod(row_ids, len(self._page))
        # Downcast because NumPy sorts small integer types in linear time.
        page_ids = page_ids.astype(np.min_scalar_type(self._count // len(self._page)))
        for page_id, indices in group_indices_by_value(page_ids).items():
            self._file.seek(page_id * self._page.nbytes)
            self._file.readinto(self._page.ravel().data)
            yield self._page, indices, offsets[indices]
