"""Moving between Arrow list columns and the padded matrices that the recurrences work on."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

# Matrices are this wide, or twice, four times, ... as wide.
MIN_PADDED_WIDTH = 48
# A sliced UDF works on about this many values at a time.
CELLS_PER_SLICE = 200_000
DOUBLE_ARRAY = ArrayType(DoubleType())


class Lists:
    """A column of lists of doubles, held as one flat array."""

    def __init__(self, lengths: np.ndarray, flat: np.ndarray | None = None):
        self.lengths = lengths.astype(np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)])
        self.flat = np.full(self.offsets[-1], np.nan) if flat is None else flat

    @classmethod
    def from_arrow(cls, column: pa.Array) -> "Lists":
        """Read a list column; a null list counts as empty."""
        return cls(
            to_numpy(column.value_lengths(), 0), to_numpy(column.flatten(), np.nan)
        )

    def to_arrow(self) -> pa.Array:
        """The list column, with null for NaN."""
        entries = pa.array(self.flat, from_pandas=True)
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), entries)

    def take(self, rows: np.ndarray, width: int, pad_left: bool = False) -> np.ndarray:
        """The lists at ``rows`` as a matrix padded with zeros."""
        used, places = self._cells(rows, width, pad_left)
        matrix = np.zeros(used.shape)
        matrix[used] = self.flat[places]
        return matrix

    def put(self, rows: np.ndarray, matrix: np.ndarray, pad_left: bool = False) -> None:
        """Set the lists at ``rows`` from a padded matrix."""
        used, places = self._cells(rows, matrix.shape[1], pad_left)
        self.flat[places] = matrix[used]

    def _cells(
        self, rows: np.ndarray, width: int, pad_left: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.lengths[rows, None]
        place = np.arange(width) - (width - lengths) * pad_left
        used = (place >= 0) & (place < lengths)
        return used, (self.offsets[rows, None] + place)[used]


def empty_aligned(*shape: int) -> np.ndarray:
    """An empty array that starts on a cache line, where vector instructions are quickest."""
    room = np.empty(prod(shape) + 8)
    first = -room.ctypes.data % 64 // 8
    return room[first : first - 8].reshape(shape)


def to_numpy(column: pa.Array, for_null: object) -> np.ndarray:
    """An Arrow column as a NumPy array."""
    return column.fill_null(for_null).to_numpy(zero_copy_only=False)


def result_schema(numbers: Sequence[str], lists: Sequence[str]) -> StructType:
    """The Spark type of a result with these doubles, followed by these lists of doubles."""
    kinds = dict.fromkeys(numbers, DoubleType()) | dict.fromkeys(lists, DOUBLE_ARRAY)
    return StructType([StructField(name, kind) for name, kind in kinds.items()])


def to_struct(**fields: Lists | np.ndarray) -> pa.Array:
    """A struct column of the given fields, with null for NaN."""
    columns = [
        (
            field.to_arrow()
            if isinstance(field, Lists)
            else pa.array(field, from_pandas=True)
        )
        for field in fields.values()
    ]
    return pa.StructArray.from_arrays(columns, names=list(fields))


def sliced_udf(result: DataType, cells_per_row: int = 1) -> Callable:
    """Like ``arrow_udf``, but each batch is worked on and sent back in slices of bounded size.

    Spark limits only the rows of a batch. Here a row counts as the length of its list in the
    first column, plus ``cells_per_row``.
    """

    def decorate(kernel: Callable[..., pa.Array]) -> Callable:
        def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for columns in batches:
                cells = np.cumsum(
                    to_numpy(columns[0].value_lengths(), 0) + cells_per_row
                )
                _, firsts = np.unique(cells // CELLS_PER_SLICE, return_index=True)
                for first, end in pairwise([*firsts, len(cells)]):
                    yield kernel(*(column[first:end] for column in columns))

        run.__name__, run.__doc__ = kernel.__name__, kernel.__doc__
        return F.arrow_udf(run, result)

    return decorate


def group_into_cohorts(
    max_cells: int, lengths: np.ndarray, *settings: np.ndarray
) -> Iterator[tuple]:
    """Group the non-empty rows that can share a matrix; yield ``(rows, width, *settings)``.

    Rows come longest first. A row's padded width follows from its own length alone, so its
    result is the same to the last bit whichever rows share its batch.
    """
    rows = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    doublings = np.ceil(
        np.log2(np.maximum(lengths[rows] / MIN_PADDED_WIDTH, 1))
    ).astype(np.int64)
    kinds = np.column_stack(
        [MIN_PADDED_WIDTH << doublings, *(setting[rows] for setting in settings)]
    )
    for kind in np.unique(kinds, axis=0):
        members = rows[(kinds == kind).all(axis=1)]
        size = max(max_cells // kind[0], 1)
        for first in range(0, len(members), size):
            yield members[first : first + size], *kind.tolist()
