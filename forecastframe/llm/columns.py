"""Shared column helpers: name escaping, word counts, seeded random values and per-row UDFs."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROWS_PER_SLICE = 256


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(named(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in each text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def draw(seed: int, *keys: Column) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing ``seed`` and ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def pack_rows(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` without name collisions."""
    row = F.struct(*map(named, df.columns)).alias("row")
    return df.select(row, *(value.alias(name) for name, value in temp_cols.items()))


def unpack_rows(packed: DataFrame, **new_cols: Column) -> DataFrame:
    """Restore the columns nested by ``pack_rows`` and append ``new_cols``."""
    retained_cols = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in new_cols
    ]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in retained_cols),
        *(value.alias(name) for name, value in new_cols.items()),
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    packed = pack_rows(df, result=struct_col)
    field_names = packed.schema["result"].dataType.names
    return unpack_rows(packed, **{name: F.col("result")[name] for name in field_names})


def iter_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Iterate over an Arrow column in small slices to limit the size of intermediate results."""
    return (
        column.slice(start, _ROWS_PER_SLICE)
        for start in range(0, len(column), _ROWS_PER_SLICE)
    )


def values_of(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Iterate over an Arrow column's values, converting one slice at a time to Python objects."""
    return (value for chunk in iter_slices(column) for value in chunk.to_pylist())


def map_values(func: Callable, column: Column, return_type: str) -> Column:
    """Apply ``func`` to each value of ``column`` in Arrow batches."""
    return map_values_with_setup(lambda: func, column, return_type)


def map_values_with_setup(
    setup: Callable[[], Callable], column: Column, return_type: str
) -> Column:
    """Like ``map_values``, but call ``setup`` once per task to create the function."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = setup()
        for batch in batches:
            for chunk in iter_slices(batch):
                yield pa.array([func(value) for value in chunk.to_pylist()], arrow_type)

    return nondeterministic_arrow_udf(map_batches, spark_type)(column)


def nondeterministic_arrow_udf(
    func: Callable, return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF that Catalyst won't duplicate into downstream filters and projections."""
    return F.arrow_udf(func, return_type).asNondeterministic()
