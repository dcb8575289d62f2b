"""Batch inference: wrap a Python model as a Column function backed by an Arrow UDF.

``load_model`` is called once per task, on the executor, and returns a predict function that takes one list per
input column and returns one result per row. Rows with any null input skip inference and return null.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakeworks.functions.pieces import split_batches

PredictFn = Callable[..., Sequence]
ModelLoader = Callable[[], PredictFn]
ColumnModel = Callable[..., Column]

BATCH_SIZE = 64


def _predict_in_batches(
    predict: PredictFn, rows: Iterable[tuple], batch_size: int
) -> Iterator:
    rows = iter(rows)
    while batch := list(islice(rows, batch_size)):
        results = predict(*map(list, zip(*batch)))
        if len(results) != len(batch):
            raise ValueError(
                f"the model returned {len(results)} results for {len(batch)} rows"
            )
        yield from results


def batch_model(
    load_model: ModelLoader, result_type: str, batch_size: int = BATCH_SIZE
) -> ColumnModel:
    """Wrap a Python model as a Column function. Any exception from the model fails the job."""

    def model(*inputs: Column) -> Column:
        spark_type = DataType.fromDDL(result_type)
        arrow_type = to_arrow_type(spark_type)

        def run_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predict = load_model()
            for batch in batches:
                chunks = list(split_batches([batch]))
                # Rows are converted lazily as the model consumes them, and a model batch may span several chunks.
                rows = (
                    tuple(row.values()) for chunk in chunks for row in chunk.to_pylist()
                )
                results = _predict_in_batches(
                    predict, (row for row in rows if None not in row), batch_size
                )
                for chunk in chunks:
                    validity = zip(
                        *(column.is_valid().to_pylist() for column in chunk.flatten())
                    )
                    yield pa.array(
                        [next(results) if all(flags) else None for flags in validity],
                        arrow_type,
                    )

        input_struct = F.struct(
            *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
        )
        return F.arrow_udf(run_model, spark_type)(input_struct)

    return model


def result_struct(value: Column, error: Column) -> Column:
    """Build a ``(value, error)`` struct for a step that can fail per row. ``error`` is null if and only if it succeeded."""
    return F.struct(value.alias("value"), error.alias("error"))


def fault_tolerant_model(
    load_model: ModelLoader, result_type: str, batch_size: int = BATCH_SIZE
) -> ColumnModel:
    """Wrap a model to return a ``result_struct``. A failed batch is retried row by row to isolate the failing rows."""

    def load_fault_tolerant() -> PredictFn:
        predict = load_model()

        def try_predict(*columns: list) -> list[dict]:
            try:
                return [{"value": value, "error": None} for value in predict(*columns)]
            except Exception as exc:
                if len(columns[0]) == 1:
                    return [{"value": None, "error": f"{type(exc).__name__}: {exc}"}]
            return list(_predict_in_batches(try_predict, list(zip(*columns)), 1))

        return try_predict

    return batch_model(
        load_fault_tolerant, f"struct<value:{result_type}, error:string>", batch_size
    )


def elementwise_model(
    load_model: ModelLoader, result_type: str, batch_size: int = BATCH_SIZE
) -> ColumnModel:
    """Wrap a model to run on each element of an array column, avoiding an explode and a shuffle to regroup."""

    def load_elementwise() -> PredictFn:
        predict = load_model()

        def predict_arrays(arrays: list[list]) -> list[list]:
            results = _predict_in_batches(
                predict,
                [(element,) for array in arrays for element in array],
                batch_size,
            )
            return [list(islice(results, len(array))) for array in arrays]

        return predict_arrays

    return batch_model(load_elementwise, f"array<{result_type}>", batch_size)
