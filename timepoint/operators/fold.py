"""Stateful per-group processing for sequential logic that window functions cannot express."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

StepFunction = Callable[..., tuple[Any, tuple]]


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    step_fn: StepFunction,
    inputs: Sequence[str],
    outputs: str,
) -> DataFrame:
    """Apply ``step_fn`` to each group's rows in order and append its results as new columns.

    ``step_fn(state, *inputs)`` returns the next state and a tuple matching the DDL schema ``outputs``;
    each group's initial state is ``None``. Keys must not be null. Spark sorts the rows and can spill
    to disk, and Python holds one Arrow batch and one state at a time, never a whole group.
    """
    output_schema = StructType.fromDDL(outputs)
    output_arrow_type = to_arrow_type(output_schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = last_key = None
        for batch in filter(len, batches):
            input_rows = zip(*(batch[name].to_pylist() for name in inputs), strict=True)
            results = []
            for is_group_start, row in zip(
                _flag_group_starts(batch, keys, last_key), input_rows, strict=True
            ):
                state, result = step_fn(None if is_group_start else state, *row)
                results.append(result)
            last_key = _get_key_at(batch, keys, -1)
            yield pa.RecordBatch.from_arrays(
                batch.columns + pa.array(results, output_arrow_type).flatten(),
                names=batch.schema.names + output_schema.names,
            )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(
            fold_partition,
            StructType(df.schema.fields + output_schema.fields).toNullable(),
        )
    )


def _get_key_at(batch: pa.RecordBatch, keys: Sequence[str], index: int) -> list:
    return [batch[name][index].as_py() for name in keys]


def _flag_group_starts(
    batch: pa.RecordBatch, keys: Sequence[str], previous_key: list | None
) -> list:
    key_changed = pa.repeat(False, len(batch) - 1)
    for name in keys:
        key_changed = pc.or_(
            key_changed, pc.not_equal(batch[name][1:], batch[name][:-1])
        )
    return [_get_key_at(batch, keys, 0) != previous_key, *key_changed.to_pylist()]
