"""Arrow UDF helpers that process series with NumPy in batches, without a shuffle."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from metercast.functions.naming import alias_columns

BatchFunction = Callable[[pd.DataFrame], dict[str, Sequence]]


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(list(values), data_type)
    )


def _with_failure_isolation(
    func: BatchFunction, field_names: Sequence[str]
) -> BatchFunction:
    """Wrap ``func`` to bisect a batch that raises down to the failing rows, which get null fields and an ``error``."""

    def run_or_bisect(batch: pd.DataFrame) -> dict[str, Sequence]:
        try:
            return func(batch) | {"error": [None] * len(batch)}
        except Exception as error:
            if len(batch) == 1:
                return dict.fromkeys(field_names, [None]) | {
                    "error": [f"{type(error).__name__}: {error}"]
                }
        left = run_or_bisect(batch.iloc[: len(batch) // 2])
        right = run_or_bisect(batch.iloc[len(batch) // 2 :])
        return {name: [*left[name], *right[name]] for name in left}

    return run_or_bisect


def apply_batch_udf(
    func: BatchFunction,
    return_type: str,
    inputs: dict[str, Column],
    *,
    where: Column,
    alike: Column,
    batch_share: Column,
    may_fail: bool = False,
) -> Column:
    """Return a struct column with schema ``return_type``, computed for rows matching ``where`` and null otherwise.

    ``func`` receives the ``inputs`` of a batch of rows with the same grouping key ``alike`` (cast to string) and
    returns one value per row and field. Vectorizing over a batch amortizes the overhead of small models.
    ``batch_share`` is the fraction of a full batch that a row takes up, which bounds the memory per call.
    Skipped rows send no data to Python. With ``may_fail``, a row that raises does not affect the others, and
    its exception is reported in the ``error`` field.
    """
    schema = StructType.fromDDL(return_type)
    if may_fail:
        func = _with_failure_isolation(func, schema.fieldNames())
        schema = schema.add("error", "string")
    arrow_type = to_arrow_type(schema)

    def compute_batches(rows: pa.Array) -> pa.Array:
        selected_rows = pa.RecordBatch.from_struct_array(rows.drop_null()).to_pandas()
        selected_rows.index = np.flatnonzero(rows.is_valid())
        batch_ids = selected_rows.groupby("_alike")["_share"].cumsum() // 1
        results = [pa.nulls(1, arrow_type)]
        result_indices = np.zeros(len(rows), dtype=int)
        offset = 1
        for _, batch in selected_rows.groupby(["_alike", batch_ids]):
            outputs = func(batch)
            arrays = [
                _to_arrow_array(outputs[field.name], field.type) for field in arrow_type
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
            result_indices[batch.index] = offset + np.arange(len(batch))
            offset += len(batch)
        return pa.concat_arrays(results).take(result_indices)

    input_struct = struct(
        *alias_columns(
            {
                **inputs,
                "_alike": alike.cast("string"),
                "_share": batch_share.cast("double"),
            }
        )
    )
    # The UDF is deterministic; the flag only stops the optimizer from evaluating it more than once.
    return arrow_udf(compute_batches, schema).asNondeterministic()(
        when(where, input_struct)
    )
