"""Apply a fitted model to a DataFrame."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions import sql
from oddsmith.session import ship_package

# Matrix kernels use a different summation order for the last few rows of a batch. Padding batches to a
# multiple of this size ensures that identical inputs get bitwise-identical predictions.
BATCH_MULTIPLE = 192
# The feature vector column that MLlib models read.
VECTOR_COLUMN = "_inputs"


def with_predictions(
    df: DataFrame,
    inputs: Sequence[str],
    predict: Callable[[np.ndarray], Mapping[str, np.ndarray]],
    ddl: str,
    allow_missing: bool = False,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by calling ``predict`` on a matrix of the ``inputs`` columns.

    A two-dimensional result becomes an array column. All outputs are null for a row with a missing input,
    unless ``allow_missing`` is set, in which case missing values are passed to the model as NaN.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf(ddl)
    def apply_model(*columns: pa.Array) -> pa.Array:
        num_rows = len(columns[0])
        x = np.zeros((num_rows + -num_rows % BATCH_MULTIPLE, len(columns)))
        x[:num_rows] = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        null_mask = pa.array(np.isnan(x[:num_rows]).any(axis=1) & (not allow_missing))
        outputs = predict(x if allow_missing else np.nan_to_num(x))
        arrays = [to_arrow_array(values[:num_rows]) for values in outputs.values()]
        return pa.StructArray.from_arrays(arrays, list(outputs), mask=null_mask)

    scored_df = df.withColumn(
        "_outputs",
        apply_model(*(F.expr(f"double({sql.quote(name)})") for name in inputs)),
    )
    return scored_df.select("*", "_outputs.*").drop("_outputs")


def with_mllib_probability(
    df: DataFrame, vector: Column, model: Transformer
) -> DataFrame:
    """Add ``p_bad`` from an MLlib classifier, without leaving the JVM."""
    # Copy the model to drop its training summary, which would serialize the session into every task.
    scored_df = model.copy().transform(df.withColumn(VECTOR_COLUMN, vector))
    return scored_df.select(
        *map(sql.quote, df.columns), vector_to_array("probability")[1].alias("p_bad")
    )


def to_arrow_array(values: np.ndarray) -> pa.Array:
    """Convert a vector to a numeric Arrow array, or a matrix to an Arrow list array."""
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
    )
