"""Serialize fitted models to tables, so they can be saved alongside their predictions and reused.

Models are stored as JSON rather than pickled, so loading one can only instantiate the classes listed here.
"""

import base64
import io
import json
from dataclasses import fields

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from oddsmith.models.boosting import BoostedTrees
from oddsmith.models.ensembles import Blend, LeafModel, Members, Stack
from oddsmith.models.forest import Forest
from oddsmith.models.kernel import KernelModel
from oddsmith.models.linear import LinearModel
from oddsmith.models.network import Network
from oddsmith.models.search import Tuned
from oddsmith.models.trees import CutPoints
from oddsmith.operators.frames import create_local_df

_SERIALIZABLE_CLASSES = (
    LinearModel,
    KernelModel,
    Network,
    CutPoints,
    Forest,
    BoostedTrees,
    Tuned,
    Members,
    Blend,
    Stack,
    LeafModel,
)
_CLASSES_BY_NAME = {cls.__name__: cls for cls in _SERIALIZABLE_CLASSES}


def model_to_table(spark: SparkSession, model: object) -> DataFrame:
    """Serialize a model to a single-row DataFrame with ``kind`` and ``parameters`` columns."""
    row = type(model).__name__, json.dumps(model, default=_encode)
    return create_local_df(spark, [row], "kind string, parameters string")


def model_from_table(model_df: DataFrame) -> object:
    """Deserialize a model stored by :func:`model_to_table`."""
    return json.loads(model_df.first().parameters, object_hook=_decode)


def _encode(part: object) -> dict:
    if isinstance(part, np.ndarray):
        np.save(buffer := io.BytesIO(), part, allow_pickle=False)
        return {"npy": base64.b64encode(buffer.getvalue()).decode()}
    if isinstance(part, _SERIALIZABLE_CLASSES):
        return {
            "class": type(part).__name__,
            **{field.name: getattr(part, field.name) for field in fields(part)},
        }
    raise TypeError(f"a {type(part).__name__} can't be stored as part of a model")


def _decode(entries: dict) -> object:
    if "npy" in entries:
        return np.load(io.BytesIO(base64.b64decode(entries["npy"])), allow_pickle=False)
    return (
        _CLASSES_BY_NAME[entries.pop("class")](**entries)
        if "class" in entries
        else entries
    )
