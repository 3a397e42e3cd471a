"""Save fitted models in MLlib's format, and check that they are complete before loading."""

import json
from typing import Any

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from sigsieve.errors import IncompleteModelError
from sigsieve.models.catalog import Catalog, SavedModel
from sigsieve.models.scoring import (
    MLLIB_FAMILIES,
    TREE_FAMILIES,
    Classifier,
    from_mllib,
)
from sigsieve.operators.scaling import Scaling
from sigsieve.sources import files
from sigsieve.sources.outputs import require_expected_entries
from sigsieve.sources.scalings import SCALING_FILE, read_scaling, write_scaling
from sigsieve.sources.tables import table_path

_MODEL_ENTRY_PATTERN = f"metadata|data|treesMetadata|stages|{SCALING_FILE}"

_LOADABLE_CLASSES = {cls.__name__: cls for cls in (*MLLIB_FAMILIES, PipelineModel)}

# The folders that MLlib writes next to ``metadata``, by model class.
_WEIGHT_FOLDERS = {
    "StandardScalerModel": ["data"],
    **{
        cls.__name__: ["data", "treesMetadata"] if family in TREE_FAMILIES else ["data"]
        for cls, family in MLLIB_FAMILIES.items()
    },
}

# The fields of MLlib's saved nodes that scoring needs.
_SAVED_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurityStats: array<double>, leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""


def get_model_params(model: Model) -> dict[str, Any]:
    """Return a fitted model's parameters by name, including defaults."""
    return dict(
        sorted((param.name, value) for param, value in model.extractParamMap().items())
    )


def get_saved_params(metadata: str) -> dict[str, Any]:
    """Parse the parameters from model metadata. Explicit values override defaults."""
    document = json.loads(metadata)
    param_maps = (document.get(name) for name in ("defaultParamMap", "paramMap"))
    return {
        name: value
        for params in param_maps
        if isinstance(params, dict)
        for name, value in params.items()
    }


def save_model(model: Model, path: str, scaling: Scaling | None = None) -> None:
    """Save the weights, parameters and optional feature scaling, overwriting any existing model."""
    spark = SparkSession.active()
    require_expected_entries(spark, path, _MODEL_ENTRY_PATTERN)
    if not files.exists(spark, files.join(path, "metadata")):
        require_expected_entries(spark, path, "")
    model.write().overwrite().save(path)
    if scaling:
        write_scaling(spark, scaling, files.join(path, SCALING_FILE))


def load_saved_scaling(spark: SparkSession, path: str) -> Scaling | None:
    """Load the scaling saved with the model at ``path``, if any."""
    scaling_path = files.join(path, SCALING_FILE)
    return (
        read_scaling(spark, scaling_path) if files.exists(spark, scaling_path) else None
    )


def read_metadata(spark: SparkSession, path: str) -> str:
    """Read the raw JSON metadata containing a saved model's class and parameters."""
    parts = files.find(spark, files.join(path, "metadata"), "part-")
    if not parts:
        raise IncompleteModelError(f"There is no saved model at {path}")
    return files.read_text(spark, files.join(path, "metadata", f"part-{parts[0]}"))


def _validate_and_get_model_class(spark: SparkSession, path: str) -> str:
    """Check that the saved model and any stages are complete, and return its class name."""
    try:
        metadata = json.loads(read_metadata(spark, path))
    except json.JSONDecodeError as error:
        raise IncompleteModelError(
            f"The metadata of the model at {path} is cut off"
        ) from error
    class_name = metadata["class"].rpartition(".")[2]
    for folder in _WEIGHT_FOLDERS.get(class_name, []):
        if not files.find(spark, files.join(path, folder), "part-"):
            raise IncompleteModelError(
                f"The save at {path} has metadata but no weights or trees"
            )
    stage_uids = metadata["paramMap"].get("stageUids", [])
    for index, uid in enumerate(stage_uids):
        padded_index = str(index).zfill(len(str(len(stage_uids))))
        _validate_and_get_model_class(
            spark, files.join(path, "stages", f"{padded_index}_{uid}")
        )
    return class_name


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a classifier or pipeline. Raises IncompleteModelError if incomplete or unsupported."""
    class_name = _validate_and_get_model_class(spark, path)
    if class_name not in _LOADABLE_CLASSES:
        raise IncompleteModelError(
            f"The save at {path} holds a {class_name}, which is no classifier"
        )
    return _LOADABLE_CLASSES[class_name].load(path)


def load_saved_model(spark: SparkSession, folder: str, name: str) -> SavedModel:
    """Load the named model from a folder of MLlib models or catalog tables."""
    path = files.join(folder, name)
    if not files.exists(spark, path) and files.exists(
        spark, table_path(folder, "saved_models")
    ):
        return Catalog.open(spark, folder).load(name)
    return SavedModel(
        name, from_mllib(load_model(spark, path)), load_saved_scaling(spark, path)
    )


def load_classifier(spark: SparkSession, folder: str, name: str) -> Classifier:
    return load_saved_model(spark, folder, name).classifier


def read_nodes(spark: SparkSession, path: str, family: str) -> DataFrame:
    """Read a saved tree model as one row per node: ``tree_no``, ``position`` and Tree's fields."""
    probability_sql = "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0D)"
    nodes = spark.read.schema(_SAVED_NODE_SCHEMA).parquet(files.join(path, "data"))
    return nodes.select("treeID", "nodeData.*").selectExpr(
        "treeID AS tree_no",
        "id AS position",
        "split.featureIndex AS feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "leftChild AS left_child",
        "rightChild AS right_child",
        f"{probability_sql if family == 'rf' else 'prediction'} AS value",
    )
