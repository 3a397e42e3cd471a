"""Publish saved MLlib models to the catalog tables used by reports and the scoring stream."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sigsieve.errors import IncompleteModelError
from sigsieve.functions.sql import array, double, string
from sigsieve.models.catalog import Catalog
from sigsieve.models.saving import (
    load_model,
    read_metadata,
    read_nodes,
    load_saved_scaling,
)
from sigsieve.models.scoring import MLLIB_FAMILIES, TREE_FAMILIES
from sigsieve.operators.frames import aggregate, create_small_dataframe
from sigsieve.operators.scaling import Scaling
from sigsieve.sources import files
from sigsieve.sources.stores import write_store
from sigsieve.sources.tables import SCHEMAS, table_path

logger = logging.getLogger(__name__)


def _list_saved_models(
    spark: SparkSession, model_folder: str
) -> list[tuple[str, str, str]]:
    """Return the name, family and metadata of each saved classifier, including incomplete ones."""
    metadata_by_name = {
        name: read_metadata(spark, files.join(model_folder, name))
        for name in files.find(spark, model_folder, "")
        if files.find(spark, files.join(model_folder, name, "metadata"), "part-")
    }
    return [
        (name, family, metadata)
        for name, metadata in metadata_by_name.items()
        for model_class, family in MLLIB_FAMILIES.items()
        if f'.{model_class.__name__}"' in metadata
    ]


def _tree_rows(
    nodes_df: DataFrame, model_name: str, tree_weights: Sequence[float]
) -> DataFrame:
    node_expr = "struct(feature, threshold, left_child, right_child, value) AS node"
    trees_df = aggregate(
        nodes_df, ["tree_no"], placed=f"collect_list(struct(position, {node_expr}))"
    )
    return trees_df.selectExpr(
        f"{string(model_name)} AS model_name",
        "tree_no",
        f"{array(map(double, tree_weights))}[tree_no] AS weight",
        "sort_array(placed).node AS nodes",
    )


def publish(
    spark: SparkSession,
    model_folder: str,
    data_dir: str,
    scaling: Scaling | None = None,
) -> Catalog:
    """Overwrite the catalog in ``data_dir`` with the classifiers saved in ``model_folder``.

    Scoring raw events requires the ``scaling`` used in training, so pass it unless it was saved
    with the models. Incompletely saved models are published with metadata only.
    """
    model_rows = []
    trees_df = create_small_dataframe(spark, [], SCHEMAS["model_trees"])
    for name, family, metadata in _list_saved_models(spark, model_folder):
        path = files.join(model_folder, name)
        linear_weights = (None, None)
        try:
            model = load_model(spark, path)
        except IncompleteModelError as error:
            logger.warning("%s", error)
        else:
            if family in TREE_FAMILIES:
                nodes_df = read_nodes(spark, path, family)
                trees_df = trees_df.union(_tree_rows(nodes_df, name, model.treeWeights))
            else:
                linear_weights = (
                    model.intercept,
                    model.coefficients.toArray().tolist(),
                )
        model_scaling = scaling or load_saved_scaling(spark, path)
        scaling_stats = (
            (model_scaling.means, model_scaling.stds) if model_scaling else (None, None)
        )
        model_rows.append((name, family, metadata, *scaling_stats, *linear_weights))

    # Readers discover models through saved_models, so write their trees first.
    write_store(trees_df, table_path(data_dir, "model_trees"))
    models_df = create_small_dataframe(spark, model_rows, SCHEMAS["saved_models"])
    write_store(models_df, table_path(data_dir, "saved_models"))
    logger.info("Published %d models in %s", len(model_rows), data_dir)
    return Catalog.open(spark, data_dir)
