import shutil
from pathlib import Path

import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array

from sigsieve.errors import IncompleteModelError
from sigsieve.jobs.publish import publish
from sigsieve.jobs.train import fit_and_save
from sigsieve.models import estimators
from sigsieve.models.bundles import fit_pipeline
from sigsieve.models.saving import (
    load_classifier,
    load_model,
    load_saved_model,
    get_model_params,
    save_model,
)
from sigsieve.models.scoring import score_with_models
from sigsieve.models.training import build_training_set
from sigsieve.operators.features import vector_to_columns
from sigsieve.operators.scaling import Scaling
from tests.support.compare import assert_same_rows
from tests.support.frames import THREE_FEATURES, create_training_df

MODEL_FAMILIES = ["lr", "svc", "gbt", "rf"]


@pytest.fixture(scope="module")
def vectors(spark):
    return create_training_df(spark, 200)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module", autouse=True)
def fitted(vectors, folder):
    small_estimators = {
        "lr": estimators.logistic_regression(3),
        "svc": estimators.linear_svc(3),
        "gbt": estimators.boosted_trees(3, 2),
        "rf": estimators.random_forest(3, 3),
    }
    return fit_and_save(build_training_set(vectors), small_estimators, str(folder))


def _copy_without_weights(model_dir: Path, target_dir: Path) -> None:
    shutil.copytree(
        model_dir,
        target_dir,
        ignore=shutil.ignore_patterns("data", "treesMetadata", "*.crc"),
    )


@pytest.mark.parametrize("family", MODEL_FAMILIES)
def test_scores_match_mllib_before_and_after_save(
    spark, vectors, folder, fitted, family
):
    scored_df = fitted[family].score(vectors)
    reloaded = load_classifier(spark, str(folder), family)
    assert_same_rows(reloaded.score(vectors), scored_df.collect(), tolerance=0)

    model = load_model(spark, str(folder / family))
    mllib_df = model.transform(
        vectors.withColumn("features", array_to_vector("scaled_features"))
    )
    if family == "svc":
        expected_df = mllib_df.selectExpr("row_id", "prediction", "NULL")
    else:
        expected_df = mllib_df.select(
            "row_id", "prediction", vector_to_array("probability")[1]
        )
    assert_same_rows(
        scored_df.select("row_id", "prediction", "prob_class1"), expected_df.collect()
    )


def test_save_preserves_params_and_overwrites_existing_model(spark, folder, tmp_path):
    path = shutil.copytree(folder / "gbt", tmp_path / "model")
    save_model(load_model(spark, str(folder / "lr")), str(path))
    params = get_model_params(load_model(spark, str(path)))
    assert (params["maxIter"], params["tol"]) == (3, 1e-6)
    assert not (path / "treesMetadata").exists()


def test_save_persists_scaling_and_clears_stale_scaling(spark, folder, tmp_path):
    model = load_model(spark, str(folder / "lr"))
    for scaling in (Scaling((0.5, 0.0, 1.0), (2.0, 1.0, 0.0)), None):
        save_model(model, str(tmp_path / "model"), scaling)
        assert load_saved_model(spark, str(tmp_path), "model").scaling == scaling


@pytest.mark.parametrize("family", ["lr", "gbt"])
def test_load_rejects_incomplete_model(spark, folder, tmp_path, family):
    path = tmp_path / family
    with pytest.raises(IncompleteModelError, match="no saved model"):
        load_model(spark, str(path))
    _copy_without_weights(folder / family, path)
    with pytest.raises(IncompleteModelError, match="no weights or trees"):
        load_model(spark, str(path))
    (metadata_file,) = path.glob("metadata/part-*")
    metadata_file.write_text(metadata_file.read_text()[:90])
    with pytest.raises(IncompleteModelError, match="cut off"):
        load_model(spark, str(path))


def test_pipeline_model_is_rejected_without_weights_or_for_scaled_vectors(
    spark, vectors, tmp_path
):
    features_df = vector_to_columns(vectors, THREE_FEATURES)
    pipeline_model = fit_pipeline(
        features_df, estimators.logistic_regression(2), THREE_FEATURES
    )
    save_model(pipeline_model, str(tmp_path / "whole"))
    with pytest.raises(IncompleteModelError, match="cannot score scaled vectors"):
        load_classifier(spark, str(tmp_path), "whole")
    _copy_without_weights(tmp_path / "whole", tmp_path / "unfinished")
    with pytest.raises(IncompleteModelError, match="no weights or trees"):
        load_model(spark, str(tmp_path / "unfinished"))


def test_publish_preserves_model_scores(spark, vectors, folder, fitted, tmp_path):
    models_dir = shutil.copytree(folder, tmp_path / "saves")
    _copy_without_weights(folder / "gbt", models_dir / "unfinished")
    (models_dir / "notes.txt").write_text("no model")
    scaling = Scaling((0.5, 0.0, 1.0), (2.0, 1.0, 0.0))
    catalog = publish(spark, str(models_dir), str(tmp_path / "data"), scaling)

    scored_df = score_with_models(vectors, catalog.classifiers())
    assert_same_rows(scored_df, score_with_models(vectors, fitted).collect())
    assert catalog.load("rf").scaling == scaling
    depths_df = catalog.parameters().where("param = 'maxDepth'")
    assert_same_rows(
        depths_df.select("model_name", "number_value", "has_weights"),
        [("gbt", 2.0, True), ("rf", 3.0, True), ("unfinished", 2.0, False)],
    )
