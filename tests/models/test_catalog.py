import pytest

from sigsieve.errors import IncompleteModelError, TooLargeError
from sigsieve.models import catalog as catalog_module
from sigsieve.models.catalog import Catalog
from sigsieve.plans import saved_models
from tests.support.compare import assert_matches_sql


@pytest.fixture(scope="module")
def catalog(spark, odd_dir):
    return Catalog.open(spark, odd_dir)


@pytest.mark.parametrize(
    ("name", "message"),
    [
        ("gbt_unfinished", "without its weights or trees"),
        ("lr_unfinished", "without its weights or trees"),
        ("GBT_MODEL", "no saved model"),
        ("orphan", "no saved model"),
        ("gbt_unscaled", "without its scaling"),
    ],
)
def test_incomplete_model_error_names_missing_component(catalog, name, message):
    with pytest.raises(IncompleteModelError, match=message):
        catalog.load(name).require_scaling()


def test_logs_skipped_models(catalog, caplog):
    assert list(catalog.classifiers(["gbt", "svc"])) == [
        "gbt_model",
        "gbt_unscaled",
        "svc_model",
    ]
    assert "gbt_unfinished" in caplog.text


def test_metadata_must_be_a_single_valid_json_object(catalog):
    unreadable_models = {row.model_name for row in catalog.unreadable().collect()}
    assert unreadable_models == {"gbt_unscaled", "lr_unfinished", "not_an_object"}


def test_rejects_model_exceeding_node_limit(catalog, monkeypatch):
    monkeypatch.setattr(catalog_module, "MAX_NODES", 10)
    with pytest.raises(TooLargeError):
        catalog.load("rf_model")


def test_logs_every_model_with_unreadable_metadata(spark, caplog):
    models_df = spark.range(1200).selectExpr(
        "string(id) AS model_name", "'{' AS metadata"
    )
    Catalog(models_df, None).report_unreadable()
    assert caplog.text.count("Cannot read the metadata") == 1200


def test_catalog_exceeding_model_limit_is_ranked_in_batches(
    spark, odd_dir, catalog, monkeypatch
):
    monkeypatch.setattr(catalog_module, "MAX_MODELS", 5)
    assert len(list(catalog.groups())) > 1
    ranked_df = saved_models.evaluate_saved_models(spark, odd_dir)
    assert_matches_sql(ranked_df, saved_models.EVALUATE_SAVED_MODELS_SQL, odd_dir)
