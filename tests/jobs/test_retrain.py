import json

from sigsieve.jobs.retrain import retrain
from sigsieve.models.training import TrainingSet
from sigsieve.operators.frames import create_small_dataframe
from sigsieve.sources.tables import SCHEMAS, table_path
from tests.support.frames import THREE_FEATURES, generate_training_rows

MODEL_SPECS = [
    ("a_stumps", "gbt", {"maxIter": 1, "maxDepth": 1}),
    ("b_linear", "lr", {"maxIter": 3}),
    ("c_deep", "gbt", {"maxIter": 2, "maxDepth": 2}),
]


def test_retrain_fits_model_with_most_data_passes_first(spark, tmp_path, monkeypatch):
    events_path, vectors_path, models_dir = (
        str(tmp_path / name) for name in ("events", "vectors", "models")
    )
    rows = [(key, label, *values) for key, label, values in generate_training_rows(200)]
    schema = "event_id bigint, label double, f1 double, f2 double, f3 double"
    create_small_dataframe(spark, rows, schema).write.parquet(events_path)
    model_rows = [
        (name, family, json.dumps({"paramMap": params}), None, None, None, None)
        for name, family, params in MODEL_SPECS
    ]
    catalog_df = create_small_dataframe(
        spark, model_rows, SCHEMAS["saved_models"]
    ).coalesce(1)
    catalog_df.write.parquet(table_path(str(tmp_path), "saved_models"))
    trees_df = create_small_dataframe(spark, [], SCHEMAS["model_trees"])
    trees_df.write.parquet(table_path(str(tmp_path), "model_trees"))
    original_fit = TrainingSet.fit
    recorded_max_iters = []

    def spy_fit(training_set, estimator):
        recorded_max_iters.append(estimator.getMaxIter())
        return original_fit(training_set, estimator)

    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    retrained_df = retrain(
        spark,
        events_path,
        str(tmp_path),
        vectors_path,
        models_dir,
        features=THREE_FEATURES,
        parallelism=1,
    )
    assert recorded_max_iters == [2, 3, 1]
    assert [row.model_name for row in retrained_df.collect()] == [
        name for name, *_ in MODEL_SPECS
    ]
