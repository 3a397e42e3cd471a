from dataclasses import replace
from math import nan

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector

from sigsieve.errors import IncompleteModelError, OccupiedPathError
from sigsieve.jobs import features, ingest, validate
from sigsieve.jobs.baseline import baseline
from sigsieve.jobs.campaigns import scoring_stages, training_stages
from sigsieve.jobs.export import score_export
from sigsieve.jobs.scoring import score_csv_files
from sigsieve.jobs.stages import run_stages
from sigsieve.jobs.train import train as train_models
from sigsieve.models.estimators import boosted_trees
from sigsieve.sources.csv_files import read_lines
from sigsieve.sources.outputs import prepare_output_folder
from sigsieve.sources.scalings import read_scaling
from sigsieve.sources.stores import read_store, write_by_label
from tests.support import brute_force, odd_tables
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.frames import (
    THREE_FEATURES,
    to_csv_line,
    generate_training_rows,
    create_training_df,
)

VALID_ROWS = [
    (key, label, *values) for key, label, values in generate_training_rows(200)
]

# Deliberately malformed lines, each prefixed with its ID and mapped to the expected stored record.
MALFORMED_LINES = {
    "200,1,n/a,2,3\n": (200, 1.0, None, 2.0, 3.0),
    "201,NaN,1\n": (201, nan, 1.0, None, None),
    "202,label,f1,f2,f3\n": (202, None, None, None, None),
}


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    csv_path = tmp_path_factory.mktemp("delivery") / "events.csv"
    csv_path.write_text(
        "".join(
            [
                *(to_csv_line(*record) for record in VALID_ROWS),
                *MALFORMED_LINES,
                "203,  \n",
            ]
        )
    )
    return str(csv_path)


@pytest.fixture(scope="module")
def ingested(spark, delivery, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("ingest")
    return output_dir, ingest.ingest(
        spark, delivery, str(output_dir), THREE_FEATURES, with_ids=True
    )


@pytest.mark.parametrize("store", [ingest.FLAT, ingest.BY_LABEL])
def test_ingest_stores_valid_and_malformed_records(spark, ingested, store):
    output_dir, report = ingested
    stored_df = read_store(spark, str(output_dir / store)).select(
        "line_id", "label", *THREE_FEATURES
    )
    assert_same_rows(stored_df, [*VALID_ROWS, *MALFORMED_LINES.values()])
    assert (report.n_rows, report.nulls) == (
        203,
        {"label": 1, "f1": 2, "f2": 2, "f3": 2},
    )


def test_validate_accepts_or_quarantines_every_line(spark, delivery, tmp_path):
    lines_df = read_lines(spark, delivery, with_ids=True)
    validate.validate(lines_df, str(tmp_path), THREE_FEATURES)
    accepted_df = read_store(spark, str(tmp_path / validate.ACCEPTED))
    assert_same_rows(
        accepted_df.select("line_id", "label", *THREE_FEATURES), VALID_ROWS
    )
    assert_same_rows(
        read_store(spark, str(tmp_path / validate.QUARANTINED)).select(
            "line", "verdict"
        ),
        [
            ("1,n/a,2,3", "not_a_number"),
            ("NaN,1", "too_few_fields"),
            ("label,f1,f2,f3", "not_a_number"),
            ("  ", "blank"),
        ],
    )
    validate.validate(lines_df.where("line_id < 9"), str(tmp_path), THREE_FEATURES)
    assert read_store(spark, str(tmp_path / validate.QUARANTINED)).count() == 0


@pytest.mark.parametrize("at_random", [False, True], ids=["by key", "at random"])
def test_union_of_train_and_test_splits_equals_full_store(
    spark, ingested, tmp_path, at_random
):
    report = features.build_features(
        spark,
        str(ingested[0] / ingest.BY_LABEL),
        str(tmp_path),
        features=THREE_FEATURES,
        random_split=at_random,
        scale_on_all=at_random,
    )
    full_rows, train_rows, test_rows = (
        read_store(spark, str(tmp_path / store)).drop("side").collect()
        for store in (features.FULL, features.TRAIN, features.TEST)
    )
    assert (report.n_train, report.n_test, report.n_unusable) == (
        len(train_rows),
        len(test_rows),
        3,
    )
    assert read_scaling(spark, str(tmp_path / features.SCALING)) == report.scaling

    values = np.array(VALID_ROWS)[:, 2:]
    fit_values = values if at_random else values[[row.line_id for row in train_rows]]
    scaled = (values - fit_values.mean(axis=0)) / fit_values.std(axis=0, ddof=1)
    expected = [
        (*record[:2], vector) for record, vector in zip(VALID_ROWS, scaled.tolist())
    ]
    assert_same_rows(full_rows, expected)
    assert_same_rows(train_rows + test_rows, expected)


def test_run_resumed_after_partial_write_matches_uninterrupted_export(
    spark, delivery, tmp_path
):
    model_row = ("lr_model", "lr", "{}", None, None, 0.5, [1.0, -2.0, 0.0])
    models_dir = odd_tables.write(tmp_path, {"saved_models": [model_row]})
    run_dir = tmp_path / "run"
    load_stage, scale_stage, export_stage = scoring_stages(
        spark,
        delivery,
        str(run_dir),
        models_dir,
        "lr_model",
        THREE_FEATURES,
        True,
        own_moments=True,
    )

    def fail_mid_write() -> None:
        prepare_output_folder(spark.range(0), scale_stage.output, "store")
        (run_dir / "features" / "part-00000.parquet").write_text("PAR1")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_stages(
            spark,
            [load_stage, replace(scale_stage, run=fail_mid_write), export_stage],
            str(run_dir),
        )
    results = run_stages(spark, [load_stage, scale_stage, export_stage], str(run_dir))
    assert list(results) == ["features", "export"]

    values = np.array(VALID_ROWS)[:, 2:]
    margins = (
        0.5
        + (values - values.mean(axis=0)) / values.std(axis=0, ddof=1) @ model_row[-1]
    )
    exported_df = results["export"].rows.select("line_id", "prob_class1")
    assert_same_rows(exported_df, enumerate(brute_force.sigmoid(margins)))


def test_new_input_file_invalidates_ingest_stage(spark, tmp_path):
    def get_ingest_settings() -> tuple:
        return training_stages(spark, f"{tmp_path}/*.csv", "run")[0].settings

    (tmp_path / "first.csv").write_text("1,2\n")
    initial_settings = get_ingest_settings()
    assert get_ingest_settings() == initial_settings
    (tmp_path / "second.csv").write_text("0,3\n")
    assert get_ingest_settings() != initial_settings


def test_export_counts_unscorable_rows_and_preserves_output_on_model_error(
    spark, odd_dir, tmp_path
):
    store_path = f"{odd_dir}/test_vectors.parquet"
    report = score_export(spark, store_path, odd_dir, str(tmp_path), single_file=True)
    with pytest.raises(IncompleteModelError):
        score_export(spark, store_path, odd_dir, str(tmp_path), "gbt_unfinished")
    (csv_path,) = tmp_path.glob("*.csv")
    [(n_rows,)] = fetch_sql_rows("SELECT count(*) FROM test_vectors", odd_dir)
    assert len(csv_path.read_text().splitlines()) == 1 + report.n_exported
    assert 0 < report.n_unscorable == n_rows - report.n_exported


def test_export_supports_native_mllib_store_and_model(spark, tmp_path):
    vectors_df = create_training_df(spark, 100).select(
        "label", array_to_vector("scaled_features").alias("theirs")
    )
    vectors_df.write.parquet(str(tmp_path / "store"))
    model = GBTClassifier(featuresCol="theirs", maxIter=2, maxDepth=2).fit(vectors_df)
    model.save(str(tmp_path / "gbt_model"))

    paths = (str(tmp_path / name) for name in ("store", "", "export"))
    exported_df = score_export(spark, *paths, features=THREE_FEATURES).rows
    expected = [
        (row.label, *row.theirs.toArray(), row.prediction, row.probability[1])
        for row in model.transform(vectors_df).collect()
    ]
    assert_same_rows(exported_df, expected)


def test_native_mllib_scores_test_store_with_saved_model(spark, ingested, tmp_path):
    label_store_path = str(ingested[0] / ingest.BY_LABEL)
    options = {"features": THREE_FEATURES, "mllib_column": "features"}
    features.build_features(spark, label_store_path, str(tmp_path), **options)
    train_path, test_path = (
        str(tmp_path / store) for store in (features.TRAIN, features.TEST)
    )
    estimators = {"gbt": boosted_trees(2, 2)}
    (summary,) = train_models(
        spark, train_path, test_path, str(tmp_path), estimators, width=3
    ).collect()

    scored_df = GBTClassificationModel.load(str(tmp_path / "gbt")).transform(
        spark.read.parquet(test_path)
    )
    assert scored_df.where("label = prediction").count() == summary.tn + summary.tp


def test_random_split_is_stable_across_parallelism_and_assigns_duplicates_independently(
    spark, tmp_path
):
    events_df = spark.range(12_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 1, id) AS line_id"
    )
    store_path = str(tmp_path / "store")
    write_by_label(
        events_df.selectExpr("*", "double(line_id % 2) AS label", "sin(line_id) f1"),
        store_path,
    )
    assignments = []
    for n_cores in (3, 4):
        session = spark.newSession()
        session.conf.set("spark.sql.leafNodeDefaultParallelism", n_cores)
        output_dir = tmp_path / str(n_cores)
        features.build_features(
            session, store_path, str(output_dir), features=["f1"], random_split=True
        )
        splits = read_store(session, str(output_dir / features.SIDES))
        assignments.append(sorted(splits.select("line_id", "label", "side").collect()))
    assert assignments[0] == assignments[1]
    for predicate in (
        lambda r: r.label == 0,
        lambda r: r.label == 1,
        lambda r: r.line_id == 1,
    ):
        splits = [row.side for row in assignments[0] if predicate(row)]
        assert brute_force.is_within_binomial_tolerance(
            splits.count("train"), len(splits), 0.8
        )


def test_score_csv_files_applies_saved_scaling_and_writes_single_file(
    spark, delivery, tmp_path
):
    model_row = (
        "lr_model",
        "lr",
        "{}",
        [1.0, 0.0, 0.0],
        [2.0, 0.0, 1.0],
        0.5,
        [1.0, 9.0, -1.0],
    )
    models_dir = odd_tables.write(tmp_path, {"saved_models": [model_row]})

    def score(export_path):
        paths = delivery, models_dir, str(export_path)
        return score_csv_files(spark, *paths, "lr_model", THREE_FEATURES, with_ids=True)

    score(tmp_path / "export")
    report = score(tmp_path / "export")
    assert (report.n_records, report.n_unlabelled, report.n_unscorable) == (203, 2, 3)
    assert len(list((tmp_path / "export").glob("*.csv"))) == 1
    margins = [0.5 + (f1 - 1) / 2 - f3 for *_, f1, _, f3 in VALID_ROWS]
    expected = [
        (*row, float(m > 0), brute_force.sigmoid(m))
        for row, m in zip(VALID_ROWS, margins)
    ]
    assert_same_rows(
        report.rows, expected + [(*row, None, None) for row in MALFORMED_LINES.values()]
    )
    for occupied_path in (delivery, delivery.rpartition("/")[0], models_dir):
        with pytest.raises(OccupiedPathError):
            score(occupied_path)


def test_score_csv_files_can_write_one_file_per_partition(spark, tmp_path):
    model_row = ("lr_model", "lr", "{}", [0.0] * 3, [1.0] * 3, 0.0, [1.0, 0.0, 0.0])
    models_dir = odd_tables.write(tmp_path, {"saved_models": [model_row]})
    source_dir = tmp_path / "lines"
    export_dir = tmp_path / "export"
    source_dir.mkdir()
    for line_id in (1, 2):
        (source_dir / f"{line_id}.csv").write_text(f"{line_id},1,{line_id},0,0\n")
    paths = str(source_dir), models_dir, str(export_dir)
    report = score_csv_files(
        spark, *paths, "lr_model", THREE_FEATURES, True, single_file=False
    )
    assert (report.n_records, report.n_unlabelled, report.n_unscorable) == (2, 0, 0)
    assert len(list(export_dir.glob("*.csv"))) == 2
    expected = [
        (i, 1.0, float(i), 0.0, 0.0, 1.0, brute_force.sigmoid(i)) for i in (1, 2)
    ]
    assert_same_rows(report.rows, expected)


def test_end_to_end_training_on_raw_lines_meets_minimum_auc(spark, small_dir, tmp_path):
    lines = fetch_sql_rows(
        "SELECT line FROM raw_lines WHERE line IS NOT NULL", small_dir
    )
    (tmp_path / "lines.csv").write_text("".join(f"{line}\n" for (line,) in lines))
    run_dir = str(tmp_path / "run")
    stages = training_stages(spark, str(tmp_path / "lines.csv"), run_dir)
    exported_pdf = run_stages(spark, stages, run_dir)["export"].rows.toPandas()
    assert (
        brute_force.pairwise_auc(exported_pdf.label, exported_pdf.prob_class1) >= 0.68
    )


def test_baseline_trains_on_small_sample_fraction(spark, tmp_path):
    features_expr = "array(sin(id) + id % 2) AS scaled_features"
    df = spark.range(200_000).selectExpr("id", "double(id % 2) AS label", features_expr)
    store_path = str(tmp_path / "store")
    df.write.parquet(store_path)
    (row,) = baseline(spark, store_path, store_path, 0.001, "id", width=1).collect()
    assert brute_force.is_within_binomial_tolerance(row.n_train, 200_000, 0.001)
    assert row.roc_auc > 0.7 and row.training_seconds > 0


@pytest.mark.parametrize("fraction", [0.0, -0.1, 1.5])
def test_baseline_rejects_out_of_range_fraction(spark, fraction):
    with pytest.raises(ValueError, match="fraction"):
        baseline(spark, "train", "test", fraction)
