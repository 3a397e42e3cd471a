import re
from math import inf, nan

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import VectorUDT

from sigsieve.errors import OccupiedPathError
from sigsieve.operators.frames import create_small_dataframe
from sigsieve.operators.sampling import split_at_random
from sigsieve.sources import stores
from sigsieve.sources.csv_files import write_export
from tests.support.compare import assert_same_rows
from tests.support.frames import (
    fail_first_task_attempt,
    create_training_df,
    get_query_plan,
    get_partition_sizes,
)


def _list_subdirectories(path) -> set[str]:
    return {entry.name for entry in path.iterdir() if entry.is_dir()}


def test_writes_one_partition_per_label_and_prunes_on_filter(spark, tmp_path):
    rows = list(enumerate([0.0, -0.0, 1.0, 1.0, None, nan, -nan, inf]))
    stores.write_by_label(
        create_small_dataframe(spark, rows, "id int, label double"), str(tmp_path)
    )
    labels = ["0.0", "1.0", "NaN", "Infinity", "__HIVE_DEFAULT_PARTITION__"]
    assert _list_subdirectories(tmp_path) == {f"label={label}" for label in labels}
    stored_df = stores.read_by_label(spark, str(tmp_path))
    assert_same_rows(stored_df, rows)
    assert re.search(
        r"PartitionFilters: .*label#\d+ = 1.0",
        get_query_plan(stored_df.where("label = 1")),
    )


def test_integer_partition_values_are_read_as_double_labels(spark, tmp_path):
    stores.write_partitioned(
        spark.range(2).selectExpr("id", "id AS label"), str(tmp_path), "label"
    )
    assert dict(stores.read_by_label(spark, str(tmp_path)).dtypes)["label"] == "double"


def test_overwrites_all_partitions_even_in_dynamic_overwrite_mode(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for rows in [(1, 0.0), (2, 1.0)], [(3, 1.0)], []:
        stores.write_by_label(
            create_small_dataframe(session, rows, "id int, label double"), str(tmp_path)
        )
        assert_same_rows(stores.read_by_label(session, str(tmp_path)), rows)


@pytest.mark.parametrize("name", ["notes.txt", ".git"])
@pytest.mark.parametrize(
    "write", [stores.write_store, stores.write_by_label, write_export]
)
def test_directory_with_unrelated_files_is_not_overwritten(
    spark, tmp_path, write, name
):
    (tmp_path / name).write_text("keep")
    with pytest.raises(OccupiedPathError, match=name):
        write(spark.range(1).selectExpr("id", "1D AS label"), str(tmp_path))
    assert (tmp_path / name).read_text() == "keep"


def test_empty_split_is_written_as_readable_store(spark, tmp_path):
    split_df = spark.range(3).selectExpr("id", "'train' AS side")
    assert stores.write_splits(split_df, str(tmp_path)) == {"train": 3, "test": 0}
    test_df = stores.read_store(spark, stores.get_split_path(str(tmp_path), "test"))
    assert test_df.columns == ["id"] and test_df.count() == 0


def test_random_split_is_deterministic_across_task_retries(spark, tmp_path):
    df = spark.range(2000, numPartitions=2)
    stores.write_splits(split_at_random(fail_first_task_attempt(df)), str(tmp_path))
    assert_same_rows(
        stores.read_store(spark, str(tmp_path)), split_at_random(df).collect()
    )


def test_repartitions_only_when_store_has_few_row_groups(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path)
    n_rows = n_cores * stores.MIN_ROWS_PER_TASK
    stores.write_store(spark.range(n_rows, numPartitions=n_cores), path)
    assert "Exchange" not in get_query_plan(stores.read_store(spark, path, spread=True))

    stores.write_store(spark.range(n_rows, numPartitions=1), path)
    split_df = split_at_random(stores.read_store(spark, path))
    repartitioned_df = stores.repartition_if_needed(split_df, path)
    assert len(get_partition_sizes(repartitioned_df)) == (n_cores if n_cores > 2 else 1)
    assert sorted(repartitioned_df.collect()) == split_df.collect()


def test_write_rebalanced_evens_out_file_sizes_for_skewed_partitions(spark, tmp_path):
    skewed_df = spark.range(800_000, numPartitions=1).union(
        spark.range(10, numPartitions=5)
    )
    stores.write_rebalanced(
        skewed_df.selectExpr("xxhash64(id) AS noise"), str(tmp_path)
    )
    sizes = [file.stat().st_size for file in tmp_path.glob("*.parquet")]
    assert len(sizes) > 1 and max(sizes) < 2.1 * min(sizes)


def test_vectors_are_stored_as_vector_udt(spark, tmp_path):
    stores.write_vectors(create_training_df(spark, 5), str(tmp_path))
    assert (
        spark.read.parquet(str(tmp_path)).schema["scaled_features"].dataType
        == VectorUDT()
    )


def test_sparse_vectors_with_custom_column_name_are_read_as_arrays(spark, tmp_path):
    df = spark.range(1).selectExpr("1D AS label", "0D AS zero")
    assembler = VectorAssembler(inputCols=["zero"] * 8 + ["label"], outputCol="theirs")
    stores.write_store(assembler.transform(df).drop("zero"), str(tmp_path))
    vectors_df = stores.read_vectors(spark, str(tmp_path))
    assert vectors_df.first().asDict() == {
        "label": 1.0,
        "scaled_features": [0.0] * 8 + [1.0],
    }
