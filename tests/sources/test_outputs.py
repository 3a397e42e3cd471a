import pytest

from sigsieve.errors import OccupiedPathError
from sigsieve.jobs.export import export_columns
from sigsieve.operators.frames import cached
from sigsieve.sources.csv_files import write_export
from sigsieve.sources.stores import read_store, write_by_label, write_store


@pytest.fixture
def rows(spark):
    return spark.range(6, numPartitions=1).selectExpr(
        "double(id % 2) AS label", "id AS f1"
    )


@pytest.mark.parametrize("write", [write_store, write_by_label, export_columns])
def test_rejects_output_path_equal_to_input_path(spark, rows, tmp_path, write):
    store_path = str(tmp_path / "50% of a store")
    write_store(rows, store_path)
    (tmp_path / "link").symlink_to(store_path)
    for path in (store_path, f"file://{store_path}/", str(tmp_path / "link")):
        with cached(read_store(spark, store_path)) as stored_df, pytest.raises(
            OccupiedPathError
        ):
            write(stored_df, path)
    assert read_store(spark, store_path).count() == 6


def test_rejects_output_path_that_is_parent_of_input(spark, rows, tmp_path):
    write_by_label(rows, str(tmp_path))
    with pytest.raises(OccupiedPathError, match="holds the input"):
        write_store(read_store(spark, str(tmp_path / "label=1.0")), str(tmp_path))
    assert read_store(spark, str(tmp_path)).count() == 6


def test_overwrites_output_sharing_name_prefix_with_input(spark, rows, tmp_path):
    for name in ("store", "store-2"):
        write_store(rows, str(tmp_path / name))
    write_store(
        read_store(spark, str(tmp_path / "store-2")).limit(1), str(tmp_path / "store")
    )
    assert read_store(spark, str(tmp_path / "store")).count() == 1


@pytest.mark.parametrize("name", ["a.txt", "notes", "summary.pdf", "z"])
def test_detects_unrelated_file_among_many_part_files(rows, tmp_path, name):
    write_store(rows, str(tmp_path))
    for file_name in (name, *(f"part-{index:05}" for index in range(400))):
        (tmp_path / file_name).touch()
    with pytest.raises(OccupiedPathError, match=f"holds {name}"):
        write_store(rows, str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) == 401


def test_externally_written_store_is_not_overwritten(spark, rows, tmp_path):
    rows.write.parquet(str(tmp_path), mode="append")
    with pytest.raises(OccupiedPathError):
        write_store(rows.limit(1), str(tmp_path))
    assert read_store(spark, str(tmp_path)).count() == 6


def test_export_does_not_overwrite_store(rows, tmp_path):
    write_store(rows, str(tmp_path))
    with pytest.raises(OccupiedPathError):
        write_export(rows, str(tmp_path))
