import gzip
from math import inf, nan

import pytest

from sigsieve.operators.frames import create_small_dataframe
from sigsieve.sources import csv_files, files
from tests.support.compare import assert_same_rows

ROWS = [(0.1 + 0.2, 5e-324), (None, None), (nan, -inf), (inf, 1.7976931348623157e308)]
SCHEMA = "label double, f1 double"


def test_read_lines_adds_file_name_and_content_based_id(spark, tmp_path):
    (tmp_path / "day 1").mkdir()
    (tmp_path / "day 1" / "a+b 50%.csv").write_bytes(b"1,2\r\n0,3\r\n")
    (tmp_path / "again.csv.gz").write_bytes(gzip.compress(b"1,2"))
    lines = csv_files.read_lines(spark, str(tmp_path)).collect()
    file_line_pairs = {
        (row.file_name.rpartition(f"{tmp_path}/")[2], row.line) for row in lines
    }
    assert file_line_pairs == {
        ("day 1/a+b 50%.csv", "1,2"),
        ("day 1/a+b 50%.csv", "0,3"),
        ("again.csv.gz", "1,2"),
    }
    assert len({row.line_id for row in lines}) == 2


def test_read_lines_parses_id_from_first_field(spark, tmp_path):
    (tmp_path / "lines.csv").write_text("-7,1,2\n8,\n9\nid,label\n")
    lines_df = csv_files.read_lines(spark, str(tmp_path), with_ids=True).drop(
        "file_name"
    )
    assert_same_rows(lines_df, [(-7, "1,2"), (8, ""), (9, ""), (None, "label")])


@pytest.mark.parametrize(("single_file", "n_files"), [(False, 2), (True, 1)])
def test_export_is_lossless_and_overwrites_previous_export(
    spark, tmp_path, single_file, n_files
):
    df = create_small_dataframe(spark, ROWS, SCHEMA).coalesce(1)
    for _ in range(2):
        csv_files.write_export(df.repartition(2), str(tmp_path), single_file)
    headers = [file.read_text().splitlines()[0] for file in tmp_path.glob("*.csv")]
    assert headers == ["label,f1"] * n_files
    assert_same_rows(
        csv_files.read_export(spark, str(tmp_path), SCHEMA), ROWS, tolerance=0
    )


def test_single_file_export_merges_part_files_in_order(spark, tmp_path):
    for n_rows in (1000, 0):
        csv_files.write_export(
            spark.range(n_rows, numPartitions=12), str(tmp_path), True
        )
        (file,) = tmp_path.glob("*.csv")
        assert file.read_text().split() == ["id", *map(str, range(n_rows))]


@pytest.fixture
def joining_store(spark):
    """Use Hadoop's checksum-free RawLocalFileSystem for local paths, as it supports concat."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    hadoop_conf.set("fs.file.impl.disable.cache", "true")
    yield
    hadoop_conf.unset("fs.file.impl")
    hadoop_conf.unset("fs.file.impl.disable.cache")


@pytest.mark.usefixtures("joining_store")
@pytest.mark.parametrize("refused", ["concatenate", "splice", "rename"])
def test_part_files_are_copied_only_if_native_concat_fails(
    spark, tmp_path, monkeypatch, refused
):
    def raise_os_error(*_):
        raise OSError("refused")

    monkeypatch.setattr(files, refused, raise_os_error)
    for min_id in (500, 1000):
        df = spark.range(1000, numPartitions=12).where(f"id >= {min_id}")
        csv_files.write_export(df, str(tmp_path), single_file=True)
        (file,) = tmp_path.glob("*.csv")
        assert file.read_text().split() == ["id", *map(str, range(min_id, 1000))]


def test_failed_single_file_export_preserves_previous_export(spark, tmp_path):
    csv_files.write_export(create_small_dataframe(spark, ROWS, SCHEMA), str(tmp_path))
    failing_df = spark.range(3).selectExpr(
        "if(id = 2, raise_error('bad row'), id) AS id"
    )
    with pytest.raises(Exception, match="bad row"):
        csv_files.write_export(failing_df, str(tmp_path), single_file=True)
    assert_same_rows(csv_files.read_export(spark, str(tmp_path), SCHEMA), ROWS)
