import pytest
from pyspark import StorageLevel

from sigsieve.operators.frames import cached, top_n_per_group
from tests.support.compare import assert_same_rows
from tests.support.frames import get_query_plan


def test_cached_unpersists_on_exception(spark):
    df = spark.range(11)
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useMemory and df.storageLevel.useDisk
        raise KeyError
    assert df.storageLevel == StorageLevel.NONE


def test_cached_does_not_unpersist_already_cached_dataframe(spark):
    with cached(spark.range(12)) as df:
        with cached(df):
            pass
        assert df.storageLevel != StorageLevel.NONE


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS odd"), ["odd"], "id DESC", 2
    )
    assert "row_number(), 2, Partial" in get_query_plan(top_df)
    assert_same_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
