"""Safeguards that restrict overwrites to previous job outputs.

An overwrite deletes everything under a path, so a typo could destroy the input or unrelated data.
Jobs therefore write a marker file before writing any rows, and only overwrite a folder that has
the marker, contains no unexpected entries, and is not part of the input.
"""

import os
import re
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from sigsieve.errors import OccupiedPathError
from sigsieve.sources import files

# Entries that Spark creates even when it writes no rows.
_METADATA_FILE_PATTERN = r"_SUCCESS|_temporary|\..*\.crc|\.spark-staging-.*"

# An output folder may also contain data files, hidden entries and partition directories.
_OUTPUT_FILE_PATTERN = rf"{_METADATA_FILE_PATTERN}|part-.*|_.*|.+=.*"


def _canonicalize_uri(uri: str) -> str:
    """Normalize a URI for comparison, resolving local symlinks."""
    scheme, _, path = uri.partition(":")
    path = "/" + path.strip("/")
    return f"{scheme}:{(os.path.realpath(path) if scheme == 'file' else path).rstrip('/')}/"


def _input_folders(df: DataFrame) -> set[str]:
    """Return the parent folders of the DataFrame's input files, even if it is cached."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    folders = set()
    for leaf in (leaves.apply(index) for index in range(leaves.size())):
        relation = leaf.relation() if leaf.nodeName() == "LogicalRelation" else None
        if relation and relation.getClass().getSimpleName() == "HadoopFsRelation":
            uris = files.java_array_to_strings(df.sparkSession, relation.inputFiles())
            folders.update(unquote(uri.rpartition("/")[0]) for uri in uris)
    return folders


def require_expected_entries(spark: SparkSession, path: str, pattern: str) -> None:
    """Raise OccupiedPathError if any entry name in ``path`` does not match ``pattern``."""
    for name in files.list_entries(spark, path):
        if not re.fullmatch(pattern, name):
            raise OccupiedPathError(f"Will not replace {path}, since it holds {name}")


def require_replaceable(
    df: DataFrame, path: str, kind: Literal["store", "export"]
) -> None:
    """Raise OccupiedPathError unless the path is unused or a previous output not read by ``df``."""
    spark = df.sparkSession
    if not files.exists(spark, path):
        return
    output_uri = _canonicalize_uri(files.qualify_path(spark, path))
    has_marker = files.exists(spark, files.join(path, f"_sigsieve_{kind}"))
    require_expected_entries(
        spark, path, _OUTPUT_FILE_PATTERN if has_marker else _METADATA_FILE_PATTERN
    )
    if any(
        _canonicalize_uri(folder).startswith(output_uri)
        for folder in _input_folders(df)
    ):
        raise OccupiedPathError(f"Will not replace {path}, since it holds the input")


def prepare_output_folder(
    df: DataFrame, path: str, kind: Literal["store", "export"]
) -> None:
    """Clear the output folder and write its marker file, so that ``df`` can be appended."""
    spark = df.sparkSession
    require_replaceable(df, path, kind)
    if files.list_entries(spark, path):
        # A partitioned overwrite with an empty DataFrame leaves no data files in the folder.
        writer = spark.range(0).selectExpr("id", "id AS part").write.partitionBy("part")
        writer.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite"
        )
    files.write_text(spark, files.join(path, f"_sigsieve_{kind}"))
