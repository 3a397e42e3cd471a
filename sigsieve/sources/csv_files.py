"""Read headerless CSV input, and read and write CSV exports with headers."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sigsieve.operators.frames import create_small_dataframe
from sigsieve.sources import files
from sigsieve.sources.outputs import prepare_output_folder, require_replaceable
from sigsieve.sources.workspace import scratch_folder

logger = logging.getLogger(__name__)

SINGLE_FILE = "part-00000.csv"

_KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _identify(text_df: DataFrame, with_ids: bool) -> DataFrame:
    if with_ids:
        first_field = "substring_index(value, ',', 1)"
        line_id = f"try_cast({first_field} AS BIGINT)"
        line = f"substring(value, length({first_field}) + 2)"
    else:
        line_id, line = "xxhash64(value)", "value"
    file_name = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    return text_df.selectExpr(
        f"{line_id} AS line_id", f"{file_name} AS file_name", f"{line} AS line"
    )


def read_lines(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Return ``line_id``, ``file_name`` and ``line`` for each line in a file or directory.

    With ``with_ids``, each line starts with an extra field that holds its ID. Otherwise the ID is
    a hash of the text, so a redelivered line always gets the same train/test assignment.
    """
    return _identify(spark.read.text(path, recursiveFileLookup=True), with_ids)


def stream_lines(
    spark: SparkSession,
    input_dir: str,
    with_ids: bool = False,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream lines as files arrive in ``input_dir``, with the same columns as ``read_lines``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _identify(reader.text(input_dir, recursiveFileLookup=True), with_ids)


def _list_part_files(spark: SparkSession, directory: str) -> list[str]:
    """Return the paths of the Spark part files in a directory, sorted by partition index."""
    names = [
        name
        for name in files.list_entries(spark, directory)
        if name.startswith("part-")
    ]
    names.sort(key=lambda name: (int(name.split("-")[1]), name))
    return [files.join(directory, name) for name in names]


def write_export(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with CSV files that each have a header. Doubles keep full precision.

    ``single_file`` output has no size limit. Rows are computed and written in parallel to a shared
    scratch directory, then the part files are concatenated as raw bytes under one header. This uses
    the filesystem's native concat if it is supported and both directories are on that filesystem,
    and otherwise falls back to a single-stream copy.
    """
    spark = df.sparkSession
    if not single_file:
        prepare_output_folder(df, path, "export")
        df.write.csv(path, mode="append", header=True, **_KEEP_WHITESPACE_OPTIONS)
        return
    require_replaceable(df, path, "export")
    with scratch_folder(spark, "export") as scratch_dir:
        header_dir = files.join(scratch_dir, "header")
        body_dir = files.join(scratch_dir, "body")
        create_small_dataframe(spark, [], df.schema).write.csv(
            header_dir, header=True, **_KEEP_WHITESPACE_OPTIONS
        )
        df.write.csv(body_dir, **_KEEP_WHITESPACE_OPTIONS)
        prepare_output_folder(df, path, "export")
        part_files = _list_part_files(spark, header_dir) + _list_part_files(
            spark, body_dir
        )
        if files.supports_concat(spark, body_dir, path):
            header_file = files.join(body_dir, "header")
            merged_file = files.join(body_dir, "joined")
            files.write_text(spark, header_file, files.read_text(spark, part_files[0]))
            try:
                files.splice(spark, [header_file, *part_files[1:]], merged_file)
                part_files = [merged_file]
                files.rename(spark, merged_file, files.join(path, SINGLE_FILE))
                return
            except (OSError, Py4JJavaError, PySparkException) as error:
                logger.warning(
                    "The store could not join %s, so it is copied: %s", path, error
                )
        files.concatenate(spark, part_files, path, SINGLE_FILE)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export. Each file's header must match the schema."""
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
