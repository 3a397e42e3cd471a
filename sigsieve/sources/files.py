"""File system utilities for directories and small marker files on any Hadoop-compatible storage."""

from collections.abc import Iterable, Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves the same way in every process."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _iterate_java(iterator: JavaObject) -> Iterator[JavaObject]:
    while iterator.hasNext():
        yield iterator.next()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def find(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted entry names that start with ``prefix``, with the prefix removed."""
    escaped = "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in join(folder, prefix)
    )
    file_system, pattern = resolve_hadoop_path(spark, escaped + "*")
    entries = file_system.globStatus(pattern) or []
    return sorted(entry.getPath().getName().removeprefix(prefix) for entry in entries)


def count_files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total size in bytes under a path or glob pattern."""
    file_system, pattern = resolve_hadoop_path(spark, path)
    matches = file_system.globStatus(pattern) or []
    summaries = [file_system.getContentSummary(match.getPath()) for match in matches]
    return sum(s.getFileCount() for s in summaries), sum(
        s.getLength() for s in summaries
    )


def java_array_to_strings(spark: SparkSession, java_array: JavaObject) -> list[str]:
    """Convert a Java array to a list of strings without a JVM round trip per element."""
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    joined = array_seq.unsafeWrapArray(java_array).mkString("\0")
    return joined.split("\0") if joined else []


def list_entries(spark: SparkSession, path: str) -> list[str]:
    """Return a folder's entry names, a file's own name, or an empty list for a missing path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    paths = java_array_to_strings(
        spark, file_util.stat2Paths(file_system.listStatus(hadoop_path))
    )
    return [entry.rpartition("/")[2] for entry in paths]


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    write_bytes(spark, path, text.encode())


def rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, source_path = resolve_hadoop_path(spark, source)
    if not file_system.rename(source_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not create {target}")


def supports_concat(spark: SparkSession, source: str, target: str) -> bool:
    """Return whether both paths share a file system with native concat support, such as HDFS."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    is_same_fs = file_system.getUri().equals(
        resolve_hadoop_path(spark, target)[0].getUri()
    )
    return is_same_fs and file_system.hasPathCapability(
        source_path, "fs.capability.paths.concat"
    )


def splice(spark: SparkSession, sources: Iterable[str], target: str) -> None:
    """Merge files into a new one in the same folder. Native concat moves the source blocks."""
    file_system, target_path = resolve_hadoop_path(spark, target)
    parts = [resolve_hadoop_path(spark, source)[1] for source in sources]
    non_empty_parts = [
        part for part in parts if file_system.getFileStatus(part).getLen()
    ]
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    array = spark.sparkContext._gateway.new_array(path_class, len(non_empty_parts))
    for index, part in enumerate(non_empty_parts):
        array[index] = part
    file_system.create(target_path, False).close()
    file_system.concat(target_path, array)


def concatenate(
    spark: SparkSession, sources: Iterable[str], folder: str, name: str
) -> None:
    """Copy the sources into a single temporary file, then rename it to ``name`` once complete."""
    file_system, temp_path = resolve_hadoop_path(spark, join(folder, f"_{name}"))
    copy_bytes = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
    with closing(file_system.create(temp_path, False)) as target:
        for source in sources:
            source_fs, source_path = resolve_hadoop_path(spark, source)
            with closing(source_fs.open(source_path)) as stream:
                copy_bytes(stream, target, _COPY_BUFFER_BYTES)
    if not file_system.rename(
        temp_path, resolve_hadoop_path(spark, join(folder, name))[1]
    ):
        raise OSError(f"Could not create {join(folder, name)}")


def row_group_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Yield the row count of each row group in a Parquet store, reading footers lazily."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    input_file = getattr(spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile")
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    if not file_system.exists(hadoop_path):
        return
    for entry in _iterate_java(file_system.listFiles(hadoop_path, True)):
        name = entry.getPath().getName()
        if (
            name.endswith(".parquet")
            and not name.startswith(("_", "."))
            and entry.getLen()
        ):
            with closing(
                reader.open(input_file.fromStatus(entry, file_system.getConf()))
            ) as file:
                row_groups = file.getRowGroups()
            yield from (
                row_groups.get(index).getRowCount()
                for index in range(row_groups.size())
            )
