"""Streaming ingestion of raw lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from sigsieve.defaults import FEATURES, LABEL
from sigsieve.functions.sql import quote_all
from sigsieve.operators.parsing import parse_records
from sigsieve.sources.stores import read_by_label, normalize_partition_label
from sigsieve.streaming.job import StreamingJob


@dataclass(frozen=True)
class LineIngest(StreamingJob):
    """Parse lines (line_id, file_name, line) and append them to a store partitioned by label.

    Spark's file sink logs the files of committed batches, so readers see each line exactly once.
    The query is stateless and needs no shuffle.
    """

    features: Sequence[str] = FEATURES

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        lines = stream_df.select("line_id", "file_name", "line")
        records = normalize_partition_label(
            parse_records(lines, [LABEL, *self.features])
        )
        writer = records.writeStream.format("parquet").partitionBy(LABEL)
        return writer.option("path", self.table_path)

    def table(self) -> DataFrame:
        numeric_ddl = ", ".join(
            f"{name} double" for name in quote_all([*self.features, LABEL])
        )
        schema = f"line_id bigint, file_name string, is_corrupt boolean, {numeric_ddl}"
        return read_by_label(self.spark, self.table_path, schema)
