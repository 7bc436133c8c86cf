"""The time log as a stream.

A file stream source watches a folder.  The landing path may be that
folder or one Parquet file; for a file the stream watches its parent
folder, restricted to that file name.  Every row carries its arrival
position (file path and row index within the file) so ties between
versions go to the one that arrived last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.schemas import TIME_LOG_SCHEMA

ARRIVAL = "_arrival"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def time_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the time log at ``path`` as a stream with the declared schema."""
    reader = spark.readStream.schema(TIME_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    if not _is_directory(spark, path):
        folder, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    stream = reader.parquet(path)
    return stream.select(
        *TIME_LOG_SCHEMA.fieldNames(),
        F.struct(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
        ).alias(ARRIVAL),
    )
