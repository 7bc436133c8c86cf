"""Declared-schema readers for the landing tables.

Each reader declares the schema instead of inferring it, so a malformed or
drifting file fails loudly instead of silently changing types.  The sheet
and form exports are read as text; the parsers in ``hourloom.functions``
type them explicitly.

``time_log`` and ``field_defs`` carry their stored order as ``_row_order``
(file path, row index within the file), read from Spark's hidden file
metadata.  The latest-version and first-definition rules use it; column
pruning drops it from every plan that does not.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourloom.schemas import (
    EXPORT_FILES_SCHEMA,
    FIELD_DEFS_SCHEMA,
    PROJECT_COLUMNS,
    PROJECT_ROW_LABELS,
    TASKS_SCHEMA,
    TIME_LOG_LABELS,
    TIME_LOG_SCHEMA,
)

ROW_ORDER = "_row_order"


def _stored_order() -> Column:
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ).alias(ROW_ORDER)


def read_labelled_csv(spark: SparkSession, path: str, schema: T.StructType, labels: dict[str, str]) -> DataFrame:
    """A CSV export whose header line says which column is which.

    A column may be headed by its own name or by its label in ``labels``, in
    any order.  Columns of ``schema`` that the file lacks are null; others
    that it has follow as text.
    """
    df = spark.read.options(header=True, multiLine=True, escape='"').csv(path)
    names = {label: column for column, label in labels.items()}
    df = df.toDF(*[names.get(c, c) for c in df.columns])
    known = [
        (F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields
    ]
    return df.select(*known, *[F.col(f"`{c}`") for c in df.columns if c not in schema.fieldNames()])


def read_project_rows(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Assignment sheet export with every known column as text; CSV is read by its header labels.

    Columns the file has beyond the known ones pass through with their own
    type; known columns the file lacks come back as null (blank).
    """
    known = T.StructType([T.StructField(c, T.StringType()) for c in PROJECT_COLUMNS])
    if fmt == "csv":
        return read_labelled_csv(spark, path, known, PROJECT_ROW_LABELS)
    extra = [f for f in spark.read.parquet(path).schema.fields if f.name not in PROJECT_COLUMNS]
    return spark.read.schema(T.StructType(known.fields + extra)).parquet(path)


def read_time_log(spark: SparkSession, path: str, with_order: bool = False, fmt: str = "parquet") -> DataFrame:
    """Time-log form responses; from Parquet, optionally with their stored order."""
    if fmt == "csv":
        return read_labelled_csv(spark, path, TIME_LOG_SCHEMA, TIME_LOG_LABELS)
    df = spark.read.schema(TIME_LOG_SCHEMA).parquet(path)
    if with_order:
        df = df.select(*TIME_LOG_SCHEMA.fieldNames(), _stored_order())
    return df


def read_tasks(spark: SparkSession, path: str) -> DataFrame:
    """Task entries as delivered by the paged task-list fetch."""
    return spark.read.schema(TASKS_SCHEMA).parquet(path)


def read_field_defs(spark: SparkSession, path: str) -> DataFrame:
    """Custom field definitions of the task lists, with their stored order."""
    df = spark.read.schema(FIELD_DEFS_SCHEMA).parquet(path)
    return df.select(*FIELD_DEFS_SCHEMA.fieldNames(), _stored_order())


class Tables:
    """The landing tables under one folder, read lazily as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    @cached_property
    def project_rows(self) -> DataFrame:
        return read_project_rows(self.spark, self.path("project_rows"))

    @cached_property
    def time_log(self) -> DataFrame:
        return read_time_log(self.spark, self.path("time_log"), with_order=True)

    @cached_property
    def tasks(self) -> DataFrame:
        return read_tasks(self.spark, self.path("tasks"))

    @cached_property
    def export_files(self) -> DataFrame:
        return self.spark.read.schema(EXPORT_FILES_SCHEMA).parquet(self.path("export_files"))

    @cached_property
    def field_defs(self) -> DataFrame:
        return read_field_defs(self.spark, self.path("field_defs"))
