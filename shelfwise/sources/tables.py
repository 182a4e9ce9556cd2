"""Raw tables of a source folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``source_dir`` with its declared schema.

    A declared schema means no inference pass over the files and a hard
    failure when a file's column types do not match.
    """
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


class Sources:
    """Lazy accessor for the raw tables of one folder: ``Sources(spark, d).staging_sales``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW_TABLES:
            return read_table(self.spark, self.source_dir, name)
        raise AttributeError(name)
