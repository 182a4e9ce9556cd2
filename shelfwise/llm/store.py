"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise import session


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared table and read back.

    The table is computed once however often it is used, and a lost executor
    costs a re-read instead of the work that led to it.
    """
    spark = df.sparkSession
    path = session.new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
