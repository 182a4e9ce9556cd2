"""Landing delivered rows in staging and conforming rows to a target table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions import dates as D


def conform(df: DataFrame, schema: StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Insert-select semantics: the target's columns in order, by name.

    Columns the input lacks get their default (or NULL); every value is cast
    to the target type under ANSI rules, so a value that does not fit --
    decimal overflow, an unparsable string -- fails the job instead of
    turning into NULL.  Decimal casts round half away from zero.
    """
    defaults = defaults or {}
    columns = []
    for field in schema.fields:
        if field.name in df.columns:
            value = F.col(field.name)
        else:
            value = defaults.get(field.name, F.lit(None))
        columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(*columns)


def stage_rows(
    df: DataFrame, schema: StructType, as_of: datetime, load_column: str = "load_date"
) -> DataFrame:
    """Delivered rows under the declared staging schema, with a missing load stamp set to ``as_of``."""
    stamp = D.ts_literal(as_of).cast(schema[load_column].dataType)
    return conform(df, schema).withColumn(load_column, F.coalesce(F.col(load_column), stamp))
