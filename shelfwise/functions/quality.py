"""Status of a quality measurement."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def metric_status(value: Column, threshold: Column) -> Column:
    """'N/A' without a threshold, 'Passed' when value >= threshold, else 'Failed'.

    Higher is taken as better for every metric; a NULL value fails.
    """
    return (
        F.when(threshold.isNull(), F.lit("N/A"))
        .when(value >= threshold, F.lit("Passed"))
        .otherwise(F.lit("Failed"))
    )
