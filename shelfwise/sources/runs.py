"""Tables written run by run, of which readers see finished runs only.

A run writes its rows under its own name, as often as it has to start again.
Once all its steps are done it is added to the list of finished runs, and only
then do readers see its rows, in every table at once.  What an abandoned run
wrote stays out of every fact and report, and nothing has to be cleared away.

Reports are not added to but rewritten, part by part: a month, a date, a block
of ids.  Each run lists the parts that it has rewritten, and a reader takes
each part from the last finished run that did, also where it left no rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.warehouse import Warehouse

FINISHED = "finished_runs"


def run_key(as_of: datetime) -> str:
    """Name of the run of ``as_of``; names sort by time."""
    return as_of.strftime("%Y%m%dT%H%M%S")


class Runs:
    """The run-by-run tables of a warehouse, as seen by readers or, with ``current``, by a run that is not finished."""

    def __init__(self, warehouse: Warehouse, current: str | None = None):
        self.wh = warehouse
        self.current = current

    def finished(self) -> DataFrame:
        """One row, ``run`` and ``as_of``, for each finished run."""
        schema = "run string, as_of timestamp_ntz"
        if not self.wh.exists(FINISHED):
            return self.wh.spark.createDataFrame([], schema)
        return self.wh.spark.read.schema(schema).parquet(self.wh.path(FINISHED)).distinct()

    def finish(self, runs: DataFrame) -> None:
        """Show all that these runs (``run``, ``as_of``) wrote."""
        runs.select("run", "as_of").write.mode("append").parquet(self.wh.path(FINISHED))

    def names(self) -> list[str]:
        """Runs whose rows count; their number is bounded by the calendar."""
        return sorted({row.run for row in self.finished().collect()} | ({self.current} if self.current else set()))

    # -------------------------------------------------- tables that runs add to
    def add(self, df: DataFrame, table: str, gather: bool = True) -> None:
        """Make ``df`` all that the current run adds to ``table``; without ``gather`` each task writes a file."""
        self.wh.replace_partition(df, table, "run", self.current, gather)

    def read(self, table: str) -> DataFrame:
        """Rows of ``table`` with the ``run`` that added them."""
        return self.wh.read(table).where(F.col("run").cast("string").isin(self.names()))

    # ------------------------------------------------ tables that runs rewrite
    def rewrite(
        self, df: DataFrame, table: str, part: str, parts: DataFrame, sort_by: list[str] | None = None, gather: bool = True
    ) -> None:
        """Let ``df`` take the place of all rows of the ``parts``, a table of values of the column ``part``.

        Filters on the columns ``sort_by`` can skip much of each part's files.
        Without ``gather`` each task writes a file for every part it has rows of.
        """
        rows, listed = f"{table}/rows", f"{table}/parts"
        self.wh.written[rows] = df.withColumn("run", F.lit("")).schema
        rows_out = self.wh.clustered(df, [part]) if gather else df
        if sort_by:
            rows_out = rows_out.sortWithinPartitions(part, *sort_by)
        rows_out.write.mode("overwrite").partitionBy(part).parquet(
            f"{self.wh.path(rows)}/run={self.current}")
        self.wh.replace_partition(parts.select(part).distinct(), listed, "run", self.current)

    def parts(self, table: str) -> DataFrame:
        """Each part of ``table`` with the last ``run`` that rewrote it."""
        known = self.wh.read(f"{table}/parts").where(F.col("run").cast("string").isin(self.names()))
        return known.groupBy(*[c for c in known.columns if c != "run"]).agg(F.max("run").alias("run"))

    def latest(self, table: str, parts: DataFrame | None = None) -> DataFrame:
        """Rows of ``table`` as the last run that rewrote each part left them; with ``parts``, of these parts only."""
        last = self.parts(table)
        part = next(c for c in last.columns if c != "run")
        if parts is not None:
            last = last.join(parts.select(part), part, "left_semi")
        return self.wh.read(f"{table}/rows").join(last, [part, "run"], "left_semi").drop("run")
