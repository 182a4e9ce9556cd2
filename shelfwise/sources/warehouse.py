"""The warehouse folder: where loads append, replace and publish their output.

Parquet files are immutable, so every change is a write of new files:

* facts are appended, or written under a batch or day partition that a retry
  replaces (dynamic partition overwrite), so a retry never duplicates rows;
* dimensions are written as whole snapshots and then *published* by appending
  one row to a small pointer table, so readers never see a half-written one;
* Spark's output committer only moves a job's files into place when every
  task succeeded, so a failed write leaves the table as it was.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from shelfwise import session


class Warehouse:
    """Tables below one root folder, each a Parquet directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: dict[str, StructType] = {}  # a table without rows has no file to take its columns from

    @classmethod
    def fresh(cls, spark: SparkSession, job_name: str) -> "Warehouse":
        """A warehouse in a folder of the shared checkpoint area that no run used before."""
        return cls(spark, session.new_run_dir(spark, job_name))

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ----------------------------------------------------------- writes
    @staticmethod
    def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
        """Group rows by output partition before a partitioned write.

        The ``rebalance`` hint hashes rows on the partition columns, and
        adaptive execution then splits a partition value holding a large
        share of rows over several tasks and merges small ones, so each
        output folder gets a few well-sized files.  Hashing is
        deterministic, so a recomputed task writes the same rows, and no
        sampling pass re-runs the upstream plan.
        """
        return df.hint("rebalance", *partition_by)

    def append(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
        self.written[table] = df.schema
        if partition_by:
            self.clustered(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(self.path(table))
        else:
            df.write.mode("append").parquet(self.path(table))

    def replace_partitions(self, df: DataFrame, table: str, partition_by: list[str]) -> None:
        """Overwrite only the partitions present in ``df``; others stay untouched."""
        self.written[table] = df.schema
        (
            self.clustered(df, partition_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(table))
        )

    def replace_partition(
        self, df: DataFrame, table: str, column: str, value: date | str, gather: bool = True
    ) -> None:
        """Make ``df`` (without ``column``) all that the partition ``column = value`` holds, also when ``df`` is empty.

        ``gather`` shuffles the rows into few files of even size; many rows in even portions do without.
        """
        kind = DateType() if isinstance(value, date) else StringType()
        self.written[table] = StructType([*df.schema.fields, StructField(column, kind)])
        rows = df.hint("rebalance") if gather else df
        rows.write.mode("overwrite").parquet(f"{self.path(table)}/{column}={value}")

    def write_clustered(
        self, df: DataFrame, table: str, partition_by: list[str], sort_by: list[str], mode: str = "append"
    ) -> None:
        """Write partitioned by ``partition_by`` with rows sorted by ``sort_by`` inside each file.

        A filter on a partition column reads only its folders; a filter on a
        sort column skips row groups by their min/max statistics.
        """
        self.written[table] = df.schema
        clustered = self.clustered(df, partition_by).sortWithinPartitions(*partition_by, *sort_by)
        clustered.write.mode(mode).partitionBy(*partition_by).parquet(self.path(table))

    def write_interleaved(
        self, df: DataFrame, table: str, columns: list[str], bits: int = 5, files: int | None = None,
        like: DataFrame | None = None,
    ) -> None:
        """Write rows so that a filter on any one of ``columns`` skips most files.

        Each column's values are cut into ``2**bits`` ranges with about as many
        rows, and rows are sorted by the bits of their ranges' numbers, taken in
        turns from the columns.  Every file then holds a narrow span of each.
        ``like`` has the same values in ``columns`` and is cheaper to read.
        """
        values = [(F.unix_date(c) if df.schema[c].dataType == DateType() else F.col(c)).cast("double") for c in columns]
        shares = [k / 2**bits for k in range(1, 2**bits)]
        cuts = (df if like is None else like).select(*[F.percentile_approx(value, shares) for value in values]).first()
        place = F.lit(0).cast("long")
        for i, value in enumerate(values):
            number = F.size(F.filter(F.lit(cuts[i] or []).cast("array<double>"), lambda cut: F.coalesce(cut < value, F.lit(False))))
            for bit in range(bits):
                one = F.shiftright(number, bit).bitwiseAND(F.lit(1)).cast("long")
                place = place + F.shiftleft(one, bit * len(columns) + len(columns) - 1 - i)
        self.written[table] = df.schema
        keyed = df.withColumn("_place", place)
        spread = keyed.repartitionByRange(files, "_place") if files else keyed.repartitionByRange("_place")
        spread.sortWithinPartitions("_place").drop("_place").write.mode("append").parquet(self.path(table))

    # ------------------------------------------------------------ reads
    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        schema = schema or self.written.get(table)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table))

    def exists(self, table: str) -> bool:
        """Whether ``table`` has been written, asked of the file system (no failing query)."""
        path = self.path(table)
        try:
            jvm = self.spark.sparkContext._jvm
            hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
            fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            return bool(fs.exists(hadoop_path))
        except Exception:
            try:
                self.spark.read.parquet(path).schema
                return True
            except Exception:
                return False

    # -------------------------------------------------------- snapshots
    def publish_snapshot(self, df: DataFrame, table: str, note: str | None = None) -> str:
        """Write ``df`` as a new snapshot of ``table``; publish it once fully written."""
        snapshot_id = uuid.uuid4().hex
        location = f"{self.path(table)}/snapshots/{snapshot_id}"
        df.write.mode("errorifexists").parquet(location)
        previous = 0
        if self.exists(f"{table}/published"):
            previous = self.published(table).agg(F.max("seq")).first()[0] or 0
        pointer = self.spark.range(1).select(
            F.lit(previous + 1).cast("long").alias("seq"),
            F.lit(snapshot_id).alias("snapshot_id"),
            F.lit(location).alias("location"),
            F.lit(note).cast("string").alias("note"),
            F.current_timestamp().cast("timestamp_ntz").alias("published_at"),
        )
        pointer.write.mode("append").parquet(f"{self.path(table)}/published")
        return location

    def published(self, table: str) -> DataFrame:
        """The pointer log of a snapshot table: one row per published snapshot, numbered by ``seq``."""
        return self.spark.read.parquet(f"{self.path(table)}/published")

    def current_snapshot(
        self, table: str, schema: StructType | None = None, notes: list[str] | None = None
    ) -> DataFrame | None:
        """The latest published snapshot, with ``notes`` the latest under one of these; None if there is none."""
        if not self.exists(f"{table}/published"):
            return None
        published = self.published(table)
        if notes is not None:
            published = published.where(F.col("note").isin(notes))
        latest = published.orderBy(F.col("seq").desc()).select("location").first()
        if latest is None:
            return None
        return self.read(latest["location"].split(self.root + "/", 1)[1], schema)
