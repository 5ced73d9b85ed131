"""Tables that are replaced as a whole without deleting anything.

Every write of such a table is a new numbered snapshot in its folder.  A snapshot
counts once Spark has marked it complete, and readers take the latest one, so a
failed write changes nothing and a running reader keeps its files.  Whoever owns the
folder decides when older snapshots go.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def matching_folders(spark: SparkSession, pattern: str, complete: bool = True) -> list[str]:
    """Names of the folders that fit a path pattern, by default only completely written ones."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS" if complete else pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [(f.getPath().getParent() if complete else f.getPath()).getName() for f in found or []]


def latest_snapshot(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete snapshot, or None."""
    done = matching_folders(spark, f"{folder}/snapshot-*")
    return f"{folder}/{max(done, key=_number)}" if done else None


def _number(name: str) -> int:
    return int(name.rpartition("-")[2])


def write_snapshot(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write the table's next snapshot and return it as stored.

    Two writers that start together get the same number; the later one fails.
    """
    spark = df.sparkSession
    number = max(map(_number, matching_folders(spark, f"{folder}/snapshot-*", complete=False)), default=0) + 1
    path = f"{folder}/snapshot-{number:06d}"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The latest snapshot of the table."""
    path = latest_snapshot(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot in {folder}")
    return spark.read.parquet(path)
