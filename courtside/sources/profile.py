"""Table catalogue, freshness and export helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType)

PROFILE_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("column_name", StringType()),
    StructField("data_type", StringType()), StructField("ordinal", IntegerType()),
])


def simple_type(dtype) -> str:
    """Spark SQL simple type name; timestamps without zone report as 'timestamp'."""
    name = dtype.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def table_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of every table with type, position and the table's row count.

    Column metadata comes from the schemas; the row counts are one aggregate per
    table, unioned, so every table is scanned once (Parquet answers a bare count
    from footers).  A table with no rows still lists its columns.
    """
    meta = [(t, f.name, simple_type(f.dataType), i)
            for t, df in tables.items() for i, f in enumerate(df.schema.fields)]
    columns = spark.createDataFrame(meta, PROFILE_SCHEMA)
    counts = None
    for t, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"),
                                                                "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return columns.join(counts, "table_name", "left").select(
        "table_name", "column_name", "data_type", "ordinal",
        F.coalesce(F.col("row_count"), F.lit(0)).cast(LongType()).alias("row_count"))


def data_freshness(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """When each stored table's files were last written and how large they are.

    One row per table with file count, total bytes and the latest modification time, from
    the listing of its files alone; tables without rows are reported like others.
    """
    out = None
    for table, path in paths.items():
        # Without its content column this source lists files and opens none.
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option(
            "pathGlobFilter", "*.parquet").load(path)
        one = files.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
                        F.max("modificationTime").alias("last_modified")).select(
            F.lit(table).alias("table_name"), "files", "bytes", "last_modified")
        out = one if out is None else out.unionByName(one)
    return out
