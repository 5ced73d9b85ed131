"""Raw feed files: tolerant CSV reads and conversion to the Parquet feed layout.

Feeds arrive as CSV with a header row.  They are read with every column as
text (typing happens in the warehouse build, where unreadable values become
NULL instead of failing the load); malformed lines, with too few or too many
fields, are set aside.  ``csv_to_parquet`` writes a feed once as Parquet so
later reads get column pruning and predicate pushdown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The column of lines that do not fit the header.
REJECTED = "rejected_line"


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def read_feed_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                  multi_line: bool = False) -> DataFrame:
    """Read a CSV feed with every column as text, and malformed lines in ``REJECTED``.

    ``columns`` fixes the expected header (otherwise the file's header row is used).  A line
    with another number of fields keeps its text in ``REJECTED``, which is null for all
    others.  Large files are read by several tasks; only fields with line breaks inside need
    ``multi_line``, which reads each file in one.
    """
    reader = spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"').option(
        "columnPruning", False)  # else only the fields asked for would be counted
    columns = columns or reader.csv(path).columns
    return reader.option("columnNameOfCorruptRecord", REJECTED).schema(text_schema([*columns, REJECTED])).csv(path)


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Convert one CSV feed to Parquet, all text; return the lines set aside.

    Those are written as well, to ``parquet_path`` with ``-rejected`` behind it.
    """
    feed = read_feed_csv(spark, csv_path, columns)
    feed.where(F.col(REJECTED).isNull()).drop(REJECTED).write.parquet(parquet_path)
    # Spark doesn't read the lines for this column alone.
    rejected = feed.where(F.col(REJECTED).isNotNull()).select(REJECTED, F.lit(csv_path).alias("file"), *feed.columns[:1])
    return export_parquet(rejected, f"{parquet_path}-rejected").select("file", F.col(REJECTED).alias("line"))


def export_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a result as a Parquet folder and return it as written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
