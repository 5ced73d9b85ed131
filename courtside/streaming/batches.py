"""Tables that a stream extends by one folder for each micro-batch.

A restarted stream repeats the micro-batch that it was stopped in.  The folder of a batch
is named after the stream and the batch number and counts once it is complete, so a
repeated batch finds itself stored and adds nothing.  Rows are partitioned by a period,
and a batch is compared with the stored rows of its own periods only: there is no state
that grows with the stream, and late rows are as good as others.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from courtside.sources.snapshots import matching_folders

PERIOD = "period_key"


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows of the complete batches; ``schema`` is that of the rows that were added."""
    paths = [f"{table}/{name}" for name in matching_folders(spark, f"{table}/batch=*")]
    if not paths:
        return spark.range(0).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    stored = StructType([*schema.fields, StructField("batch", StringType())])
    return spark.read.schema(stored).option("basePath", table).parquet(*paths).select(*schema.names)


def add_batches(stream: DataFrame, table: str, checkpoint_dir: str, rows: Callable[[DataFrame], DataFrame],
                new: Callable[[DataFrame, DataFrame], DataFrame], available_now: bool) -> StreamingQuery:
    """Start adding to ``table`` what ``new(rows(batch), stored)`` returns for every micro-batch.

    ``rows`` gives each row its period in the column PERIOD, a text that begins with a letter;
    ``stored`` holds the table's rows of the batch's periods.
    """
    def add(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        name = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{number}"
        if matching_folders(spark, f"{table}/batch={name}-*"):
            return
        found = rows(batch)
        periods = [row[0] for row in found.select(PERIOD).distinct().collect()]
        stored = read_batches(spark, table, found.schema).where(F.col(PERIOD).isin(periods))
        new(found, stored).write.partitionBy(PERIOD).parquet(f"{table}/batch={name}-{uuid.uuid4().hex}")

    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
