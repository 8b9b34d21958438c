"""Land export files continuously: a file-source stream parsed on the JVM, written by
the exactly-once file sink partitioned by batch date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import exports
from tillroll.sources.tables import EXPORT_SCHEMA


def land_exports_stream(spark: SparkSession, incoming: str, landing: str, checkpoint: str) -> None:
    """Process every export file present in ``incoming`` and stop.

    The checkpoint records which files were processed and the sink's log records which
    output files were committed, so a restart neither loses nor repeats a line.
    """
    stream = spark.readStream.schema(EXPORT_SCHEMA).parquet(incoming)
    query = (
        exports.parse_export(stream)
        .writeStream.format("parquet")
        .option("path", landing)
        .option("checkpointLocation", checkpoint)
        .partitionBy("ingest_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    from tillroll.plans.landing_jobs import LANDED_EXPORT_SCHEMA

    cols = [c.split(" ")[0] for c in LANDED_EXPORT_SCHEMA.split(", ")]
    return spark.read.schema(LANDED_EXPORT_SCHEMA).parquet(landing).select(*cols)
