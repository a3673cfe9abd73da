"""Export files as a stream: each arriving version is loaded as the folder loader would.

Every micro-batch parses only the versions it brings that are newer than those
in the state folder, adds them there, and replaces the status report. A version
that arrives twice, or a batch that is run again after a stop, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StringType, StructField, StructType, TimestampType

from zonal.plans.incremental import load_new_versions

EXPORT_SCHEMA = StructType([
    StructField("path", StringType()), StructField("modified", TimestampType()),
    StructField("content", BinaryType())])


def run_export_stream(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    versions = reader.parquet(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_new_versions(batch, f"{state_dir}/log").write.mode("overwrite").parquet(f"{state_dir}/status")

    query = (versions.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
