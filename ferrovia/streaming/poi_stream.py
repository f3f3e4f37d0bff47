"""Continuous POI document ingestion.

Documents land as files in a folder (Parquet batches of ``source_file``,
``content``, ``modified_at``). A Structured Streaming query picks new files up
oldest first, parses and flattens them exactly as the batch load does, and
appends the flat rows to the bronze POI table through the file sink. The
checkpoint folder records which files were processed and which output files
were committed, so a query stopped at any point resumes without losing or
repeating a document.

A rejected document leaves only its ``source_file`` and load time, in a partition of
its own (``rejected=true``). The sink commits both partitions of a micro-batch together,
so the counts of all batches stay exact over any number of batches and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ferrovia.sources.poi_documents import FLAT_COLUMNS, flatten_all, parse_documents

DOCUMENT_SCHEMA = "source_file string, content string, modified_at timestamp"
BRONZE_SCHEMA = ", ".join(f"{c} string" for c in FLAT_COLUMNS) + ", loaded_at timestamp, rejected boolean"


def start_ingest(spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint_dir: str,
                 files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the folder is drained."""
    docs = (spark.readStream.schema(DOCUMENT_SCHEMA)
                 .option("maxFilesPerTrigger", files_per_batch)
                 .option("latestFirst", False)
                 .parquet(landing_dir))
    parsed = parse_documents(docs).withColumn("rejected", ~F.col("_parsed"))
    kept = [F.when(~F.col("rejected") | F.lit(c == "source_file"), F.col(c)).alias(c) for c in FLAT_COLUMNS]
    # In a stream, the current time is that of the micro-batch, also when the batch is run again.
    flat = flatten_all(parsed).select(*kept, F.current_timestamp().alias("loaded_at"), "rejected")
    writer = (flat.writeStream.format("parquet").outputMode("append").partitionBy("rejected")
                  .option("checkpointLocation", checkpoint_dir).option("path", bronze_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The flat rows of all loaded documents."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze_dir).filter(~F.col("rejected")).select(*FLAT_COLUMNS)


def batch_counts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Documents seen and rejected in each micro-batch so far, by its load time."""
    return (spark.read.schema(BRONZE_SCHEMA).parquet(bronze_dir).groupBy("loaded_at")
                 .agg(F.count("*").alias("files"), F.count_if("rejected").alias("rejected")))


def ingest_until_drained(spark: SparkSession, landing_dir: str, bronze_dir: str,
                         checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Process every file currently in ``landing_dir`` and return the bronze table."""
    query = start_ingest(spark, landing_dir, bronze_dir, checkpoint_dir, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_bronze(spark, bronze_dir)
