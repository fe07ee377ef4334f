"""Structured Streaming versions of the ingestion and revenue jobs.

Sources are folders that receive new Parquet files; a pattern picks the table's
file or folder of files, and files are taken in arrival (modification) order. Every job checkpoints its progress
under a folder of the shared checkpoint location, so a stopped job restarts where it left off:

- ``stream_ingest_events`` stages each web event exactly as the batch staging does and appends it
  to a Parquet table through the file sink, whose commit log makes every file visible exactly once.
- ``stream_ingest_downloads`` validates each download row against the nested contract; passing
  rows are appended under year/month partitions, failing rows go to a quarantine, unchanged and with their
  failing paths. Each file is read with its own types, so a log whose columns have drifted is checked as it was
  delivered. There is no watermark: a late row lands in its own month however late it is.
- ``stream_revenue_over_time`` joins each micro-batch of order lines with the orders and products
  and stores the batch's revenue per day under its number, so a batch redone after a restart
  replaces its own sums. ``streamed_revenue`` adds the batches up.

``run_until_caught_up`` drives a query with the ``availableNow`` trigger: it processes everything
present, then stops (for scheduled runs). ``run_continuously`` starts the same writer as a
long-running query with a fixed micro-batch interval.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoplake.operators.staging import stg_events, stg_order_items
from shoplake.operators.validation import failing_row_count, split_by_contract
from shoplake.plans.concurrent import run_all
from shoplake.schemas import EVENTS, FILE_DOWNLOADS, ORDER_ITEMS
from shoplake.session import folders_in
from shoplake.sinks.files import MONTHS, partitioned_writer, with_partitions
from shoplake.sources.downloads import with_declared_columns


def read_stream(
    spark: SparkSession, folder: str, file_glob: str, schema: T.StructType, max_files_per_trigger: int = 64
) -> DataFrame:
    """An unbounded stream of the Parquet tables in ``folder`` whose names match ``file_glob``.

    A table may be one file or a folder of part files. The pattern selects tables, so it says nothing
    about the names of the files inside a folder.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{folder.rstrip('/')}/{file_glob}")
    )


def run_until_caught_up(*writers: DataStreamWriter) -> "StreamingQuery | list[StreamingQuery]":
    """Start each writer with the ``availableNow`` trigger, then wait until all input is processed.

    Several writers run at the same time; the first failure is raised once all have stopped.
    """
    queries = [w.trigger(availableNow=True).start() for w in writers]
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()
    return queries[0] if len(queries) == 1 else queries


def run_continuously(writer: DataStreamWriter, interval: str = "1 minute") -> StreamingQuery:
    """Start ``writer`` as a long-running query with a micro-batch every ``interval``."""
    return writer.trigger(processingTime=interval).start()


def events_writer(events: DataFrame, table_path: str, checkpoint: str) -> DataStreamWriter:
    """Stage streamed web events and append them to the Parquet table at ``table_path``."""
    return (
        stg_events(events)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def stream_ingest_events(
    spark: SparkSession, folder: str, table_path: str, checkpoint: str, file_glob: str = "web_events*.parquet"
) -> StreamingQuery:
    """Stage and append every web event that has arrived in ``folder``; resumes from ``checkpoint``."""
    events = read_stream(spark, folder, file_glob, EVENTS.spark_schema())
    return run_until_caught_up(events_writer(events, table_path, checkpoint))


#: Each batch writes partitions of its own, so a batch that is redone after a restart replaces them.
STORE_PARTITIONS = T.StructType([*MONTHS.fields, T.StructField("batch", T.LongType(), True)])
ARRIVALS = "path string, modificationTime timestamp, length bigint, content binary"


def arriving_files(spark: SparkSession, folder: str, file_glob: str, max_files_per_trigger: int = 64) -> DataFrame:
    """An unbounded stream of the paths of the files in ``folder``, in arrival order; their content is not read."""
    stream = spark.readStream.format("binaryFile").schema(ARRIVALS).option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.load(f"{folder.rstrip('/')}/{file_glob}").select("path")


def tables_by_type(spark: SparkSession, paths: list[str]) -> dict[str, DataFrame]:
    """Parquet files as one table for each set of column names and types, by a digest of that set."""
    kinds = run_all({path: (lambda path=path: spark.read.parquet(path).schema) for path in sorted(paths)})
    groups: dict[str, list[str]] = {}
    for path, schema in kinds.items():
        groups.setdefault(schema.json(), []).append(path)
    return {
        hashlib.sha256(kind.encode()).hexdigest()[:16]: spark.read.schema(kinds[group[0]]).parquet(*group)
        for kind, group in groups.items()
    }


def downloads_writer(files: DataFrame, store_path: str, quarantine_path: str, checkpoint: str) -> DataStreamWriter:
    """Validate the downloads in arriving ``files``; one stream fills the store and the quarantine.

    The quarantine is written only for batches in which rows failed, in a folder for each set of types.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        spark, passing, counts = batch.sparkSession, [], {}
        tables = tables_by_type(spark, [row.path for row in batch.collect()])
        for kind, rows in tables.items():
            counts[kind] = Observation()
            counted = rows.observe(counts[kind], failing_row_count(rows, FILE_DOWNLOADS).alias("failing"))
            passing.append(with_declared_columns(split_by_contract(counted, FILE_DOWNLOADS)[0]))
        if not passing:
            return
        stored = with_partitions(reduce(DataFrame.unionByName, passing)).withColumn("batch", F.lit(batch_id).cast("long"))
        partitioned_writer(stored, STORE_PARTITIONS).parquet(store_path)
        for kind, rows in tables.items():
            if counts[kind].get["failing"]:
                failing = split_by_contract(rows, FILE_DOWNLOADS)[1]
                failing.write.mode("overwrite").parquet(f"{quarantine_path}/{kind}/batch={batch_id}")

    return files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)


def stream_ingest_downloads(
    spark: SparkSession,
    folder: str,
    store_path: str,
    quarantine_path: str,
    checkpoint: str,
    file_glob: str = "file_downloads*.parquet",
) -> StreamingQuery:
    """Validate streamed downloads; append passing rows by month and quarantine the rest.

    ``files.read_partitioned`` reads the store, ``quarantined`` the failing rows.
    """
    return run_until_caught_up(downloads_writer(arriving_files(spark, folder, file_glob), store_path, quarantine_path, checkpoint))


def quarantined(spark: SparkSession, quarantine_path: str) -> list[DataFrame]:
    """The failing rows as delivered, with ``failing_paths`` and ``errors``: one table for each set of types."""
    return [spark.read.parquet(folder).drop("batch") for folder in folders_in(spark, quarantine_path)]


def daily_sums(lines: DataFrame, stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Revenue per order date of some order lines.

    Each line counts once per matching order row and product row, and lines whose order has no
    creation time drop out. Lines are added up per day and product before they meet the products, so
    a best seller is never gathered in one task.
    """
    orders = stg_orders.select("order_id", F.to_date("created_at").alias("date")).where("date is not null")
    priced = stg_order_items(lines).select("order_id", "product_id", F.col("sale_price").cast("double").alias("revenue"))
    by_product = priced.join(orders, "order_id").groupBy("date", "product_id").agg(F.sum("revenue").alias("revenue"))
    sold = by_product.join(stg_products.select("product_id"), "product_id")
    return sold.groupBy("date").agg(F.sum("revenue").alias("total_revenue"))


def revenue_writer(
    lines: DataFrame, stg_orders: DataFrame, stg_products: DataFrame, table_path: str, checkpoint: str
) -> DataStreamWriter:
    """Store each micro-batch's sums per day in a folder of its own under ``table_path``.

    A batch that is redone replaces its folder. The sums, at most one row per day and task before the
    last step, go to one file, so readers see all of a batch or nothing.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        sums = daily_sums(batch, stg_orders, stg_products)
        sums.coalesce(1).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)


def streamed_revenue(spark: SparkSession, table_path: str) -> DataFrame:
    """Current revenue per day: the sum over all stored batches."""
    sums = spark.read.schema("date date, total_revenue double, batch bigint").parquet(table_path)
    return sums.groupBy("date").agg(F.sum("total_revenue").alias("total_revenue"))


def stream_revenue_over_time(
    spark: SparkSession,
    folder: str,
    stg_orders: DataFrame,
    stg_products: DataFrame,
    table_path: str,
    checkpoint: str,
    file_glob: str = "order_items*.parquet",
) -> StreamingQuery:
    """Maintain per-day revenue of order lines arriving in ``folder``; resumes from ``checkpoint``.

    ``streamed_revenue`` reads the current totals.
    """
    lines = read_stream(spark, folder, file_glob, ORDER_ITEMS.spark_schema())
    return run_until_caught_up(revenue_writer(lines, stg_orders, stg_products, table_path, checkpoint))
