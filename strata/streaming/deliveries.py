"""Streaming jobs over delivered file lines.

The source is the table of delivered lines read as a file stream; each trigger picks up
newly arrived files. Parsing is the same projection as the batch ingestion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.rows import first_per_key
from strata.plans import silver
from strata.sources import landing as lines_mod
from strata.sources.specs import SALES_DETAILS
from strata.streaming.sinks import EPOCH, latest_per_key, read_epochs, write_epoch

SALES_FILES = "/sales_details_"


def landing_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                   files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines as a stream of the Parquet files, or folders of them, in ``folder`` that match ``pattern``."""
    schema = spark.read.parquet(f"{folder}/{pattern}").schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/{pattern}")


def _sales_lines(stream: DataFrame) -> DataFrame:
    return lines_mod.data_lines(stream.where(F.col("file_path").contains(SALES_FILES)))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------------- exactly-once ingest

INGEST_COLUMNS = ["file_path", "line_no", "batch_id"] + SALES_DETAILS.columns


def start_ingest_sales(stream: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Parse delivered sales lines into ``out/bronze`` and ``out/quarantine``."""
    bound = lines_mod.bind_extract(_sales_lines(stream), SALES_DETAILS)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            write_epoch(batch.where(F.col("reason").isNull()).select(*INGEST_COLUMNS),
                        f"{out}/bronze", epoch_id)
            write_epoch(lines_mod.rejected_lines(batch), f"{out}/quarantine", epoch_id)
        finally:
            batch.unpersist()

    writer = bound.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested_sales(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/bronze").select(*INGEST_COLUMNS)


# ------------------------------------------------------------------ re-sent lines

DEDUP_KEY = "line_text"


def start_resent_line_dedup(stream: DataFrame, out: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """First arrival and copy count of every distinct sales data line (state: one row
    per distinct text, kept in the checkpoint)."""
    lines = _sales_lines(stream).select(F.col("text").alias(DEDUP_KEY), "received_at",
                                        "line_id", "file_path")
    firsts = lines.groupBy(DEDUP_KEY).agg(
        F.min(F.struct("received_at", "line_id", "file_path")).alias("first"),
        F.count(F.lit(1)).alias("copies"))

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, f"{out}/changes", epoch_id)

    writer = (firsts.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_resent_line_dedup(spark: SparkSession, out: str) -> DataFrame:
    latest = latest_per_key(spark.read.parquet(f"{out}/changes"), [DEDUP_KEY])
    return latest.select(DEDUP_KEY, F.col("first.line_id").alias("first_line_id"),
                         F.col("first.file_path").alias("first_file_path"),
                         F.col("first.received_at").alias("first_received_at"), "copies")


# ---------------------------------------------------------------- monthly totals

def _first_arrivals(stream: DataFrame) -> DataFrame:
    """Sales data lines, each distinct text once (copies parse identically)."""
    return _sales_lines(stream).dropDuplicates(["text"])


def _clean_sales(lines: DataFrame) -> DataFrame:
    good = lines_mod.good_rows(lines_mod.bind_extract(lines, SALES_DETAILS), SALES_DETAILS,
                               keep_source=True)
    return silver.silver_sales(good, carry=["batch_id"]).where(
        F.col("sls_order_dt").isNotNull())


def start_monthly_sales(stream: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running monthly totals; a late line updates its own month whenever it arrives."""
    monthly = _clean_sales(_first_arrivals(stream)).groupBy(
        F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("sls_sales"), F.lit(0).cast("bigint")).alias("total_sales"))

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, f"{out}/changes", epoch_id)

    writer = (monthly.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_monthly_sales(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(f"{out}/changes"), ["month"]).select(
        "month", "lines", "total_sales")


# ------------------------------------------------------- monthly totals, late limit

def late_limits(batch_max: DataFrame, lateness_days: int) -> DataFrame:
    """Per delivery batch, the limit: latest order date of earlier batches minus the
    allowed lateness (NULL for the first batch). One row per batch: a window over the
    delivery calendar, not over lines."""
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return batch_max.select("batch_id", F.date_sub(F.max("max_date").over(w),
                                                   lateness_days).alias("limit"))


def start_monthly_sales_watermark(stream: DataFrame, out: str, checkpoint: str,
                                  lateness_days: int = 35,
                                  available_now: bool = True) -> StreamingQuery:
    """Monthly totals where a line older than its delivery's limit is dropped and
    counted.

    State carried between micro-batches: the texts already seen (``out/seen``, to keep
    only the first arrival of a re-sent line, chosen by arrival time and line id) and
    the latest order date of each delivery batch (``out/batch_max``). Per-month totals
    are appended partials, so no state is held for months behind the limit. Every
    output is written per epoch and read back only for earlier epochs, so a replayed
    micro-batch reproduces exactly what it wrote before.
    """
    spark = stream.sparkSession
    from pyspark.sql import types as T
    seen_schema = T.StructType([T.StructField("text", T.StringType()),
                                T.StructField(EPOCH, T.IntegerType())])
    max_schema = T.StructType([T.StructField("batch_id", T.IntegerType()),
                               T.StructField("max_date", T.DateType()),
                               T.StructField(EPOCH, T.IntegerType())])

    def sink(batch: DataFrame, epoch_id: int) -> None:
        seen = read_epochs(spark, f"{out}/seen", seen_schema).where(
            F.col(EPOCH) < epoch_id).select("text")
        earlier = read_epochs(spark, f"{out}/batch_max", max_schema).where(
            F.col(EPOCH) < epoch_id).select("batch_id", "max_date")
        firsts = first_per_key(batch, ["text"], [F.col("received_at").asc(),
                                                 F.col("line_id").asc()])
        fresh = firsts.join(seen, "text", "left_anti").persist()
        try:
            cleaned = _clean_sales(fresh)
            here = cleaned.groupBy("batch_id").agg(F.max("sls_order_dt").alias("max_date"))
            known = earlier.unionByName(here).groupBy("batch_id").agg(
                F.max("max_date").alias("max_date"))
            limits = F.broadcast(late_limits(known, lateness_days))
            flagged = cleaned.join(limits, "batch_id", "left").withColumn(
                "dropped", F.coalesce(F.col("sls_order_dt") < F.col("limit"), F.lit(False)))
            partial = flagged.groupBy(F.trunc("sls_order_dt", "month").alias("month")).agg(
                F.count_if(~F.col("dropped")).cast("bigint").alias("lines"),
                F.coalesce(F.sum(F.when(~F.col("dropped"), F.col("sls_sales"))),
                           F.lit(0).cast("bigint")).alias("total_sales"),
                F.count_if(F.col("dropped")).cast("bigint").alias("dropped"))
            write_epoch(partial, f"{out}/partials", epoch_id)
            write_epoch(here, f"{out}/batch_max", epoch_id)
            write_epoch(fresh.select("text"), f"{out}/seen", epoch_id)
        finally:
            fresh.unpersist()

    writer = (_sales_lines(stream).writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_monthly_sales_watermark(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/partials").groupBy("month").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("total_sales").cast("bigint").alias("total_sales"),
        F.sum("dropped").cast("bigint").alias("dropped"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    _run(query)

