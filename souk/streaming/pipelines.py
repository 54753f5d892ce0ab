"""Structured Streaming jobs over arriving report files.

Every job reads report files as a file stream and applies each micro-batch
with ``foreachBatch``. Day-keyed tables (sales, spend, the mart, the trend)
are laid out per report day and each batch rewrites only the days it
touches, so a batch costs what it carries rather than the whole table. The
stream checkpoint records which files were consumed; since a re-applied
batch merges into rows that already hold it and writes the same result, a
stop, crash or replay is harmless.

Late files are never dropped: instead of a watermark, each batch re-derives
the days it touches from the upserted tables (a restated day replaces the old
figures rather than adding to them).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.upsert import BatchedTable, in_folders
from souk.plans import ingest, marts, validation
from souk.sources.tables import SCHEMAS


def table_files(base: str, name: str) -> str:
    """Stream path that matches exactly the file ``<base>/<name>.parquet``.

    (A file stream source watches a folder or glob; the bracket keeps the glob
    from matching any other table.)
    """
    return f"{base.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_until_caught_up(df: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
             .foreachBatch(handler).trigger(availableNow=True).start())
    query.awaitTermination()


# ------------------------------------------------------------------ sales ingest

def sales_ingest(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Upsert arriving channel-A daily report lines into the sales table.

    Returns the sales table after everything available has been applied.
    """
    table = BatchedTable(spark, f"{root}/sales", ingest.KEYS["sales"], day="date")

    def apply(batch: DataFrame, epoch: int) -> None:
        table.upsert(epoch, ingest.clean_asin_daily(batch, keep_seq=True))

    run_until_caught_up(read_stream(spark, source, "asin_daily", max_files), apply,
                        f"{root}/_checkpoints/sales", "sales_ingest")
    lines = spark.createDataFrame([], SCHEMAS["asin_daily"])
    return table.read(ingest.clean_asin_daily(lines, keep_seq=True).schema).drop("row_seq")


# ------------------------------------------------------------------ mart refresh

def _as_lines(df: DataFrame, kind: str) -> DataFrame:
    return df.withColumn("kind", F.lit(kind))


def mart_refresh(spark: SparkSession, sales_source: str, spend_source: str, static_base: str,
                 root: str, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Keep channel-A mart and its daily trend current as sales and spend files arrive.

    Each micro-batch stores the lines it carries, then recomputes the mart
    and trend only for the report days those lines touch and overwrites just
    those date partitions. Returns (mart, trend) after all available input.
    """
    mart_path, trend_path = f"{root}/mart_a", f"{root}/trend_a"
    listing = spark.read.schema(SCHEMAS["listing_reports"]).parquet(
        f"{static_base.rstrip('/')}/listing_reports.parquet")
    category = ingest.clean_category_map(listing)
    price = ingest.clean_price_list(listing)
    sales_log = BatchedTable(spark, f"{root}/sales", ingest.KEYS["sales"], day="date")
    spend_log = BatchedTable(spark, f"{root}/spend", ingest.KEYS["spend"], day="date")
    stream = _as_lines(read_stream(spark, sales_source, "asin_daily", max_files), "sales") \
        .unionByName(_as_lines(read_stream(spark, spend_source, "asin_ad_spend", max_files), "spend"),
                     allowMissingColumns=True)
    sales_cols = [f.name for f in SCHEMAS["asin_daily"].fields]
    spend_cols = [f.name for f in SCHEMAS["asin_ad_spend"].fields]

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        new_sales = ingest.clean_asin_daily(batch.where(F.col("kind") == "sales").select(*sales_cols),
                                            keep_seq=True)
        new_spend = ingest.clean_asin_ad_spend(
            batch.where(F.col("kind") == "spend").select(*spend_cols), keep_seq=True)
        sales_log.upsert(epoch, new_sales)
        spend_log.upsert(epoch, new_spend)
        # the report days of one batch are few; as literals they prune the folders that are read
        days = sorted({*sales_log.days(epoch), *spend_log.days(epoch)})
        mart = marts.build_mart_a(sales_log.read(new_sales.schema, epoch, days).drop("row_seq"),
                                  spend_log.read(new_spend.schema, epoch, days).drop("row_seq"), category, price)
        in_folders(mart, ["date"]).option("partitionOverwriteMode", "dynamic").parquet(mart_path)
        fresh = spark.read.schema(mart.schema).parquet(mart_path).where(F.col("date").isin(days))
        trend = fresh.groupBy("date").agg(
            F.sum("revenue").alias("revenue"), F.sum("total_spend").alias("spend"),
            F.sum("pageviews").alias("pageviews"), F.sum("orders").alias("orders"))
        (trend.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(trend_path))
        batch.unpersist()

    run_until_caught_up(stream, apply, f"{root}/_checkpoints/mart", "mart_refresh")
    return spark.read.parquet(mart_path), spark.read.parquet(trend_path)


# ------------------------------------------------------------------ quarantine

def order_line_quarantine(spark: SparkSession, source: str, static_base: str, root: str,
                          as_of=None, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate arriving order lines; clean lines to ``accepted``, failures to ``quarantine``.

    Returns (accepted lines, quarantine error rows) after all available input. Both tables hold
    each line once: a line that an earlier batch stored is left out when it arrives again.
    """
    base = static_base.rstrip("/")

    def static(name):
        return spark.read.schema(SCHEMAS[name]).parquet(f"{base}/{name}.parquet")

    masters = validation.Masters(static("fc_directory"), static("pin_directory"),
                                 static("assortment"))
    accepted_path, quarantine_path = f"{root}/accepted", f"{root}/quarantine"

    def seen(path: str, line_id: str, epoch: int, first: int, last: int) -> DataFrame:
        """Lines that batches before this one stored; the range of ids spares reading most files."""
        stored = spark.read.schema(f"`{line_id}` bigint, batch bigint").parquet(path)
        return stored.where((F.col("batch") < epoch) & F.col(line_id).between(first, last)).select(F.col(line_id).alias("row_seq"))

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = batch.dropDuplicates(["row_seq"]).persist()
        first, last = batch.agg(F.min("row_seq"), F.max("row_seq")).first()
        new = batch
        if epoch and first is not None:
            new = batch.join(seen(accepted_path, "row_seq", epoch, first, last).union(seen(quarantine_path, "row", epoch, first, last)), "row_seq", "left_anti")
        errors = validation.validate_order_lines(new, masters, as_of).persist()
        errors.write.mode("overwrite").parquet(f"{quarantine_path}/batch={epoch}")
        clean = new.join(errors.select(F.col("row").alias("row_seq")).distinct(), "row_seq", "left_anti")
        clean.write.mode("overwrite").parquet(f"{accepted_path}/batch={epoch}")
        errors.unpersist()
        batch.unpersist()

    run_until_caught_up(read_stream(spark, source, "shipped_orders", max_files), apply,
                        f"{root}/_checkpoints/quarantine", "order_line_quarantine")
    return spark.read.parquet(accepted_path).drop("batch"), spark.read.parquet(quarantine_path).drop("batch")
