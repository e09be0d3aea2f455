"""Incremental versions of the analyses for raw rows that arrive as files over time.

Each job reads one raw table as a file stream and the other tables whole.
Exact repeats are removed by a stateful ``dropDuplicates`` over a digest of
each raw row with no watermark, so copies count once however far apart they
arrive, and rows arriving weeks late still count. Aggregates are stateful
streaming aggregations in complete mode; each micro-batch replaces a small
snapshot folder. Distinct counts, which a streaming aggregation cannot
compute, come from a second query that deduplicates the (group, order id)
pairs and counts them. Progress, state and the file log live in the
checkpoint folder, so a stop and restart resumes without losing or double
counting rows. State is kept in RocksDB when the session is configured for
it (see ``souk.session``), so it can exceed executor memory.

``run_*`` functions process what has arrived (trigger ``availableNow``) and
return; ``*_result`` functions read the current answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.measures import mean_money, mean_of_integers, money_double
from souk.marketplace import Marketplace
from souk.operators import cleaning
from souk.operators.totals import attach_totals
from souk.plans import analyses, star
from souk.schemas import RAW_SCHEMAS


def file_stream(spark: SparkSession, source_dir: str, table: str,
                files_per_batch: int = 1000) -> DataFrame:
    """A raw table read as a stream of Parquet files landing in ``source_dir``."""
    return (spark.readStream.schema(RAW_SCHEMAS[table])
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", True).parquet(source_dir)
            .select(*RAW_SCHEMAS[table].fieldNames()))


def _snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def _use_disk_backed_state(spark: SparkSession) -> None:
    """Keep deduplication state in RocksDB unless the session chose a provider.

    Without a watermark the state holds every distinct row ever seen, which
    outgrows executor memory at scale.
    """
    current = spark.conf.get(_STATE_PROVIDER, None)
    if current in (None, "", _DEFAULT_PROVIDER):
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)


def _run(df: DataFrame, out_dir: str, name: str) -> None:
    _use_disk_backed_state(df.sparkSession)
    query = (df.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(
        f"{out_dir}/{name}")).option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
        .trigger(availableNow=True).start())
    query.awaitTermination()


def _static(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a static side once per run and read it back, so micro-batches do not recompute it."""
    path = f"{out_dir}/_static/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _snapshot(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/{name}")


# ------------------------------------------------------------- order KPIs

def run_order_stream_kpis(spark: SparkSession, source_dir: str, tables_dir: str,
                          out_dir: str,
                          files_per_batch: int = 1000) -> None:
    """Keep the headline delivered-order KPIs current as order header files arrive."""
    m = Marketplace(spark, tables_dir)
    customers = _static(m.customers.select("customer_id", "customer_unique_id"),
                        out_dir, "customers")
    totals = _static(star.order_item_totals(m.items), out_dir, "item_totals")
    reviews = _static(star.order_review_summary(m.reviews), out_dir, "review_summary")
    raw = file_stream(spark, source_dir, "order_headers", files_per_batch)
    rows = analyses.delivered(cleaning.clean_orders(raw))
    facts = (rows.join(totals, "order_id", "left").join(reviews, "order_id", "left")
             .join(customers, "customer_id", "left"))
    sums = facts.agg(
        F.sum(F.coalesce("total_revenue", F.lit(0))).alias("_revenue"),
        F.sum(F.coalesce("total_freight", F.lit(0))).alias("_freight"),
        F.sum(F.coalesce("total_order_value", F.lit(0))).alias("_gmv"),
        F.sum("review_score").alias("_score_sum"), F.count("review_score").alias("_score_n"),
        F.count(F.lit(1)).alias("_rows"), F.sum("is_late_delivery").alias("_late"),
        F.sum("is_on_time_delivery").alias("_on_time"), F.sum("is_low_review").alias("_low"),
        F.count("is_low_review").alias("_low_n"))
    _run(sums, out_dir, "sums")
    order_ids = analyses.delivered(cleaning.clean_order_rows(raw)).select("order_id")
    _run(order_ids.dropDuplicates(["order_id"]).agg(F.count(F.lit(1)).alias("_orders")),
         out_dir, "orders")


def order_stream_kpis_result(spark: SparkSession, out_dir: str) -> DataFrame:
    sums = _snapshot(spark, out_dir, "sums")
    orders = _snapshot(spark, out_dir, "orders")
    joined = attach_totals(sums, orders).withColumn("_score", F.col("_score_sum") / F.col("_score_n"))
    return joined.select(*analyses.kpi_columns())


# ------------------------------------------------------- review delay impact

def run_review_stream_delay_impact(spark: SparkSession, source_dir: str, tables_dir: str,
                                   out_dir: str,
                                   files_per_batch: int = 1000) -> None:
    """Keep review volume and scores per delay bucket current as review files arrive."""
    m = Marketplace(spark, tables_dir)
    orders = _static(m.orders, out_dir, "orders")
    customers = _static(m.customers, out_dir, "customers")
    reviews = cleaning.clean_reviews(file_stream(spark, source_dir, "reviews", files_per_batch))
    facts = star.fact_reviews(reviews, orders, customers)
    agg = (facts.withColumn("delay_bucket", analyses.delay_bucket(F.col("delivery_delay_days")))
           .groupBy("delay_bucket").agg(*analyses.review_delay_aggregates()))
    _run(agg, out_dir, "buckets")


def review_stream_delay_impact_result(spark: SparkSession, out_dir: str) -> DataFrame:
    agg = _snapshot(spark, out_dir, "buckets")
    return agg.select("delay_bucket", *analyses.review_delay_columns()).orderBy(
        F.desc_nulls_last("average_review_score"), "delay_bucket")


# ------------------------------------------------------- payment type totals

def run_payment_stream_type_totals(spark: SparkSession, source_dir: str, tables_dir: str,
                                   out_dir: str,
                                   files_per_batch: int = 1000) -> None:
    """Keep payment totals per type current as payment files arrive."""
    m = Marketplace(spark, tables_dir)
    orders = _static(m.orders, out_dir, "orders")
    customers = _static(m.customers, out_dir, "customers")
    raw = file_stream(spark, source_dir, "payments", files_per_batch)
    facts = star.fact_payments(cleaning.clean_payments(raw), orders, customers)
    sums = facts.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("payment_value").alias("_value"),
        F.sum("payment_installments").alias("_inst"),
        F.count("payment_installments").alias("_inst_n"))
    _run(sums, out_dir, "sums")
    pairs = cleaning.clean_payment_rows(raw).select("payment_type", "order_id")
    _run(pairs.dropDuplicates(["payment_type", "order_id"]).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("_orders")), out_dir, "orders")


def payment_stream_type_totals_result(spark: SparkSession, out_dir: str) -> DataFrame:
    sums = _snapshot(spark, out_dir, "sums")
    orders = _snapshot(spark, out_dir, "orders")
    joined = sums.join(orders, sums["payment_type"].eqNullSafe(orders["payment_type"]), "left")
    return joined.select(
        sums["payment_type"], F.col("_orders").cast("bigint").alias("total_orders"),
        F.col("_rows").cast("bigint").alias("total_payment_records"),
        money_double("_value").alias("total_payment_value"),
        mean_money(F.col("_value"), F.col("_rows")).alias("average_payment_value"),
        mean_of_integers(F.col("_inst"), F.col("_inst_n")).alias("average_installments"),
    ).orderBy(F.desc_nulls_last("total_payment_value"), F.asc_nulls_last("payment_type"))


# ---------------------------------------------------------- monthly revenue

def run_item_stream_monthly_revenue(spark: SparkSession, source_dir: str, tables_dir: str,
                                    out_dir: str,
                                    files_per_batch: int = 1000) -> None:
    """Keep delivered revenue per purchase month current as item files arrive."""
    m = Marketplace(spark, tables_dir)
    orders = _static(m.orders, out_dir, "orders")
    customers = _static(m.customers, out_dir, "customers")
    products = _static(m.products, out_dir, "products")
    sellers = _static(m.sellers, out_dir, "sellers")
    raw = file_stream(spark, source_dir, "order_items", files_per_batch)
    facts = analyses.delivered(star.fact_order_items(cleaning.clean_order_items(raw), orders,
                                                     customers, products, sellers))
    sums = facts.groupBy("purchase_year_month").agg(
        F.min(F.to_date("order_purchase_timestamp")).alias("month_start_date"),
        F.sum("price").alias("_revenue"), F.sum("freight_value").alias("_freight"),
        F.sum("item_total_value").alias("_gmv"))
    _run(sums, out_dir, "sums")
    pairs = analyses.delivered(cleaning.clean_item_rows(raw).join(orders, "order_id", "left"))
    _run(pairs.select("purchase_year_month", "order_id")
         .dropDuplicates(["purchase_year_month", "order_id"])
         .groupBy("purchase_year_month").agg(F.count(F.lit(1)).alias("_orders")),
         out_dir, "orders")


def item_stream_monthly_revenue_result(spark: SparkSession, out_dir: str) -> DataFrame:
    sums = _snapshot(spark, out_dir, "sums")
    orders = _snapshot(spark, out_dir, "orders")
    joined = sums.join(orders, sums["purchase_year_month"].eqNullSafe(
        orders["purchase_year_month"]), "left")
    return joined.select(
        sums["purchase_year_month"], "month_start_date",
        F.col("_orders").cast("bigint").alias("total_orders"),
        money_double("_revenue").alias("total_revenue"),
        money_double("_freight").alias("total_freight"), money_double("_gmv").alias("gmv"),
        mean_money(F.col("_revenue"), F.col("_orders")).alias("average_order_value"),
    ).orderBy("purchase_year_month")


# ------------------------------------------------------ daily status counts

def run_daily_order_status_stream(spark: SparkSession, source_dir: str, out_dir: str,
                                  files_per_batch: int = 1000) -> None:
    """Count order rows per purchase day and cleaned status as order header files arrive."""
    rows = cleaning.clean_orders(file_stream(spark, source_dir, "order_headers", files_per_batch))
    counts = rows.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"),
                          "order_status").agg(F.count(F.lit(1)).alias("order_rows"))
    _run(counts, out_dir, "counts")


def daily_order_status_stream_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return _snapshot(spark, out_dir, "counts").orderBy(
        F.asc_nulls_last("purchase_date"), F.asc_nulls_last("order_status"))
