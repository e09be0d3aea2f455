"""Warehouse jobs: clean-table build, star-schema refresh, table layout, exports.

Every job writes with overwrite semantics into folders it is given, so a rerun
after a stop at any point converges to the same outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.marketplace import Marketplace
from souk.operators.quality import data_quality_summary
from souk.plans import analyses, rfm
from souk.plans.views import VIEW_SQL
from souk.schemas import CLEAN_TABLES
from souk.session import job_dir
from souk.sources.files import csv_sink, union_all
from souk.sources.tables import read_clean_tables, stored_bytes


def clean_marketplace_tables(spark: SparkSession, raw_dir: str, clean_dir: str) -> DataFrame:
    """Read the nine raw tables, clean each, write nine clean tables, audit what was written.

    A missing raw table fails the job before anything is written. Each clean
    table replaces its earlier copy in ``clean_dir/<table>``.
    """
    m = Marketplace(spark, raw_dir)
    tables = m.clean_tables()
    for name in CLEAN_TABLES:
        tables[name].write.mode("overwrite").parquet(f"{clean_dir}/{name}")
    written = read_clean_tables(spark, clean_dir)
    return data_quality_summary({name: written[name] for name in CLEAN_TABLES})


#: Ranking people takes a distributed job, so this view reads rows stored at each refresh.
STORED_VIEW = "rfm_segments"
#: Views of the warehouse in dependency order.
WAREHOUSE_VIEWS = [*VIEW_SQL, STORED_VIEW]
#: What the sales dashboard imports from the warehouse.
DASHBOARD_IMPORTS = [
    "fact_orders", "fact_order_items", "fact_payments", "fact_reviews", "dim_customers", "dim_products", "dim_sellers",
    "dim_date", "executive_kpis", "monthly_revenue", "category_performance", "revenue_by_customer_state",
    "delivery_performance_by_state", "review_delay_impact", "customer_rfm_base"]


def warehouse_build(spark: SparkSession, clean_dir: str, namespace: str, location: str) -> None:
    """Load the nine clean tables into ``namespace`` and define the sixteen views there.

    Tables are stored at ``location/<table>``. The views are SQL over the tables, so every
    session on the catalog sees new rows at once; only ``rfm_segments`` keeps its rows, at
    ``location/views/rfm_segments``, until the next refresh. Only these tables and views are
    replaced: other objects of the namespace and the session's temporary views stay.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    clean = read_clean_tables(spark, clean_dir)
    for name in CLEAN_TABLES:
        (clean[name].write.mode("overwrite").format("parquet")
         .option("path", f"{location}/{name}").saveAsTable(f"{namespace}.{name}"))
    for name, statement in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {statement.format(ns=namespace)}")
    path = f"{location}/views/{STORED_VIEW}"
    base = spark.table(f"{namespace}.customer_rfm_base")
    rfm.rfm_segments(rfm.rfm_scores(base)).write.mode("overwrite").parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{STORED_VIEW} AS SELECT * FROM parquet.`{path}`")
    spark.catalog.refreshByPath(path)


def dashboard_import(session: SparkSession, namespace: str) -> DataFrame:
    """Rows and columns of the fifteen objects that the dashboard imports, as they are now.

    Any session on the catalog can import; it defines nothing, and its own temporary views of
    the same names do not matter. A session remembers the files of a table it has read, so those
    of the clean tables are looked up again.
    """
    for name in CLEAN_TABLES:
        session.catalog.refreshTable(f"{namespace}.{name}")
    frames = {name: session.table(f"{namespace}.{name}") for name in DASHBOARD_IMPORTS}
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("object_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))
        for name, df in frames.items()])


def warehouse_row_counts(spark: SparkSession, namespace: str) -> DataFrame:
    """Row count of each of the nine warehouse tables and sixteen views."""
    rows = [spark.table(f"{namespace}.{n}").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("object_name"), F.lit("table").alias("object_type"), "row_count")
        for n in CLEAN_TABLES]
    rows += [spark.table(f"{namespace}.{n}").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("object_name"), F.lit("view").alias("object_type"), "row_count")
        for n in WAREHOUSE_VIEWS]
    return union_all(rows)


def warehouse_refresh(spark: SparkSession, clean_dir: str, namespace: str,
                      location: str) -> DataFrame:
    """Full refresh: build the warehouse, then count every table and view.

    A rerun replaces the same objects and gives the same counts.
    """
    warehouse_build(spark, clean_dir, namespace, location)
    return warehouse_row_counts(spark, namespace)


ORDER_KEYED = ["order_items", "payments", "reviews"]
BUCKET_BYTES = 256 << 20


def bucket_count(spark: SparkSession, clean_dir: str) -> int:
    """Buckets of about ``BUCKET_BYTES`` for the largest order-keyed table, as a power of two."""
    largest = max(stored_bytes(spark, f"{clean_dir}/{t}") for t in ["orders", *ORDER_KEYED])
    return 1 << (largest // BUCKET_BYTES).bit_length()


def warehouse_layout(spark: SparkSession, clean_dir: str, namespace: str, location: str,
                     buckets: int | None = None) -> DataFrame:
    """Store orders by purchase month and order-keyed tables bucketed by order id.

    Orders are partitioned by ``purchase_year_month`` (month filters prune
    whole folders) and all four order-keyed tables are bucketed and sorted by
    order_id with the same bucket count, so joins on order_id read matching
    buckets without a shuffle. Rows are dealt by bucket before the write, so each
    month and bucket is one file. Without ``buckets`` their number follows the size of the
    tables. Returns one row per stored table: its layout and row count.
    """
    buckets = buckets or bucket_count(spark, clean_dir)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    clean = read_clean_tables(spark, clean_dir)
    (clean["orders"].repartition(buckets, "order_id").write.mode("overwrite").format("parquet")
     .partitionBy("purchase_year_month").bucketBy(buckets, "order_id").sortBy("order_id")
     .option("path", f"{location}/orders").saveAsTable(f"{namespace}.orders"))
    for name in ORDER_KEYED:
        (clean[name].repartition(buckets, "order_id").write.mode("overwrite").format("parquet")
         .bucketBy(buckets, "order_id").sortBy("order_id")
         .option("path", f"{location}/{name}").saveAsTable(f"{namespace}.{name}"))
    rows = []
    for name in ["orders", *ORDER_KEYED]:
        part = "purchase_year_month" if name == "orders" else None
        rows.append(spark.table(f"{namespace}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
                    .select(F.lit(name).alias("table_name"),
                            F.lit(part).cast("string").alias("partitioned_by"),
                            F.lit("order_id").alias("bucketed_by"),
                            F.lit(buckets).alias("buckets"), "row_count"))
    return union_all(rows)


#: What the exported analyses read of the facts that follow fact_orders.
EXPORT_COLUMNS = {
    "fact_order_items": [
        "order_id", "order_status", "order_purchase_timestamp", "purchase_year_month", "price", "freight_value",
        "item_total_value", "product_category_name_english", "is_delivered", "delivery_time_days",
        "delivery_delay_days", "is_late_delivery"],
    "fact_payments": ["order_id", "payment_type", "payment_value", "payment_installments"],
    "fact_reviews": ["review_id", "order_id", "review_score", "is_low_review", "is_high_review", "delivery_delay_days"],
}


def export_analyses(m: Marketplace, out_dir: str) -> DataFrame:
    """Run the thirteen named analyses, write each as a headed CSV folder, return a manifest.

    The facts are written to the shared folder first, so the raw tables are cleaned once and
    not for each analysis: fact_orders, then what is needed of the facts that follow it. Sorted results keep their order in the files: Spark writes a
    globally sorted frame as ordered part files.
    """
    spark, facts = m.spark, job_dir(m.spark, "export_facts", fresh=True)

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{facts}/{name}")
        return spark.read.parquet(f"{facts}/{name}")

    fo = stored("fact_orders", m.fact_orders)
    later = m.facts_after(fo)
    fi, fp, fr = (stored(name, later[name].select(*columns)) for name, columns in EXPORT_COLUMNS.items())
    results = {
        "executive_kpis": analyses.executive_kpis(fo),
        "monthly_revenue": analyses.monthly_revenue(fi),
        "top_product_categories": analyses.top_product_categories(fi, 15),
        "revenue_by_customer_state": analyses.revenue_by_customer_state(fo),
        "delivery_performance_by_state": analyses.delivery_performance_by_state(fo),
        "review_delay_impact": analyses.review_delay_impact(fr),
        "payment_type_analysis": analyses.payment_type_analysis(fp),
        "order_status_distribution": analyses.order_status_distribution(m.orders),
        "customer_frequency_distribution": analyses.customer_frequency_distribution(fo),
        "repeat_customer_rate": analyses.repeat_customer_rate(fo),
        "customer_rfm_base": rfm.customer_rfm_base(fo),
        "low_review_categories": analyses.low_review_categories(fi, fr, 100, 20),
        "delivery_delay_by_product_category":
            analyses.delivery_delay_by_product_category(fi, 100, 20),
    }
    rows = []
    for name, df in results.items():
        path = f"{out_dir}/{name}"
        csv_sink(df, path)
        written = spark.read.option("header", True).option("multiLine", True).csv(path)
        rows.append((name, written.count(), len(written.columns)))
    return spark.createDataFrame(rows, "result_name string, row_count bigint, column_count int")


def rfm_segmentation_run(m: Marketplace, out_dir: str) -> DataFrame:
    """Score and segment every person, write segments and summary, return the summary."""
    segments = rfm.rfm_segments(rfm.rfm_scores(rfm.customer_rfm_base(m.fact_orders)))
    segments.write.mode("overwrite").parquet(f"{out_dir}/customer_segments")
    stored = m.spark.read.parquet(f"{out_dir}/customer_segments")
    summary = rfm.rfm_segment_summary(stored)
    summary.write.mode("overwrite").parquet(f"{out_dir}/segment_summary")
    return rfm.rfm_segment_summary(stored)
