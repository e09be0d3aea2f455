"""Named queries over a folder of raw marketplace tables.

Each function takes a SparkSession and the folder holding the raw Parquet
tables (``order_headers.parquet``, ``customers.parquet`` and so on) and
returns the result as a DataFrame. Most return a lazy plan. Queries that rank
globally (RFM scores, the train/test split), train models or write job
outputs run those steps when called, and return a frame over their results.
Each call reads the tables as they are at that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.learning import features
from souk.marketplace import Marketplace
from souk.operators import approx, quality, quarantine
from souk.plans import analyses, dashboards, jobs, layout, star, warehouse
from souk.schemas import CLEAN_SCHEMAS, EXPECTED_SOURCES
from souk.session import job_dir
from souk.sources import files
from souk.sources.tables import read_raw_tables, tables_version

# The nine raw tables in the order the audit reports them.
RAW_TABLE_ORDER = ["order_headers", "customers", "order_items", "payments", "reviews",
                   "products", "product_categories", "sellers", "geolocation"]


def _m(spark: SparkSession, tables_dir: str) -> Marketplace:
    """The marketplace as the files of ``tables_dir`` are now; reads stay lazy and pruned."""
    return Marketplace(spark, tables_dir)


# ------------------------------------------------------------------ cleaning

def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _m(spark, tables_dir).customers


def clean_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _m(spark, tables_dir).sellers


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _m(spark, tables_dir).orders


def clean_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _m(spark, tables_dir).items


def clean_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _m(spark, tables_dir).payments


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _m(spark, tables_dir).reviews


def clean_product_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _m(spark, tables_dir).categories


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _m(spark, tables_dir).products


def clean_geolocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _m(spark, tables_dir).geolocation


# -------------------------------------------------------------- star schema

def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_customers(_m(spark, tables_dir).customers)


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_products(_m(spark, tables_dir).products)


def dim_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_sellers(_m(spark, tables_dir).sellers)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_date(_m(spark, tables_dir).orders)


def fact_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _m(spark, tables_dir).fact_items


def fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _m(spark, tables_dir).fact_orders


def fact_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _m(spark, tables_dir).fact_payments


def fact_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _m(spark, tables_dir).fact_reviews


# ---------------------------------------------------------------- analyses

def executive_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.executive_kpis(_m(spark, tables_dir).fact_orders)


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.monthly_revenue(_m(spark, tables_dir).sold_items)


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.category_performance(_m(spark, tables_dir).fact_items)


def top_product_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.top_product_categories(_m(spark, tables_dir).fact_items, 15)


def revenue_by_customer_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.revenue_by_customer_state(_m(spark, tables_dir).fact_orders)


def delivery_performance_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.delivery_performance_by_state(_m(spark, tables_dir).fact_orders)


def review_delay_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.review_delay_impact(_m(spark, tables_dir).fact_reviews)


def payment_type_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.payment_type_analysis(_m(spark, tables_dir).fact_payments)


def order_status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.order_status_distribution(_m(spark, tables_dir).orders)


def customer_frequency_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.customer_frequency_distribution(_m(spark, tables_dir).fact_orders)


def repeat_customer_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.repeat_customer_rate(_m(spark, tables_dir).fact_orders)


def low_review_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _m(spark, tables_dir)
    return analyses.low_review_categories(m.fact_items, m.fact_reviews, 100, 20)


def delivery_delay_by_product_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.delivery_delay_by_product_category(_m(spark, tables_dir).fact_items, 100, 20)


def seller_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.seller_performance(_m(spark, tables_dir).fact_items)


def weekly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.weekly_kpis(_m(spark, tables_dir).fact_orders)


def revenue_run_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.revenue_run_rate(_m(spark, tables_dir).fact_items)


def kpi_measures_by_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.kpi_measures(_m(spark, tables_dir).fact_orders,
                                   ["customer_state", "purchase_year_month"])


def kpi_measures_by_seller_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _m(spark, tables_dir)
    return dashboards.kpi_measures_by_seller_state(m.fact_orders, m.items, m.sellers)


def kpi_measures_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _m(spark, tables_dir)
    return dashboards.kpi_measures_by_category(m.fact_orders, m.items, m.products)


# --------------------------------------------------------------------- RFM


# ---------------------------------------------------------- low-review model

def order_payment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.order_payment_features(_m(spark, tables_dir).fact_payments)


def order_basket_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.order_basket_features(_m(spark, tables_dir).fact_items)


def low_review_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _m(spark, tables_dir)
    return features.low_review_dataset(m.fact_orders, m.items_with_category, m.payments)


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.label_balance(low_review_dataset(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = features.stratified_split(low_review_dataset(spark, tables_dir))
    return split.select("order_id", "is_low_review", "split")


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.impute_median(low_review_dataset(spark, tables_dir))


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.impute_mode(low_review_dataset(spark, tables_dir))


def _stored_model_table(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The model table, or some of its columns, written once for jobs that read it several times."""
    path = job_dir(spark, "model_table", fresh=True)
    low_review_dataset(spark, tables_dir).select(*(columns or ["*"])).write.parquet(path)
    return spark.read.parquet(path)


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.standard_scale(_stored_model_table(spark, tables_dir, features.NUMERIC_FEATURES))


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.one_hot_encode(_stored_model_table(spark, tables_dir, features.CATEGORICAL_FEATURES))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.assemble_features(_stored_model_table(spark, tables_dir))


#: Raised when the features or the settings of the models change, so that stored ones are not used again.
_MODEL_VERSION = 2
_MODEL_TABLES = ["order_headers", "customers", "order_items", "payments", "reviews", "products",
                 "product_categories", "sellers"]


# ------------------------------------------------------------ audits, files

def raw_data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, NULL cells and repeated rows of each of the nine raw tables, as they are stored."""
    raw = {n: spark.read.parquet(f"{tables_dir.rstrip('/')}/{n}.parquet") for n in RAW_TABLE_ORDER}
    return quality.data_quality_summary(raw)


def rejected_value_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw values that cleaning blanks or drops, set aside in the shared folder and counted."""
    return quarantine.quarantine_rejected_values(read_raw_tables(spark, tables_dir, list(quarantine.RULES)),
                                                 job_dir(spark, "rejected_values", fresh=True))


def raw_source_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence, rows, columns and column names of the nine expected raw inputs."""
    return quality.source_inventory(spark, tables_dir, EXPECTED_SOURCES)


def clean_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews written as a headed CSV folder and read back with the clean types."""
    out = job_dir(spark, "clean_csv_round_trip", fresh=True)
    reviews = _m(spark, tables_dir).reviews
    files.csv_sink(reviews.limit(0), out)  # the folder exists, and its contents are replaced
    files.csv_sink(reviews, out)
    return files.typed_reload(spark, out, CLEAN_SCHEMAS["reviews"])


# ------------------------------------------------------------- whole jobs

def clean_marketplace_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "clean_marketplace_tables", fresh=True)
    return warehouse.clean_marketplace_tables(spark, tables_dir, out)


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "warehouse_refresh", fresh=True)
    warehouse.clean_marketplace_tables(spark, tables_dir, f"{root}/clean")
    return warehouse.warehouse_refresh(spark, f"{root}/clean", "souk_warehouse",
                                       f"{root}/tables")


def dashboard_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a new session reads for the dashboard from a warehouse that this one refreshed."""
    root = job_dir(spark, "dashboard_import", fresh=True)
    warehouse.clean_marketplace_tables(spark, tables_dir, f"{root}/clean")
    warehouse.warehouse_build(spark, f"{root}/clean", "souk_dashboard", f"{root}/tables")
    imported = warehouse.dashboard_import(spark.newSession(), "souk_dashboard")
    return spark.createDataFrame(imported.collect(), imported.schema)


def warehouse_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "warehouse_layout", fresh=True)
    warehouse.clean_marketplace_tables(spark, tables_dir, f"{root}/clean")
    keyed = warehouse.warehouse_layout(spark, f"{root}/clean", "souk_layout", f"{root}/tables")
    facts = layout.clustered_facts(spark, f"{root}/clean", "souk_layout", f"{root}/facts")
    return keyed.unionByName(facts, allowMissingColumns=True)


def analysis_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.export_analyses(_m(spark, tables_dir),
                                     job_dir(spark, "analysis_export", fresh=True))


def rfm_segmentation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.rfm_segmentation_run(_m(spark, tables_dir),
                                          job_dir(spark, "rfm_segmentation_run", fresh=True))


# --------------------------------------------------------------- findings


# ---------------------------------------------------------- approximations

def approx_unique_customers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_unique_customers_by_state(_m(spark, tables_dir).fact_orders)


def approx_delivery_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_delivery_time_quantiles(_m(spark, tables_dir).fact_orders)


def approx_feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_medians(low_review_dataset(spark, tables_dir),
                                 features.NUMERIC_FEATURES)


# ------------------------------------------------------- service and places

def seller_delivery_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _m(spark, tables_dir)
    return dashboards.seller_delivery_performance(m.fact_items, m.fact_orders)


def geolocation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _m(spark, tables_dir)
    return dashboards.geolocation_coverage(m.customers, m.sellers, m.geolocation)


def delivery_distance_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _m(spark, tables_dir)
    return dashboards.delivery_distance_bands(m.fact_orders, m.orders, m.customers, m.items,
                                              m.sellers, m.geolocation)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.cohort_retention(_m(spark, tables_dir).fact_orders)


def seller_cohort_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.seller_cohort_growth(_m(spark, tables_dir).fact_items)


def category_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.category_seasonality(_m(spark, tables_dir).fact_items)


def installment_plan_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.installment_plan_distribution(_m(spark, tables_dir).fact_payments)


def freight_cost_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.freight_cost_by_route(_m(spark, tables_dir).fact_items)


def review_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.review_response_time(_m(spark, tables_dir).fact_reviews)


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.basket_size_distribution(_m(spark, tables_dir).fact_orders)


def order_approval_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.order_approval_lag(_m(spark, tables_dir).fact_orders)


def transit_route_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _m(spark, tables_dir)
    return dashboards.transit_route_performance(m.orders, m.customers, m.items, m.sellers)


# ------------------------------------------------------- money and complaints

def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _m(spark, tables_dir)
    return dashboards.payment_reconciliation(m.items, m.payments)


def low_review_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.low_review_terms(_m(spark, tables_dir).reviews)
