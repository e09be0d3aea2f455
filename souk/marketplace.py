"""The marketplace model over one folder of raw tables.

``Marketplace`` reads the raw tables by name, cleans them and builds the star
schema lazily: every property is a DataFrame plan, nothing runs until an
action. Query functions in ``souk.queries`` start from here.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from souk.operators import cleaning
from souk.plans import star
from souk.sources.tables import read_clean_tables, read_raw


class Marketplace:
    """Clean tables and facts of one folder of raw extracts.

    With ``cache`` the nine clean tables are persisted (memory, spilling to
    disk) the first time an action reads them, so a session that runs many
    reports cleans the raw data once. Lost cached blocks are recomputed from
    the raw files.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, cache: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir
        self.cache = cache
        self._persisted: list[DataFrame] = []

    @classmethod
    def from_clean(cls, spark: SparkSession, clean_dir: str) -> "Marketplace":
        """A marketplace over clean tables already written by the cleaning job.

        This is the way to run many reports at scale: the raw data is cleaned
        once, and every report reads typed Parquet, where filters (status,
        month) and column pruning reach the scan.
        """
        m = cls(spark, clean_dir)
        clean = read_clean_tables(spark, clean_dir)
        names = {"customers": "customers", "sellers": "sellers", "orders": "orders",
                 "order_items": "items", "payments": "payments", "reviews": "reviews",
                 "product_categories": "categories", "products": "products",
                 "geolocation": "geolocation"}
        for table, attr in names.items():
            m.__dict__[attr] = clean[table]
        return m

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, name)

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.cache:
            return df
        self._persisted.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def release(self) -> None:
        """Drop the cached clean tables."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    @cached_property
    def customers(self) -> DataFrame:
        return self._keep(cleaning.clean_customers(self.raw("customers")))

    @cached_property
    def sellers(self) -> DataFrame:
        return self._keep(cleaning.clean_sellers(self.raw("sellers")))

    @cached_property
    def orders(self) -> DataFrame:
        return self._keep(cleaning.clean_orders(self.raw("order_headers")))

    @cached_property
    def items(self) -> DataFrame:
        return self._keep(cleaning.clean_order_items(self.raw("order_items")))

    @cached_property
    def payments(self) -> DataFrame:
        return self._keep(cleaning.clean_payments(self.raw("payments")))

    @cached_property
    def reviews(self) -> DataFrame:
        return self._keep(cleaning.clean_reviews(self.raw("reviews")))

    @cached_property
    def categories(self) -> DataFrame:
        return self._keep(cleaning.clean_product_categories(self.raw("product_categories")))

    @cached_property
    def products(self) -> DataFrame:
        return self._keep(cleaning.clean_products(self.raw("products"), self.categories))

    @cached_property
    def geolocation(self) -> DataFrame:
        return self._keep(cleaning.clean_geolocation(self.raw("geolocation")))

    def clean_tables(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "sellers": self.sellers, "orders": self.orders,
                "order_items": self.items, "payments": self.payments, "reviews": self.reviews,
                "product_categories": self.categories, "products": self.products,
                "geolocation": self.geolocation}

    def facts_after(self, fact_orders: DataFrame) -> dict[str, DataFrame]:
        """The other facts, with the columns of orders and customers taken from stored rows of ``fact_orders``."""
        return {"fact_order_items": star.fact_order_items(self.items, fact_orders, None, self.products, self.sellers),
                "fact_payments": star.fact_payments(self.payments, fact_orders, None),
                "fact_reviews": star.fact_reviews(self.reviews, fact_orders, None)}

    @cached_property
    def fact_orders(self) -> DataFrame:
        return star.fact_orders(self.orders, self.customers, self.items, self.reviews)

    @cached_property
    def sold_items(self) -> DataFrame:
        """Items with their orders and customers only, for reports without products or sellers."""
        return star.items_with_orders(self.items, self.orders, self.customers)

    @cached_property
    def items_with_category(self) -> DataFrame:
        """Items with their products only, for features of single orders."""
        return star.items_with_category(self.items, self.products, self.sellers)

    @cached_property
    def fact_items(self) -> DataFrame:
        return star.fact_order_items(self.items, self.orders, self.customers, self.products,
                                     self.sellers)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return star.fact_payments(self.payments, self.orders, self.customers)

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return star.fact_reviews(self.reviews, self.orders, self.customers)
