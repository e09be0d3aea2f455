"""Small raw tables built by the tests, written as Parquet into a scratch folder."""

from __future__ import annotations

import os

from souk.schemas import RAW_SCHEMAS


def write_raw_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write the nine raw tables (missing ones empty) and return the folder."""
    for name, schema in RAW_SCHEMAS.items():
        df = spark.createDataFrame(rows.get(name, []), schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def edge_case_rows() -> dict[str, list[tuple]]:
    """Five orders whose expected results are worked out by hand (all dates in 2018).

    o1 u1 delivered, o2 u1 ' Delivered ' (two reviews 1 and 4), o3 u2 with a
    zero-price and a negative-price item, o4 u3 with a junk delivery date and
    no items, o5 u4 cancelled. One order row and one item row are repeated.
    """
    orders = [
        ("o1", "c1", "delivered", "2018-01-01 23:00:00", None, None, "2018-01-09 12:00:00",
         "2018-01-10 00:00:00"),
        ("o2", "c2", " Delivered ", "2018-02-03 10:00:00", None, None, "2018-02-14 09:00:00",
         "2018-02-10 00:00:00"),
        ("o3", "c3", "delivered", "2018-02-05 08:00:00", None, None, "2018-02-12 23:00:00",
         "2018-02-12 00:00:00"),
        ("o4", "c4", "delivered", "2018-02-20 00:00:00", None, None, "bad",
         "2018-03-01 00:00:00"),
        ("o5", "c5", "canceled", "2018-03-10 00:00:00", None, None, None, "2018-03-20 00:00:00"),
    ]
    orders.append(orders[0])
    customers = [(f"c{i}", p, "01001", "Sao Paulo", "sp") for i, p in
                 [(1, "u1"), (2, "u1"), (3, "u2"), (4, "u3"), (5, "u4")]]
    items = [
        ("o1", 1, "pa", "s1", "2018-01-03 00:00:00", "100.00", "10.00"),
        ("o1", 2, "pb", "s1", "2018-01-03 00:00:00", "50.00", "5.00"),
        ("o2", 1, "pa", "s1", "2018-02-05 00:00:00", "20.00", "2.00"),
        ("o2", 2, "pa", "s1", "2018-02-05 00:00:00", "20.00", "2.00"),
        ("o3", 1, "pb", "s1", "2018-02-07 00:00:00", "0", "3.00"),
        ("o3", 2, "pb", "s1", "2018-02-07 00:00:00", "-1", "1.00"),
        ("o5", 1, "pa", "s1", "2018-03-12 00:00:00", "70.00", "7.00"),
    ]
    items.append(items[0])
    reviews = [
        ("r1", "o1", "5", None, None, "2018-01-10 00:00:00", "2018-01-11 00:00:00"),
        ("r2", "o2", "1", None, "atrasou", "2018-02-15 00:00:00", "2018-02-16 00:00:00"),
        ("r3", "o2", "4.0", None, None, "2018-02-15 00:00:00", "2018-02-16 00:00:00"),
        ("r4", "o4", "3", None, "   ", "2018-03-02 00:00:00", None),
        ("r5", "o5", "1", None, None, "2018-03-21 00:00:00", "2018-03-22 00:00:00"),
    ]
    products = [("pa", "cat_a", 10, 100, 1, 100.0, 10.0, 10.0, 10.0),
                ("pb", "cat_b", 10, 100, 1, 100.0, 10.0, 10.0, 10.0)]
    categories = [("cat_a", "a"), ("cat_b", "b")]
    sellers = [("s1", "01001", "Sao Paulo", "SP")]
    return {"order_headers": orders, "customers": customers, "order_items": items,
            "reviews": reviews, "products": products, "product_categories": categories,
            "sellers": sellers}
