"""Small tables built in tests, and a small shop made up for them."""

from orderlens.sources.tables import tables_from_rows

SEED_CUSTOMERS = [
    (11, "Ada", "Bergen", "VL", "2023-12-01"),
    (12, "Bo", None, None, None),
    (13, "Cy", "Turku", "VS", "2024-02-10"),
    (14, "Di", "Turku", None, "2024-03-30"),
    (15, "Eve", None, None, "2024-04-01"),
]
SEED_PRODUCTS = [(1, "Lamp", "Home", 20.50), (2, "Rug", "Home", 80), (3, "Spade", "Garden", 15.25), (4, "Hose", "Garden", 31)]
SEED_ORDERS = [
    (501, 11, "2024-01-05"),
    (502, 12, "2024-01-20"),
    (503, 13, "2024-02-11"),
    (504, 12, "2024-02-28"),
    (505, 14, "2024-04-02"),
    (506, 12, "2024-04-09"),
]
SEED_ITEMS = [
    (1, 501, 1, 2),
    (2, 502, 2, 1),
    (3, 502, 3, 4),
    (4, 503, 4, 2),
    (5, 504, 1, 1),
    (6, 505, 3, 2),
    (7, 505, 4, 1),
    (8, 506, 2, 2),
    (9, 506, 1, 3),
]


def typed(rows, date_cols=(), money_cols=()):
    import datetime
    from decimal import Decimal

    out = []
    for r in rows:
        r = list(r)
        for i in date_cols:
            r[i] = None if r[i] is None else datetime.date.fromisoformat(r[i])
        for i in money_cols:
            r[i] = None if r[i] is None else Decimal(str(r[i]))
        out.append(tuple(r))
    return out


def make_tables(spark, customers=(), products=(), orders=(), items=()):
    return tables_from_rows(
        spark,
        customers=typed(customers, date_cols=(4,)),
        products=typed(products, money_cols=(3,)),
        orders=typed(orders, date_cols=(2,)),
        order_items=list(items),
    )
