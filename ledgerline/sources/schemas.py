"""Declared schemas of the retail tables, and the shop's table rules.

Reading with a declared schema (instead of trusting whatever a file says)
makes a drifted extract fail at the scan rather than deep inside a job, and
lets Spark skip schema discovery on large folders.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DBL = T.DoubleType()
DATE = T.DateType()
BOOL = T.BooleanType()
PRICE = T.DecimalType(10, 2)
TOTAL = T.DecimalType(12, 2)
PCT = T.DecimalType(5, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATALOG_RAW = _struct(
    ("product_id", LONG),
    ("title", STR),
    ("category", STR),
    ("initial_price", DBL),
    ("discount", DBL),
    ("final_price", DBL),
    ("rating", DBL),
    ("what_customers_said", STR),
    ("seller_information", STR),
    ("variations", STR),
    ("seller_name", STR),
    ("videos", STR),
    ("currency", STR),
)

SHOP_CUSTOMERS = _struct(
    ("customer_id", LONG),
    ("first_name", STR),
    ("last_name", STR),
    ("email", STR),
    ("city", STR),
    ("state", STR),
    ("join_date", DATE),
    ("is_premium", BOOL),
)

SHOP_PRODUCTS = _struct(
    ("product_id", LONG),
    ("product_name", STR),
    ("category", STR),
    ("brand", STR),
    ("unit_price", PRICE),
    ("stock_qty", INT),
)

SHOP_ORDERS = _struct(
    ("order_id", LONG),
    ("customer_id", LONG),
    ("order_date", DATE),
    ("status", STR),
    ("total_amount", TOTAL),
)

SHOP_ORDER_ITEMS = _struct(
    ("item_id", LONG),
    ("order_id", LONG),
    ("product_id", LONG),
    ("quantity", INT),
    ("unit_price", PRICE),
    ("discount_pct", PCT),
)

ORDER_REQUESTS = _struct(("batch_id", LONG), *[(f.name, f.dataType) for f in SHOP_ORDERS.fields])
REQUEST_ITEMS = _struct(("batch_id", LONG), *[(f.name, f.dataType) for f in SHOP_ORDER_ITEMS.fields])
CUSTOMER_SIGNUPS = _struct(("batch_id", LONG), *[(f.name, f.dataType) for f in SHOP_CUSTOMERS.fields])
PRODUCT_SUBMISSIONS = _struct(("batch_id", LONG), *[(f.name, f.dataType) for f in SHOP_PRODUCTS.fields])

STOCK_ADJUSTMENTS = _struct(
    ("adjustment_id", LONG),
    ("product_id", LONG),
    ("quantity", INT),
    ("adjusted_at", T.TimestampType()),
    ("reason", STR),
)

SALES_RAW = _struct(
    ("row_id", LONG),
    ("order_id", STR),
    ("order_date", STR),
    ("ship_date", STR),
    ("ship_mode", STR),
    ("customer_id", STR),
    ("customer_name", STR),
    ("segment", STR),
    ("country", STR),
    ("city", STR),
    ("state", STR),
    ("postal_code", STR),
    ("region", STR),
    ("product_id", STR),
    ("category", STR),
    ("sub_category", STR),
    ("product_name", STR),
    ("sales", DBL),
    ("quantity", LONG),
    ("discount", DBL),
    ("profit", DBL),
)

TABLES: dict[str, T.StructType] = {
    "catalog_raw": CATALOG_RAW,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_products": SHOP_PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "shop_order_items": SHOP_ORDER_ITEMS,
    "order_requests": ORDER_REQUESTS,
    "request_items": REQUEST_ITEMS,
    "customer_signups": CUSTOMER_SIGNUPS,
    "product_submissions": PRODUCT_SUBMISSIONS,
    "stock_adjustments": STOCK_ADJUSTMENTS,
    "sales_raw": SALES_RAW,
}


# ---------------------------------------------------------------------------
# Shop table rules: what the shop database declares for each table.
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class TableSpec:
    """Keys, required columns, text lengths, value rules and defaults of a table.

    ``rules`` maps a rule name to a SQL boolean expression; a row fails a rule
    only when the expression is FALSE (NULL passes, as in SQL CHECK).
    ``references`` maps a child column to (parent table, parent key, rule name).
    """

    name: str
    schema: T.StructType
    key: str
    nullable: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    rules: dict[str, str] = field(default_factory=dict)
    references: dict[str, tuple[str, str, str]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    unique_ci: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name not in self.nullable]


# Allowed order statuses, as declared by the shop database.
ORDER_STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")

CUSTOMERS_SPEC = TableSpec(
    name="shop_customers",
    schema=SHOP_CUSTOMERS,
    key="customer_id",
    nullable=("is_premium",),
    lengths={"first_name": 50, "last_name": 50, "email": 100, "city": 50, "state": 50},
    defaults={"is_premium": False},
    unique_ci=("email",),
)

PRODUCTS_SPEC = TableSpec(
    name="shop_products",
    schema=SHOP_PRODUCTS,
    key="product_id",
    lengths={"product_name": 100, "category": 50, "brand": 50},
    rules={
        "unit_price_positive": "unit_price > 0",
        "stock_non_negative": "stock_qty >= 0",
    },
    defaults={"stock_qty": 0},
)

ORDERS_SPEC = TableSpec(
    name="shop_orders",
    schema=SHOP_ORDERS,
    key="order_id",
    lengths={"status": 20},
    rules={
        "status_allowed": "status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')",
        "total_non_negative": "total_amount >= 0",
    },
    references={"customer_id": ("shop_customers", "customer_id", "fk_customer")},
    defaults={"status": "Pending"},
)

ORDER_ITEMS_SPEC = TableSpec(
    name="shop_order_items",
    schema=SHOP_ORDER_ITEMS,
    key="item_id",
    nullable=("discount_pct",),
    rules={
        "quantity_positive": "quantity > 0",
        "unit_price_positive": "unit_price > 0",
        "discount_range": "discount_pct BETWEEN 0 AND 100",
    },
    references={
        "order_id": ("shop_orders", "order_id", "fk_order"),
        "product_id": ("shop_products", "product_id", "fk_product"),
    },
    defaults={"discount_pct": 0},
)

SHOP_SPECS: dict[str, TableSpec] = {
    s.name: s for s in (CUSTOMERS_SPEC, PRODUCTS_SPEC, ORDERS_SPEC, ORDER_ITEMS_SPEC)
}


# ---------------------------------------------------------------------------
# Tables split out of the sales extract.
# ---------------------------------------------------------------------------

SALES_CUSTOMERS = _struct(
    ("customer_id", STR),
    ("customer_name", STR),
    ("segment", STR),
    ("country", STR),
    ("city", STR),
    ("state", STR),
    ("postal_code", INT),
    ("region", STR),
)

SALES_ORDERS = _struct(
    ("id", LONG),
    ("order_id", STR),
    ("order_date", DATE),
    ("ship_date", DATE),
    ("ship_mode", STR),
    ("customer_id", STR),
    ("product_id", STR),
    ("sales", DBL),
    ("quantity", INT),
    ("discount", DBL),
    ("profit", DBL),
)

SALES_PRODUCTS = _struct(
    ("product_id", STR),
    ("product_name", STR),
    ("category", STR),
    ("sub_category", STR),
)
