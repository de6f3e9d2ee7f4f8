"""Declared schema of the order tables: types, lengths, defaults, keys and delete rules.

The rules are data, so the integrity and delete jobs work from these specs
rather than from per-table code.  Parquet and Spark file tables enforce none
of them, which is why the checks in ``tillroll.operators.integrity`` exist.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
# Largest absolute value a numeric(10,2) column holds.
MONEY_MAX = "99999999.99"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False
    max_length: int | None = None
    default: str | None = None  # "as_of", or a SQL literal


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    # Columns whose non-null values must not repeat (single-column unique rules).
    unique: tuple[str, ...] = ()
    # Columns that identify a row in violation reports, joined with ",".
    row_key: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, c.nullable) for c in self.columns])

    @property
    def loose_schema(self) -> T.StructType:
        """The schema with every column nullable, as stored files actually are."""
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def identity(self) -> tuple[str, ...]:
        return self.row_key or self.key


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: str  # "cascade", "set_null" or "restrict"


TS = T.TimestampNTZType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()

TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        Table(
            "stores",
            (
                Column("store_id", LONG),
                Column("address", STR, max_length=255),
                Column("city", STR, max_length=100),
                Column("phone_number", STR, max_length=20),
                Column("opened_at", TS, nullable=True, default="as_of"),
            ),
            key=("store_id",),
            unique=("phone_number",),
        ),
        Table(
            "customers",
            (
                Column("customer_id", LONG),
                Column("first_name", STR, max_length=100),
                Column("last_name", STR, max_length=100),
                Column("email", STR, max_length=255),
                Column("phone_number", STR, max_length=20),
                Column("created_at", TS, nullable=True, default="as_of"),
            ),
            key=("customer_id",),
            unique=("email", "phone_number"),
        ),
        Table(
            "ingredients",
            (
                Column("ingredient_id", LONG),
                Column("name", STR, max_length=100),
                Column("stock_quantity", MONEY, default="0.00"),
                Column("unit", STR, max_length=20),
            ),
            key=("ingredient_id",),
            unique=("name",),
        ),
        Table(
            "menu_items",
            (
                Column("item_id", LONG),
                Column("name", STR, max_length=150),
                Column("category", STR, max_length=50),
                Column("size", STR, nullable=True, max_length=20),
                Column("price", MONEY),
            ),
            key=("item_id",),
        ),
        Table(
            "menu_item_ingredients",
            (
                Column("item_id", LONG),
                Column("ingredient_id", LONG),
                Column("quantity_required", MONEY),
            ),
            key=("item_id", "ingredient_id"),
        ),
        Table(
            "order_headers",
            (
                Column("order_id", LONG),
                Column("customer_id", LONG, nullable=True),
                Column("store_id", LONG),
                Column("order_timestamp", TS, default="as_of"),
                Column("total_amount", MONEY),
                Column("ingested_at", TS),
            ),
            key=("order_id",),
        ),
        Table(
            "order_items",
            (
                Column("order_item_id", LONG),
                Column("order_id", LONG),
                Column("line_no", INT),
                Column("item_id", LONG),
                Column("quantity", INT, default="1"),
                Column("unit_price", MONEY),
            ),
            key=("order_item_id",),
            row_key=("order_id", "line_no"),
        ),
    )
}

# Parents before children: the order in which tables are written.
LOAD_ORDER: tuple[str, ...] = (
    "stores",
    "customers",
    "ingredients",
    "menu_items",
    "menu_item_ingredients",
    "order_headers",
    "order_items",
)

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("menu_item_ingredients", "item_id", "menu_items", "item_id", "cascade"),
    ForeignKey("menu_item_ingredients", "ingredient_id", "ingredients", "ingredient_id", "restrict"),
    ForeignKey("order_headers", "customer_id", "customers", "customer_id", "set_null"),
    ForeignKey("order_headers", "store_id", "stores", "store_id", "restrict"),
    ForeignKey("order_items", "order_id", "order_headers", "order_id", "cascade"),
    ForeignKey("order_items", "item_id", "menu_items", "item_id", "restrict"),
)

# The price change log is an input of the menu job, not one of the seven tables.
MENU_PRICE_CHANGES = T.StructType(
    [
        T.StructField("change_id", LONG, False),
        T.StructField("item_id", LONG, False),
        T.StructField("new_price", MONEY, True),
        T.StructField("effective_at", TS, False),
        T.StructField("recorded_at", TS, False),
    ]
)


def table(name: str) -> Table:
    try:
        return TABLES[name]
    except KeyError:
        raise KeyError(f"unknown order table {name!r}") from None


def type_name(dtype: T.DataType) -> str:
    """Short SQL name of a type: bigint, int, string, decimal(10,2), timestamp_ntz."""
    return dtype.simpleString()
