"""How customers come back, merging the accounts of one person, and masking personal data."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.words import EMAIL_DOMAIN, FIRST_NAMES, LAST_NAMES
from tillroll.operators.cleaning import HEADER_COLUMNS, current_orders


def customer_retention(headers: DataFrame) -> DataFrame:
    """Per month of first order, the customers who ordered in each later month.

    Orders are first reduced to distinct customer months, so an account with
    very many orders is a handful of rows in the window.
    """
    active = (
        current_orders(headers).where(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .select("customer_id", F.trunc(F.col("order_timestamp").cast("date"), "month").alias("month")).distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    later = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("customers"))
    first = F.when(F.col("months_later") == 0, F.col("customers"))
    return counts.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_month")))


CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT customer_id, date_trunc('month', order_timestamp)::DATE AS month
           FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_headers)
           WHERE rn = 1 AND customer_id IS NOT NULL AND order_timestamp IS NOT NULL),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM o GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_later,
       COUNT(DISTINCT customer_id) AS customers, ANY_VALUE(cohort_size) AS cohort_size
FROM o JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY 1, 2
"""


def merge_accounts(customers: DataFrame, headers: DataFrame, merges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers without the merged accounts, and order rows that name the surviving account instead.

    ``merges`` has one row per removed account: ``customer_id`` and ``survivor_id``.
    """
    kept = customers.join(merges, "customer_id", "left_anti").select(*customers.columns)
    moved = headers.join(merges, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("survivor_id", "customer_id")
    )
    return kept, moved.select(*HEADER_COLUMNS)


def _keyed_hash(secret: str, purpose: str, value: Column) -> Column:
    """64 hexadecimal digits that depend on ``value`` and can't be recomputed without the secret.

    The key travels inside a function, as a column expression would show it in plans and event logs.
    """
    key = hmac.digest(secret.encode(), purpose.encode(), "sha256")

    @F.pandas_udf("string")
    def keyed(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.digest(key, v.encode(), "sha256").hex(), na_action="ignore")

    return keyed(value)


def _number(digest: Column, start: int, below: int) -> Column:
    """A number from 0 up to ``below`` from 15 digits of ``digest``."""
    return F.conv(F.substring(digest, start, 15), 16, 10).cast("long") % below


def mask_customers(customers: DataFrame, secret: str) -> DataFrame:
    """Customers with invented names, emails and phone numbers; ids and creation times stay.

    Equal names get equal masks.  Emails get equal masks exactly if they are equal in lower case, and
    phone numbers exactly if they are equal, so accounts link as before.  A null stays null.
    """

    def name(column: str, names: list[str]) -> Column:
        at = _number(_keyed_hash(secret, column, F.col(column)), 1, len(names)).cast("int")
        options = F.array(*map(F.lit, names))
        picked = F.get(options, at)
        return F.when(picked == F.col(column), F.get(options, (at + 1) % len(names))).otherwise(picked)

    email = F.concat(F.substring(_keyed_hash(secret, "email", F.lower("email")), 1, 40), F.lit(f"@{EMAIL_DOMAIN}"))
    digest = _keyed_hash(secret, "phone", F.col("phone_number"))
    phone = F.concat(*(F.lpad(_number(digest, start, 10**10).cast("string"), 10, "0") for start in (1, 16)))
    return customers.select(
        "customer_id", name("first_name", FIRST_NAMES).alias("first_name"), name("last_name", LAST_NAMES).alias("last_name"),
        email.alias("email"), phone.alias("phone_number"), "created_at",
    )
