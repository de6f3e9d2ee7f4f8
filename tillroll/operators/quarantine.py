"""Telling the valid rows of a dataset from the faulty ones, with the rules that each faulty row breaks.

Taking a faulty row out can leave rows that name it without a parent, so it goes in rounds until
nothing breaks a rule.  Only missing parents can turn up after the first round.  So each table is read once,
parents first: a row goes one round after the first of its parents, and is never looked at again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.graph import stored
from tillroll.functions.sizing import broadcast_if_small
from tillroll.operators.integrity import overflow
from tillroll.schema import FOREIGN_KEYS, LOAD_ORDER, Table, table


def _fault(flag: Column, after: Column, rule: str, column: str) -> Column:
    """A rule broken in the round that follows ``after``; null if it holds."""
    return F.when(flag, F.struct((after + 1).cast("int").alias("round"), F.lit(f"{rule}:{column}").alias("rule")))


def _own_faults(df: DataFrame, spec: Table) -> list[Column]:
    """Nulls, too long texts and numbers out of range, which a row shows by itself."""
    types, start, out = dict(df.dtypes), F.lit(0), []
    for c in spec.columns:
        if not c.nullable:
            out.append(_fault(F.col(c.name).isNull(), start, "not_null", c.name))
        if c.max_length is not None:
            out.append(_fault(F.length(c.name) > c.max_length, start, "length", c.name))
        if c.name not in spec.key and types[c.name] != c.dtype.simpleString():
            beyond = overflow(F.col(c.name), df.schema[c.name].dataType, c.dtype)
            if beyond is not None:
                out.append(_fault(beyond, start, "overflow", c.name))
    return out


def _with_repeated(df: DataFrame, columns: tuple[str, ...], flag: str) -> DataFrame:
    """``df`` with ``flag`` true on all rows whose non-null value in ``columns`` occurs twice or more."""
    named = [F.col(c).alias(f"{flag}_{c}") for c in columns]
    twice = stored(df.dropna(subset=list(columns)).groupBy(*columns).count().where("count > 1").select(*named), "repeated")
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"{flag}_{c}") for c in columns])
    found = df.join(broadcast_if_small(twice.withColumn(flag, F.lit(True))), same, "left")
    return found.drop(*[f"{flag}_{c}" for c in columns])


def judge_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each of the seven tables with ``round`` and ``rules``: when a row has to go and what it breaks then.

    Both are null for rows that stay.  A repeated key or unique value counts against all rows that hold it.  A
    reference that may be emptied doesn't count; it becomes null if its parent is absent or goes.
    """
    judged: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        spec, df = table(name), tables[name].select(*table(name).names)
        faults = _own_faults(df, spec)
        for k, (rule, columns) in enumerate([("primary_key", spec.key), *(("unique", (c,)) for c in spec.unique)]):
            df = _with_repeated(df, columns, f"_twice{k}")
            faults.append(_fault(F.col(f"_twice{k}"), F.lit(0), rule, ",".join(columns)))
        for k, fk in enumerate(f for f in FOREIGN_KEYS if f.child == name):
            parent = judged[fk.parent].groupBy(F.col(fk.parent_column).alias(f"_parent{k}")).agg(
                F.min(F.coalesce("round", F.lit(-1))).alias(f"_left{k}"))
            df = df.join(broadcast_if_small(parent), F.col(fk.column) == F.col(f"_parent{k}"), "left")
            left = F.coalesce(f"_left{k}", F.lit(0))  # an absent parent was never there; -1 marks one that stays
            if fk.on_delete == "set_null":
                df = df.withColumn(fk.column, F.when(left < 0, F.col(fk.column)))
            else:
                faults.append(_fault(F.col(fk.column).isNotNull() & (left >= 0), left, "foreign_key", fk.column))
        df = df.withColumn("_faults", F.array_compact(F.array(*faults)))
        first = F.array_min(F.transform("_faults", lambda f: f["round"]))
        rules = F.transform(F.filter("_faults", lambda f: f["round"] == F.col("round")), lambda f: f["rule"])
        judged[name] = stored(
            df.withColumn("round", first).select(*spec.names, "round", F.when(F.col("round").isNotNull(), rules).alias("rules")),
            f"judged-{name}",
        )
    return judged


# Orders that remain, with totals from the lines that remain.  Needs the seven tables under their own names.
LOAD_WITH_QUARANTINE_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
                            FROM order_headers) WHERE rn = 1),
priced AS (SELECT l.order_item_id, l.order_id, l.line_no, l.item_id, l.quantity,
                  CASE WHEN l.order_item_id IS NULL AND l.unit_price IS NULL THEN m.price ELSE l.unit_price END AS unit_price
           FROM (SELECT DISTINCT * FROM order_items) l LEFT JOIN menu_items m ON l.item_id = m.item_id),
t1 AS (SELECT order_id, SUM(unit_price * quantity) AS total FROM priced GROUP BY order_id),
o1 AS (SELECT cur.* REPLACE (COALESCE(t1.total, total_amount) AS total_amount) FROM cur LEFT JOIN t1 USING (order_id)),
good_stores AS (SELECT store_id FROM stores
                WHERE address IS NOT NULL AND city IS NOT NULL AND length(address) <= 255 AND length(city) <= 100
                  AND length(phone_number) <= 20 AND phone_number NOT IN
                      (SELECT phone_number FROM stores WHERE phone_number IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)),
good_customers AS (SELECT customer_id FROM customers
                   WHERE length(first_name) <= 100 AND length(last_name) <= 100 AND length(email) <= 255 AND length(phone_number) <= 20
                     AND email NOT IN (SELECT email FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
                     AND phone_number NOT IN
                         (SELECT phone_number FROM customers WHERE phone_number IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)),
good_items AS (SELECT item_id FROM menu_items
               WHERE length(name) <= 150 AND length(category) <= 50 AND (size IS NULL OR length(size) <= 20) AND price IS NOT NULL),
good_orders AS (SELECT * FROM o1 WHERE order_timestamp IS NOT NULL AND total_amount IS NOT NULL AND ingested_at IS NOT NULL
                                   AND store_id IN (SELECT store_id FROM good_stores)),
repeated AS (SELECT order_item_id FROM priced WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1),
t2 AS (SELECT order_id, SUM(unit_price * quantity) AS total FROM priced
       WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND item_id IN (SELECT item_id FROM good_items)
         AND (order_item_id IS NULL OR order_item_id NOT IN (SELECT order_item_id FROM repeated)) GROUP BY order_id)
SELECT o.order_id, CASE WHEN o.customer_id IN (SELECT customer_id FROM good_customers) THEN o.customer_id END AS customer_id,
       o.store_id, o.order_timestamp, COALESCE(t2.total, o.total_amount)::DECIMAL(10,2) AS total_amount, o.ingested_at
FROM good_orders o LEFT JOIN t2 ON o.order_id = t2.order_id
"""
