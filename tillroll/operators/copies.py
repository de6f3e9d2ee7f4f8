"""Finding the rows and values in which two copies of a table differ.

Only each row's key and a digest of its values are brought together.  The values themselves are
read again for those rows whose digests differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.graph import stored
from tillroll.functions.sizing import broadcast_if_small


def copy_differences(table: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """``key``, ``column_name`` and ``difference`` for every difference between two tables with unique keys.

    A row only in ``table`` is ``missing``, one only in ``copy`` is ``extra``, and a value that isn't exactly
    the same is ``changed``.  Two nulls are equal.
    """
    values = [c for c in table.columns if c != key]
    # Nulls leave a hash as it is, so they are counted by place as well.
    digest = F.xxhash64(*values, *(F.col(c).isNull() for c in values))
    sides = [df.select(F.col(key).alias(name), digest.alias(f"{name}_digest")) for df, name in ((table, "here"), (copy, "there"))]
    unlike = stored(
        sides[0].join(sides[1], F.col("here") == F.col("there"), "full").where(~F.col("here_digest").eqNullSafe(F.col("there_digest")))
        .select(F.coalesce("here", "there").alias(key), F.when(F.col("there").isNull(), "missing").when(F.col("here").isNull(), "extra").alias("side")),
        "unlike-rows",
    )
    whole = unlike.where("side IS NOT NULL").select(key, F.lit(key).alias("column_name"), F.col("side").alias("difference"))
    both = broadcast_if_small(unlike.where("side IS NULL").select(key))
    names = F.array_compact(F.array(*(F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in values)))
    changed = (
        table.join(both, key, "left_semi").alias("a").join(copy.join(both, key, "left_semi").alias("b"), key)
        .select(key, F.explode(names).alias("column_name"), F.lit("changed").alias("difference"))
    )
    return whole.unionByName(changed)


CUSTOMERS_COPY_DIFFERENCES_SQL = """
WITH j AS (SELECT a, b, COALESCE(a.customer_id, b.customer_id) AS id
           FROM customers a FULL JOIN customers_copy b ON a.customer_id = b.customer_id)
SELECT id AS customer_id, 'customer_id' AS column_name, CASE WHEN b.customer_id IS NULL THEN 'missing' ELSE 'extra' END AS difference
FROM j WHERE a.customer_id IS NULL OR b.customer_id IS NULL
""" + "".join(
    f"UNION ALL SELECT id, '{c}', 'changed' FROM j WHERE a.customer_id = b.customer_id AND a.{c} IS DISTINCT FROM b.{c}\n"
    for c in ("first_name", "last_name", "email", "phone_number", "created_at")
)
