"""Which hashes pass a table of marked ones."""

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.marks import is_marked, marked


def test_few_strangers_pass_a_table_of_many_values(spark):
    hashes = lambda a, b: spark.range(a, b).select(F.xxhash64("id").alias("h"))
    values = hashes(0, 6_000_000)
    table = marked(values, "h")
    view = lambda df: df.toArrow().column("h").to_numpy().view(np.uint64)
    assert is_marked(table, view(values.limit(100_000))).all()
    assert is_marked(table, view(hashes(6_000_000, 6_100_000))).mean() < 0.01


def test_no_values_mark_nothing(spark):
    table = marked(spark.range(0).select(F.col("id").alias("h")), "h")
    assert not is_marked(table, np.arange(5, dtype=np.uint64)).any()
