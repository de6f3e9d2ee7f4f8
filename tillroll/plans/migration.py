"""Moving orders from a document store into the order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.functions.sizing import work_dir
from tillroll.operators.documents import normalise_orders
from tillroll.sources.files import write_table
from tillroll.sources.tables import table_path


def migrate_order_documents(documents: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the tables held in ``documents``; returns every line with its order's time, store and customer."""
    out = output_dir or work_dir(documents.sparkSession, "migrated-orders")
    written = {name: write_table(df, table_path(out, name)) for name, df in normalise_orders(documents).items()}
    return written["order_items"].join(written["order_headers"], "order_id").select(
        "order_id", "line_no", "order_timestamp", "store_id", "customer_id", "item_id", "quantity", "unit_price"
    )
