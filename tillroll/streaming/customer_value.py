"""Incrementally maintain a table of each customer's last purchase, frequency and spend from the feed.

Streaming state keyed by customer would have to hold all invoice numbers of the largest account in one row.
Instead, the state holds only line IDs. Orders and customers are stored in tables, and each micro-batch
applies its deltas to the affected customers.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import measures
from tillroll.functions.money import PENCE_TYPE, pence_to_pounds
from tillroll.operators.cleaning import filter_known_customers, valid_sales
from tillroll.scratch import materialize
from tillroll.session import run_concurrently
from tillroll.streaming.ingest import deduplicate_sales
from tillroll.streaming.runner import StreamJob, StreamTarget

_ORDER_KEYS = ["customer_id", "invoice_no"]
_CUSTOMER_SCHEMA = (
    f"customer_id bigint, last_purchase timestamp, frequency bigint, pence {PENCE_TYPE}"
)
_ORDER_PART_SCHEMA = f"customer_id bigint, invoice_no string, last_purchase timestamp, pence {PENCE_TYPE}"


def start_customer_rfm(
    feed: DataFrame, history: DataFrame, target: StreamTarget
) -> StreamJob:
    """Bootstrap the ``customers`` table from ``history`` once, then update it from the feed.

    Invoices already in the history are skipped, and an order spanning micro-batches is counted once.
    """
    store = _CustomerStateStore(feed.sparkSession, target)
    store.open(history)
    sales_df = deduplicate_sales(
        filter_known_customers(feed), *_ORDER_KEYS, "invoice_timestamp", "pence"
    )
    return StreamJob(
        [target.each_batch(sales_df, "order_parts", store.add)], store.read
    )


class _CustomerStateStore:
    """The job's state tables. Customers version 0 comes from the history; batch n writes version n + 1."""

    def __init__(self, spark: SparkSession, target: StreamTarget) -> None:
        get_table = partial(target.table, spark)
        self._customers = get_table(
            "customers", _CUSTOMER_SCHEMA, ["customer_id"], bucket_by="customer_id"
        )
        self._history_invoices = get_table(
            "history_invoices", "invoice_no string", bucket_by="invoice_no"
        )
        self._order_parts = get_table(
            "order_parts", _ORDER_PART_SCHEMA, bucket_by="invoice_no"
        )

    def open(self, history: DataFrame) -> None:
        totals_df = (
            filter_known_customers(valid_sales(history))
            .groupBy("customer_id")
            .agg(
                F.max("invoice_timestamp").alias("last_purchase"),
                measures.orders("frequency"),
                measures.pence(),
            )
        )
        invoices_df = history.select("invoice_no").distinct()
        initial_loads = [
            (self._customers, totals_df),
            (self._history_invoices, invoices_df),
        ]
        pending_writes = [
            partial(table.replace, df)
            for table, df in initial_loads
            if not table.exists()
        ]
        run_concurrently(history.sparkSession, pending_writes)

    def add(self, sales_df: DataFrame, batch_id: int) -> None:
        orders_df = sales_df.groupBy(*_ORDER_KEYS).agg(
            F.max("invoice_timestamp").alias("last_purchase"), measures.pence()
        )
        deltas_df = materialize(
            self._gains(self._order_parts.write(orders_df, batch_id), batch_id)
        )
        current_df = self._customers.read(before=batch_id + 1, near=deltas_df).join(
            deltas_df, "customer_id", "semi"
        )
        self._customers.write(
            _aggregate_by_customer(current_df.unionByName(deltas_df)), batch_id + 1
        )

    def read(self) -> DataFrame:
        return (
            self._customers.read()
            .withColumn("monetary", pence_to_pounds(F.col("pence")))
            .drop("pence")
        )

    def _gains(self, orders_df: DataFrame, batch_id: int) -> DataFrame:
        # Read only this batch's buckets from the large tables, then filter to its invoices.
        invoices_df = orders_df.select("invoice_no").distinct()
        redelivered_df = self._history_invoices.read(near=orders_df).join(
            invoices_df, "invoice_no", "semi"
        )
        prior_orders_df = self._order_parts.read(before=batch_id, near=orders_df).join(
            orders_df, _ORDER_KEYS, "semi"
        )
        already_counted_df = prior_orders_df.select(
            *_ORDER_KEYS, F.lit(0).alias("frequency")
        ).distinct()
        deltas_df = orders_df.join(redelivered_df, "invoice_no", "anti").join(
            already_counted_df, _ORDER_KEYS, "left"
        )
        return _aggregate_by_customer(deltas_df.fillna({"frequency": 1}))


def _aggregate_by_customer(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("frequency").alias("frequency"),
        measures.pence(),
    )
