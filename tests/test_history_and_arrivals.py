"""Month-end history against marts of inputs cut at the run date, and streams
fed in two arrivals against the whole table."""

from __future__ import annotations

import datetime as _dt
import tempfile

from pyspark.sql import functions as F

from digisales import jobs
from digisales.sources.tables import Inputs
from digisales.streaming import feeds


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_stream_fed_in_two_arrivals_equals_whole_table(spark, sf0001):
    whole = Inputs(spark, sf0001).submissions
    feed_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = f"{feed_dir}/submissions.parquet"
    early = F.col("api_import_time") < F.lit(_dt.datetime(2025, 1, 1))
    whole.where(early).write.mode("overwrite").parquet(target)
    store = jobs.new_store(spark, "test_arrivals")
    feeds.stream_daily_orders(Inputs(spark, feed_dir), store)
    whole.where(~early).write.mode("append").parquet(target)
    result = feeds.stream_daily_orders(Inputs(spark, feed_dir), store)
    expected = (
        whole.where(F.col("shopee_order_id").isNotNull())
        .groupBy("batch_trxn_dt", "source")
        .agg(F.countDistinct("shopee_order_id").alias("orders"))
    )
    assert _same(result.select("batch_trxn_dt", "source", "orders"), expected)
