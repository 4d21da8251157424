"""The order feed gives one table whatever order its batches come in, and survives a half-written batch."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import permutations

import pytest

from curbside.sources import storage
from curbside.streaming import order_feed

START = datetime(2021, 3, 30)


def landed(spark, rows):
    """Made-up feed rows from (order_id, customer_id, day of the order, hour of landing)."""
    return spark.createDataFrame(
        [(i, c, 7, 1, START + timedelta(days=d), "USD", None, START + timedelta(days=9, hours=h)) for i, c, d, h in rows],
        order_feed.FEED_SCHEMA,
    )


BATCHES = [[(1, 5, 0, 3), (2, None, 0, 3)], [(1, 5, 0, 1), (3, 5, 0, 2)], [(1, 5, 0, 2), (4, 6, 4, 5), (4, 6, 4, 4)]]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_batches_in_any_order_give_one_table(spark, order):
    feed = order_feed.OrderFeed(storage.new_path(spark, "streams", "test"))
    for batch_id, k in enumerate(order):
        order_feed.merge_batch(spark, feed, landed(spark, BATCHES[k]), batch_id)
        order_feed.merge_batch(spark, feed, landed(spark, BATCHES[k]), batch_id)
    found = {row.order_id: (row.first_loaded_ts - START).seconds // 3600 for row in order_feed.clean_orders(spark, feed).collect()}
    assert found == {1: 1, 2: 3, 3: 2, 4: 4}
    days = {(row.order_date - START.date()).days: tuple(row)[1:4] for row in order_feed.daily_activity(spark, feed).collect()}
    assert days == {0: (1, 2, 1), 4: (0, 1, 1)}


def test_a_half_written_batch_is_merged_again(spark, monkeypatch):
    feed = order_feed.OrderFeed(storage.new_path(spark, "streams", "test"))
    with monkeypatch.context() as broken:
        broken.setattr(order_feed, "_write_deltas", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            order_feed.merge_batch(spark, feed, landed(spark, BATCHES[0]), 0)
    order_feed.merge_batch(spark, feed, landed(spark, BATCHES[0]), 0)
    assert order_feed.clean_orders(spark, feed).count() == 2
    assert order_feed.daily_activity(spark, feed).first().guest_orders == 1


def test_batches_follow_the_amount_of_data_not_the_number_of_files(spark):
    root = storage.new_path(spark, "streams", "test")
    feed = order_feed.OrderFeed(root)
    for k, rows in enumerate(BATCHES):
        landed(spark, rows).repartition(2).write.parquet(f"{root}/landing/part_{k}")
    order_feed.run_order_feed(spark, f"{root}/landing/*", feed)
    assert len(feed.committed(spark)) == 1
    landed(spark, [(5, 7, 4, 6), (1, 5, 0, 7)]).write.parquet(f"{root}/landing/part_late")
    order_feed.run_order_feed(spark, f"{root}/landing/*", feed, batch_bytes=1)
    assert len(feed.committed(spark)) > 1
    assert {row.order_id for row in order_feed.clean_orders(spark, feed).collect()} == {1, 2, 3, 4, 5}


def test_the_order_table_is_read_without_reducing_whole_rows(spark):
    feed = order_feed.OrderFeed(storage.new_path(spark, "streams", "test"))
    order_feed.merge_batch(spark, feed, landed(spark, BATCHES[0]), 0)
    plan = order_feed.clean_orders(spark, feed)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_nothing_is_looked_up_while_no_batch_is_merged(spark):
    feed = order_feed.OrderFeed(storage.new_path(spark, "streams", "test"))
    known = feed.read(spark, "orders", order_feed._ORDERS_SCHEMA)
    joined = landed(spark, BATCHES[0]).join(known.select("order_id", "is_new"), "order_id", "left")
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()
