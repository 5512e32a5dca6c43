"""Connected components on hard shapes, and published tables found again by a later session."""

from __future__ import annotations

from digisales.operators import components
from digisales.session import fresh_location
from digisales.sources.store import TableStore


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    """A chain of 1,000 nodes whose smallest is at one end and the rest descend from it."""
    stored = []
    keep = components.written
    monkeypatch.setattr(components, "written", lambda df, name: stored.append(name) or keep(df, name))
    order = [0, *range(999, 0, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long").coalesce(1)
    found = components.connected_components(edges).collect()
    assert {r.node: r.component for r in found} == dict.fromkeys(range(1000), 0)
    assert len(found) == 1000
    assert stored.count("edges") <= 20


def test_components_of_odd_edges(spark):
    rows = [(1, 2), (2, 1), (1, 2), (5, 5), (7, None), (None, None), (9, 8), (8, 10)]
    found = components.connected_components(spark.createDataFrame(rows, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (5, 5), (8, 8), (9, 8), (10, 8)]
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_published_version_outlives_the_catalog(spark):
    location = fresh_location(spark, "store")
    store = TableStore(spark, "published_once", location)
    store.create_table_as(spark.range(3), "orders")
    store.publish(spark.range(10), "orders")
    spark.sql("DROP DATABASE published_once CASCADE")
    later = TableStore(spark, "published_again", location)
    assert later.read("orders").count() == 10
    later.publish(later.read("orders").union(spark.range(10, 12)), "orders")
    assert TableStore(spark, "published_again", location).read("orders").count() == 12
    later.create_table_as(spark.range(4), "orders")
    spark.sql("DROP DATABASE published_again CASCADE")
    assert TableStore(spark, "published_last", location).read("orders").count() == 4
