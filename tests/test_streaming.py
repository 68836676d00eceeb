"""Streams split into several files, stopped and restarted, equal the batch results."""

from __future__ import annotations

import pyarrow.parquet as pq

from parity import compare, duck_connection
from starloom.plans.duckdb_statements import REJECT_LOOKUP, SILVER_ORDERS, STREAMING_MONTHLY_REVENUE
from starloom.sources.schemas import ENTITIES
from starloom.sources.store import Warehouse
from starloom.streaming.orders_stream import order_stream_to_silver, stream_rejects
from starloom.streaming.revenue_stream import streaming_monthly_revenue


def _split(table, folder, stem, pieces):
    n = table.num_rows
    cuts = [n * i // pieces for i in range(pieces + 1)]
    paths = []
    for i in range(pieces):
        path = folder / f"{stem}_{i}.parquet"
        paths.append((path, table.slice(cuts[i], cuts[i + 1] - cuts[i])))
    return paths


def _source_copy(data_dir, scratch_dir, extract="odd"):
    src = data_dir / extract
    folder = scratch_dir / "stream_src"
    folder.mkdir()
    for f in src.glob("src_*.parquet"):
        pq.write_table(pq.read_table(f), folder / f.name)
    return src, folder


def test_order_stream_restart_equals_batch(spark, data_dir, scratch_dir):
    src, folder = _source_copy(data_dir, scratch_dir)
    parts = _split(pq.read_table(src / "src_orders.parquet"), folder, "src_orders_part", 3)
    for path, piece in parts[:2]:
        pq.write_table(piece, path)
    order_stream_to_silver(spark, str(folder), file_glob="src_orders_part_*.parquet")
    path, piece = parts[2]
    pq.write_table(piece, path)           # arrives after the stop
    final = order_stream_to_silver(spark, str(folder), file_glob="src_orders_part_*.parquet")
    con = duck_connection(str(folder))
    con.execute(f"CREATE OR REPLACE VIEW src_orders AS SELECT * FROM "
                f"read_parquet('{folder}/src_orders_part_*.parquet')")
    ok, msg = compare(final, con, SILVER_ORDERS)
    assert ok, msg
    rejects = stream_rejects(spark, str(folder), file_glob="src_orders_part_*.parquet")
    ok, msg = compare(rejects, con, REJECT_LOOKUP)
    assert ok, msg


def test_revenue_stream_restart_equals_batch(spark, data_dir, scratch_dir):
    src, folder = _source_copy(data_dir, scratch_dir)
    parts = _split(pq.read_table(src / "src_order_details.parquet"), folder, "lines_part", 4)
    for path, piece in parts[:3]:
        pq.write_table(piece, path)
    streaming_monthly_revenue(spark, str(folder), file_glob="lines_part_*.parquet")
    path, piece = parts[3]
    pq.write_table(piece, path)
    final = streaming_monthly_revenue(spark, str(folder), file_glob="lines_part_*.parquet")
    ok, msg = compare(final, duck_connection(str(src)), STREAMING_MONTHLY_REVENUE)
    assert ok, msg


def test_streams_read_tables_that_are_folders(spark, data_dir, scratch_dir):
    src = data_dir / "odd"
    folder = scratch_dir / "folders"
    for stem in ("src_orders", "src_order_details"):
        (folder / f"{stem}.parquet").mkdir(parents=True)
        for path, piece in _split(pq.read_table(src / f"{stem}.parquet"), folder / f"{stem}.parquet", "part", 3):
            pq.write_table(piece, path)
    con = duck_connection(str(src))
    ok, msg = compare(order_stream_to_silver(spark, str(folder)), con, SILVER_ORDERS)
    assert ok, msg
    ok, msg = compare(streaming_monthly_revenue(spark, str(folder)), con, STREAMING_MONTHLY_REVENUE)
    assert ok, msg


def test_order_stream_keeps_each_value_once(spark, data_dir, scratch_dir):
    _, folder = _source_copy(data_dir, scratch_dir)
    order_stream_to_silver(spark, str(folder))
    kept = spark.read.parquet(f"{Warehouse.for_sources(spark, str(folder)).root}/streams/orders-*/survivors/batch=0")
    assert set(kept.columns) == {*ENTITIES["orders"].schema.names, "_row_id", "_bucket"}
