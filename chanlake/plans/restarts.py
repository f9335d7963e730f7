"""Restart scenarios: a run stops before publishing, then runs again.

Each returns what the table gained, for comparison with one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from chanlake import session

from chanlake.plans import transform
from chanlake.plans.load import prepare_load, run_load
from chanlake.sources import landing
from chanlake.sources.tables import read_table
from chanlake.sources.warehouse import Warehouse
from chanlake.streaming import lake_stream


def load_lake_restart(spark, sf_dir):
    session.prepare(spark)
    files = read_table(spark, sf_dir, "lake_files")
    raw = read_table(spark, sf_dir, "raw_messages")
    wh = Warehouse(spark, session.new_work_dir(spark, "restart"), base_raw=raw)
    prepare_load(wh, files)          # stopped after staging, before publishing
    assert wh.own_raw().count() == 0
    run_load(wh, files)              # completes
    run_load(wh, files)              # finds no new file
    return wh.own_raw().select("id", "message_data", "loaded_at", "file_path")


def fact_update_restart(spark, sf_dir):
    wh, stg = transform._seeded(spark, sf_dir, transform.opts_mod.DEFAULT)
    before = wh.current_path(transform.FACT_TABLE)
    dim = transform.refresh_dim(wh, stg)
    transform.stage_fact_update(wh, stg, dim)   # stopped before publishing
    assert wh.current_path(transform.FACT_TABLE) == before
    transform.update_fact(wh, stg)
    after = wh.current_path(transform.FACT_TABLE)
    transform.update_fact(wh, stg)               # no new rows: no new version
    assert wh.current_path(transform.FACT_TABLE) == after
    return wh.read(transform.FACT_TABLE)


def stream_lake_restart(spark, sf_dir):
    session.prepare(spark)
    base = session.new_work_dir(spark, "stream-restart")
    files = read_table(spark, sf_dir, "lake_files")
    mid = files.select(F.unix_micros("modified_at").alias("m")).approxQuantile("m", [0.5], 0.0)[0]
    first = files.where(F.unix_micros("modified_at") <= F.lit(int(mid)))
    rest = files.where(F.unix_micros("modified_at") > F.lit(int(mid)))
    land = f"{base}/landing"
    wh = Warehouse(spark, f"{base}/warehouse", base_raw=read_table(spark, sf_dir, "raw_messages"))
    landing.publish_in_order(first, "modified_at", land, 3)
    lake_stream.load_stream(wh, landing.lake_file_stream(spark, land), f"{base}/checkpoint")
    landing.publish_in_order(rest, "modified_at", land, 3)
    prepare_load(wh, rest)           # a batch cut short: staged, never published
    lake_stream.load_stream(wh, landing.lake_file_stream(spark, land), f"{base}/checkpoint")
    return wh.own_raw().select("id", "message_data", "loaded_at", "file_path")



