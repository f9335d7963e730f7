"""Models that other sessions read by name."""

import duckdb
import pytest
from pyspark.sql import functions as F

from chanlake.plans import shared, transform
from chanlake.sources.tables import read_table
from chanlake.sources.warehouse import Warehouse


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_report_equals_two_full_builds(spark, data_dir, sf):
    tables = f"{data_dir}/{sf}"
    found = {r["channel_id"]: tuple(r)[1:] for r in shared.refresh_shared_models(spark, tables).collect()}
    after = transform.update_message_fact(spark, tables).toPandas()
    stg = transform.build_staging(spark, tables).where(F.col("loaded_at") <= F.lit(transform.STAND_IN_CUTOFF))
    before = stg.groupBy("channel_id", "message_id").agg(F.max("loaded_at").alias("loaded_at")).toPandas()
    names = transform.build_channel_dim(spark, tables).toPandas()
    expected = duckdb.sql("""
        select a.channel_id, any_value(case when a.channel_id is not null then n.channel_name end),
               (select count(*) from before b where b.channel_id is not distinct from a.channel_id),
               count(distinct a.message_id), count(distinct case when b.loaded_at <> a.loaded_at then a.message_id end)
        from after a left join before b on a.channel_id is not distinct from b.channel_id and a.message_id = b.message_id
        left join names n on n.channel_id is not distinct from a.channel_id group by a.channel_id""").fetchall()
    clean = lambda v: None if v is None or v != v else v
    assert found == {clean(i): (clean(name), *counts) for i, name, *counts in expected}


def test_sessions_see_whole_versions(spark, data_dir, scratch):
    raw = read_table(spark, f"{data_dir}/sf0.001", "raw_messages")
    wh = Warehouse(spark, scratch)
    middle = F.lit(transform.STAND_IN_CUTOFF)
    wh.import_raw(raw.where(F.col("loaded_at") <= middle))
    shared.refresh_models(wh, "shared_test")
    other = spark.newSession()
    names = ["raw_messages", "stg_messages", "dim_channels", "fct_messages"]
    first = {n: other.table(f"shared_test.{n}") for n in names}
    counts = {n: df.count() for n, df in first.items()}
    wh.import_raw(raw.where(F.col("loaded_at") > middle))
    shared.refresh_models(wh, "shared_test")
    assert {n: df.count() for n, df in first.items()} == counts  # a running reader keeps its version
    again = {n: other.table(f"shared_test.{n}").count() for n in names}
    assert again["raw_messages"] == raw.count() and all(again[n] > counts[n] for n in ("stg_messages", "fct_messages"))
    files = wh.manifest("fct_messages")
    shared.refresh_models(wh, "shared_test")
    assert wh.manifest("fct_messages") == files
