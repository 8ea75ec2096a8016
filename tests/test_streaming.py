"""Streaming ingest over a landing folder built here: upserts, lateness and restarts."""

from __future__ import annotations

import datetime

from pyspark.errors import StreamingQueryException

from equity_engine.operators.quotes import BAR_COLUMNS, ingest_bars
from equity_engine.schemas import QUOTE_LINES
from equity_engine.streaming import bar_store
from equity_engine.streaming import quote_stream as qs

H = "Price,Close,High,Low,Open,Volume,20_SMA,50_SMA"


def delivery(path, ts, closes):
    return [(path, ts, i + 2, H, f"2024-01-{i + 1:02d}", c, "20", "1", "10", "5", None, None, None) for i, c in enumerate(closes)]


def land(spark, folder, batches, first=0):
    for i, rows in enumerate(batches, start=first):
        spark.createDataFrame(rows, QUOTE_LINES).coalesce(1).write.parquet(f"{folder}/arrival={i:03d}")


BATCHES = [
    delivery("file:/f/2024-02-01/A_technicals.csv", datetime.datetime(2024, 2, 1), ["10", "11", "12"]),
    delivery("file:/f/2024-03-01/A_technicals.csv", datetime.datetime(2024, 3, 1), ["10", "11.5", "12", "13"]),
    delivery("file:/f/2024-01-20/A_technicals.csv", datetime.datetime(2024, 1, 20), ["9", "9"]),
    delivery("file:/f/2024-03-01/B_technicals.csv", datetime.datetime(2024, 3, 1), ["1", "nan"]),
]


def expected(spark):
    rows = [r for b in BATCHES for r in b]
    return sorted(ingest_bars(spark.createDataFrame(rows, QUOTE_LINES)).select(*BAR_COLUMNS).collect())


def test_stream_equals_batch_ingest(spark, tmp_dir):
    land(spark, f"{tmp_dir}/landing", BATCHES)
    q = qs.start_quote_ingest(spark, f"{tmp_dir}/landing", f"{tmp_dir}/ckpt", qs.upsert_bars(f"{tmp_dir}/bars"), max_files_per_trigger=1)
    qs.run_to_completion(q)
    bars = bar_store.read_bars(spark, f"{tmp_dir}/bars")
    assert sorted(bars.select(*BAR_COLUMNS).collect()) == expected(spark)
    a2 = bars.filter("ticker = 'A' AND date = '2024-01-02'").first()
    assert a2.close == 11.5 and a2.versions == 3


def test_restart_after_crash_inside_a_batch(spark, tmp_dir):
    land(spark, f"{tmp_dir}/landing", BATCHES)
    store, ckpt = f"{tmp_dir}/bars", f"{tmp_dir}/ckpt"
    upsert = qs.upsert_bars(store)

    def crash(batch, batch_id):
        upsert(batch, batch_id)
        if batch_id == 2:
            raise RuntimeError("stopped after writing, before the batch committed")

    q = qs.start_quote_ingest(spark, f"{tmp_dir}/landing", ckpt, crash, max_files_per_trigger=1)
    try:
        q.awaitTermination()
    except StreamingQueryException:
        pass
    assert bar_store.read_bars(spark, store).count() > 0
    qs.run_to_completion(qs.start_quote_ingest(spark, f"{tmp_dir}/landing", ckpt, upsert, max_files_per_trigger=1))
    bars = bar_store.read_bars(spark, store)
    assert sorted(bars.select(*BAR_COLUMNS).collect()) == expected(spark)
    assert bars.filter("ticker = 'A' AND date = '2024-01-01'").first().versions == 3


def test_daily_risk_is_revised(spark, tmp_dir):
    land(spark, f"{tmp_dir}/landing", BATCHES)
    fn = qs.upsert_bars_and_daily_risk(f"{tmp_dir}/bars", f"{tmp_dir}/daily")
    qs.run_to_completion(qs.start_quote_ingest(spark, f"{tmp_dir}/landing", f"{tmp_dir}/ckpt", fn, max_files_per_trigger=1))
    daily = {r.date.day: r for r in qs.read_daily_risk(spark, f"{tmp_dir}/daily").collect()}
    assert daily[1].n_bars == 2 and daily[4].n_bars == 1 and daily[2].n_risk == 2
    assert abs(daily[1].max_risk - 190.0) < 1e-9


def test_compaction_keeps_the_bars(spark, tmp_dir):
    store, ckpt, landing = f"{tmp_dir}/bars", f"{tmp_dir}/ckpt", f"{tmp_dir}/landing"
    upsert = qs.upsert_bars(store)
    assert bar_store.compact(spark, store) is None

    land(spark, landing, BATCHES[:2])
    qs.run_to_completion(qs.start_quote_ingest(spark, landing, ckpt, upsert, max_files_per_trigger=1))
    before = sorted(bar_store.read_bars(spark, store).collect())
    first = bar_store.compact(spark, store)
    assert first.endswith("snapshot_upto=000000000001")
    assert sorted(bar_store.read_bars(spark, store).collect()) == before

    land(spark, landing, BATCHES[2:], first=2)
    qs.run_to_completion(qs.start_quote_ingest(spark, landing, ckpt, upsert, max_files_per_trigger=1))
    bars = bar_store.read_bars(spark, store)
    assert sorted(bars.select(*BAR_COLUMNS).collect()) == expected(spark)
    assert bars.filter("ticker = 'A' AND date = '2024-01-01'").first().versions == 3

    second = bar_store.compact(spark, store)
    assert second.endswith("snapshot_upto=000000000003")
    after = bar_store.read_bars(spark, store)
    assert sorted(after.collect()) == sorted(bars.collect())
    assert bar_store.compact(spark, store) == second


def test_late_file_with_an_old_time_is_still_read(spark, tmp_dir):
    import glob
    import os
    import time

    landing, store, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/bars", f"{tmp_dir}/ckpt"
    upsert = qs.upsert_bars(store)
    land(spark, landing, [BATCHES[1]])
    qs.run_to_completion(qs.start_quote_ingest(spark, landing, ckpt, upsert))
    land(spark, landing, [BATCHES[2]], first=1)
    month_ago = time.time() - 30 * 86400
    for f in glob.glob(f"{landing}/arrival=001/*"):
        os.utime(f, (month_ago, month_ago))
    qs.run_to_completion(qs.start_quote_ingest(spark, landing, ckpt, upsert))
    bars = bar_store.read_bars(spark, store)
    a1 = bars.filter("ticker = 'A' AND date = '2024-01-01'").first()
    assert a1.versions == 2 and a1.close == 10.0


def test_a_file_more_than_a_year_older_than_the_newest_is_read(spark, tmp_dir):
    import os
    import time

    landing, args = f"{tmp_dir}/landing", (f"{tmp_dir}/ckpt", qs.upsert_bars(f"{tmp_dir}/bars"))
    land(spark, landing, BATCHES[:1])
    qs.run_to_completion(qs.start_quote_ingest(spark, landing, *args))
    land(spark, landing, BATCHES[3:], first=1)
    old = time.time() - 400 * 86400
    for name in os.listdir(f"{landing}/arrival=001"):
        os.utime(f"{landing}/arrival=001/{name}", (old, old))
    qs.run_to_completion(qs.start_quote_ingest(spark, landing, *args))
    assert {r.ticker for r in bar_store.read_bars(spark, f"{tmp_dir}/bars").collect()} == {"A", "B"}


def test_a_snapshot_does_not_hide_an_older_batch_added_later(spark, tmp_dir):
    from equity_engine.plans.tables import merge_delivery_batch

    store = f"{tmp_dir}/bars"
    for number, rows in ((20240201, BATCHES[0]), (20240301, BATCHES[1])):
        merge_delivery_batch(spark.createDataFrame(rows, QUOTE_LINES), store, number)
    bar_store.compact(spark, store)
    assert bar_store.latest_snapshot(spark, store)[0] == 20240301
    merge_delivery_batch(spark.createDataFrame(BATCHES[3], QUOTE_LINES), store, 20240115)
    assert {r.ticker for r in bar_store.read_bars(spark, store).collect()} == {"A", "B"}


def test_a_stop_in_the_middle_of_a_write_is_made_good(spark, tmp_dir):
    store = f"{tmp_dir}/bars"
    changes = bar_store.batch_changes(qs.typed_lines(spark.createDataFrame(BATCHES[1], QUOTE_LINES)))
    bar_store.write_changes(changes.limit(1), store, 0)
    spark._jvm.java.io.File(f"{bar_store.batch_path(store, 0)}/_SUCCESS").delete()
    assert bar_store.read_bars(spark, store).count() == 0
    qs.upsert_bars(store)(spark.createDataFrame(BATCHES[1], QUOTE_LINES), 0)
    assert bar_store.read_bars(spark, store).count() == 4
