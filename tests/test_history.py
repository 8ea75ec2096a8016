"""Price histories: splits, versions, updates batch by batch, peers, and forecasts put to the test."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from equity_engine.operators.features import build_features
from equity_engine.operators.quotes import ingest_bars
from equity_engine.plans import feature_updates, model, quotes_sql
from equity_engine.sources.tables import read_quote_lines
from oracle import assert_same

DAY = datetime.date(2024, 1, 1)


def days(n: int) -> list[datetime.date]:
    return [DAY + datetime.timedelta(i) for i in range(n)]



def test_features_updated_by_batches_equal_a_rebuild_after_each(spark, odd_dir, tmp_dir):
    data_dir = odd_dir
    got = feature_updates.update_feature_table(spark, data_dir, tmp_dir)
    assert_same(got.drop("changed_in"), quotes_sql.BUILD_FEATURES_SQL, data_dir, rel=1e-7)
    lines = read_quote_lines(spark, data_dir)
    want: dict[tuple, tuple] = {}
    years = sorted(r[0] for r in lines.select(F.year("file_modified")).distinct().collect())
    for year in years:
        built = build_features(ingest_bars(lines.filter(F.year("file_modified") <= year))).collect()

        def changed(row: tuple, before: tuple | None) -> bool:
            return before is None or any(
                not (a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9)) for a, b in zip(row, before[0])
            )

        want = {(r[0], r[1]): (tuple(r), year if changed(tuple(r), want.get((r[0], r[1]))) else want[r[0], r[1]][1]) for r in built}
    rows = got.collect()
    assert {(r["ticker"], r["date"]): r["changed_in"] for r in rows} == {key: year for key, (_, year) in want.items()}
    # The last batch once more changes nothing.
    feature_updates.apply_batch(spark, lines.filter(F.year("file_modified") == years[-1]), tmp_dir, years[-1])
    assert sorted(feature_updates.read_features(spark, tmp_dir).collect(), key=str) == sorted(rows, key=str)
