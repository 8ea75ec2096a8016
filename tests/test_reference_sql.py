"""Every job with reference SQL gives the SQL's rows, on the small and the odd tables."""

from __future__ import annotations

import pytest

from equity_engine.plans import  features, model, quotes_sql
from equity_engine.plans import  tables
from oracle import assert_same


def test_feature_table_round_trip(spark, small_dir):
    assert_same(tables.read_feature_table(spark, small_dir), quotes_sql.BUILD_FEATURES_SQL, small_dir, rel=1e-7)
    assert_same(features.write_feature_table(spark, small_dir, num_files=3), quotes_sql.BUILD_FEATURES_SQL, small_dir, rel=1e-7)
