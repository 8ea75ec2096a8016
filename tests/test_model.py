"""The forest: split laws, input encoding and model invariants on a planted signal."""

from __future__ import annotations

import datetime
import random
import threading

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from equity_engine.operators import model as md
from equity_engine.plans.model import next_day_signals, select_model_inputs, train_forest, walk_forward_evaluation
from equity_engine.plans.quotes import landing_bars


@pytest.fixture(scope="module")
def planted(spark):
    """Feature rows whose target is 1 exactly when the risk score is above 5."""
    rng = random.Random(3)
    start = datetime.date(2020, 1, 1)
    rows = []
    for t in range(8):
        for d in range(150):
            risk = rng.uniform(0, 10)
            o = rng.uniform(50, 150)
            flag = rng.choice([None, 0, 1])
            rows.append((f"T{t}", start + datetime.timedelta(days=d), o * 1.01, o, o * 1.02, o * 0.99,
                         rng.randint(0, 10_000), risk, flag, int(risk > 5), risk / 100, None, None))
    schema = ("ticker string, date date, close double, open double, high double, low double, volume bigint, "
              "risk_score double, bullish_ma int, target int, volatility double, sma_50 double, sma_200 double")
    return spark.createDataFrame(rows, schema)


def test_split_is_seeded_disjoint_and_complete(planted):
    a = md.split_train_test(planted).select("ticker", "date", "is_test")
    b = md.split_train_test(planted.repartition(5)).select("ticker", "date", "is_test")
    assert sorted(a.collect()) == sorted(b.collect())
    n, n_test = a.count(), a.filter("is_test").count()
    assert n == planted.count() and 0.2 < n_test / n < 0.4
    other = md.split_train_test(planted, seed=7).select("ticker", "date", "is_test")
    assert sorted(other.collect()) != sorted(a.collect())


def test_inputs_encode_null_flag(planted):
    got = md.select_model_inputs(planted).groupBy("bullish_ma").count().collect()
    assert {r.bullish_ma for r in got} == {-1, 0, 1}


def test_one_class_training(spark, planted):
    ones = planted.withColumn("target", F.lit(1))
    scored = train_forest(ones).scored
    assert {r.probability for r in scored.select("probability").distinct().collect()} == {1.0}


def test_next_day_signals_score_only_latest_bars(spark, odd_dir):
    signals = next_day_signals(spark, odd_dir).toPandas()
    bars = landing_bars(spark, odd_dir).select("ticker", "date", "close", "volume").toPandas()
    last = bars.sort_values("date").groupby("ticker", as_index=False).nth(-1).set_index("ticker")
    assert len(signals) and signals["ticker"].is_unique
    assert (last.loc[signals["ticker"], "date"].values == signals["date"].values).all()
    assert last.loc[signals["ticker"], ["close", "volume"]].notna().all().all()
    assert signals["probability"].between(0, 1).all()
    assert ((signals["probability"] > 0.5) == (signals["prediction"] == 1)).all()


def test_backtest_trains_only_on_what_was_known_before_each_year(spark, odd_dir):
    report = {r.year: r for r in walk_forward_evaluation(spark, odd_dir).collect()}
    bars = landing_bars(spark, odd_dir).select("ticker", "date").toPandas().sort_values(["ticker", "date"])
    bars["known"] = bars.groupby("ticker")["date"].shift(-1)
    rows = select_model_inputs(spark, odd_dir).select("ticker", "date", "target").toPandas().merge(bars, on=["ticker", "date"])
    years = rows["date"].map(lambda d: d.year)
    assert report
    for year in set(years):
        n_train = int((rows["known"].map(lambda d: d.year) < year).sum())
        assert (year in report) == (n_train > 0)
        if n_train:
            own = rows[years == year]
            assert (report[year].n_train, report[year].n_test) == (n_train, len(own))
            assert report[year].up_share == pytest.approx(own["target"].mean())
            assert 0 <= report[year].accuracy <= 1 and 0 <= report[year].roc_auc <= 1


def test_training_rows_are_dealt_into_bounded_partitions(spark, planted, monkeypatch):
    monkeypatch.setattr(md, "PARTITION_ROWS", 40)
    rows = planted.coalesce(1)
    dealt = md.spread_rows(rows)
    assert max(map(len, dealt.rdd.glom().collect())) < 100 < rows.count()
    assert sorted(map(str, dealt.collect())) == sorted(map(str, rows.collect()))
    seen, fit = [], md.Pipeline.fit
    monkeypatch.setattr(md.Pipeline, "fit", lambda self, df: seen.append(df.rdd.getNumPartitions()) or fit(self, df))
    md.fit_forest(rows, trees=2, depth=2)
    assert seen[0] > rows.count() // 40


def test_small_forests_are_fitted_side_by_side_and_large_ones_in_turn(spark):
    together = threading.Barrier(4)

    def meet_others(task: int) -> int:
        together.wait(timeout=30)  # passes only while four tasks run at once
        return task * 10

    assert md.side_by_side(spark, meet_others, range(4), n_train=1000) == [0, 10, 20, 30]
    running, most = [], []

    def count_running(task: int) -> None:
        running.append(task)
        most.append(len(running))
        running.remove(task)

    md.side_by_side(spark, count_running, range(4), n_train=md.ROWS_AT_ONCE)
    assert max(most) == 1


def test_scoring_sends_the_trees_once(planted):
    model = md.fit_forest(planted.filter("volume is not null"), trees=3, depth=2)
    scored = md.score(model, planted)
    whole = model.transform(md._model_frame(planted)).select("ticker", "date", F.get(vector_to_array("probability"), 1).alias("p"))
    assert scored.join(whole, ["ticker", "date"]).filter("probability = p").count() == planted.count()
    assert "rawPrediction" not in scored._jdf.queryExecution().analyzed().toString()
