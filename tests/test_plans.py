"""Physical plans: one exchange per key change, no Python in the hot path, filters at the scan."""

from __future__ import annotations
from equity_engine.operators import features as f
from equity_engine.plans.features import features_frame
from equity_engine.plans.quotes import landing_bars


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_plan(spark, small_dir):
    plan = plan_of(features_frame(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "PythonEval" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Window [") >= 1


def test_window_nodes_share_one_sort(spark, small_dir):
    plan = plan_of(f.build_features(landing_bars(spark, small_dir)))
    # Two sorts feed the partial and final de-duplication; every window node shares the third.
    assert plan.count("Sort [ticker") == 3


def test_risk_quantiles_are_within_one_percent_of_their_rank(spark, small_dir):
    from equity_engine.plans.dashboard import approx_risk_quantiles
    from equity_engine.plans.features import features_frame

    scores = [r.risk_score for r in features_frame(spark, small_dir).select("risk_score").collect()]
    found = {r.p: r.risk_score for r in approx_risk_quantiles(spark, small_dir).collect()}
    assert set(found) == {0.5, 0.9, 0.99}
    for p, value in found.items():
        assert value in scores
        assert sum(s < value for s in scores) <= (p + 0.01) * len(scores)
        assert sum(s <= value for s in scores) >= (p - 0.01) * len(scores)
