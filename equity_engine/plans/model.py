"""Training, scoring and evaluation jobs over the feature table.

One forest is fitted per session, seed and state of the input files, and shared by the
scoring, importance and report jobs: fitting is the expensive step, and the
same seed on the same data and layout gives the same forest anyway. The
feature rows used for training and scoring are written once as a table under
the session's checkpoint folder and read from there. That cuts their lineage,
so a lost executor costs a re-read of that table, not a rebuild from the raw
lines, while the forest passes over the rows level by level.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.operators import features as ft
from equity_engine.operators import metrics as mt
from equity_engine.operators import model as md
from equity_engine.plans.features import features_frame
from equity_engine.plans.quotes import landing_bars
from equity_engine.schemas import PREDICTIONS, TUNING, WALK_FORWARD
from equity_engine.session import checkpoint_root, run_dir
from equity_engine.sources.tables import files_stamp, read_table, write_table

PREDICTION_COLUMNS = [f.name for f in PREDICTIONS.fields]


@dataclass
class TrainedForest:
    """A fitted forest with the stored rows it was trained and scored on."""

    model: PipelineModel
    rows: DataFrame
    scored: DataFrame


_FORESTS: dict[tuple, TrainedForest] = {}


def split_train_test(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every feature row with its seeded train/test assignment."""
    return md.split_train_test(features_frame(spark, data_dir), seed).select("ticker", "date", "is_test")


def select_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's inputs and label for every usable feature row."""
    rows = md.select_model_inputs(features_frame(spark, data_dir))
    return rows.select("ticker", "date", *md.MODEL_INPUTS, "target")


def train_forest(features: DataFrame, seed: int = 42) -> TrainedForest:
    """Split the feature rows, store them once, fit on the training rows and score the test rows."""
    spark = features.sparkSession
    checkpoint_root(spark)
    path = run_dir(spark, "model-rows")
    md.split_train_test(md.model_rows(features), seed).write.parquet(path)
    rows = spark.read.parquet(path)
    model = md.fit_forest(rows.filter(~F.col("is_test")), seed=seed)
    scored = md.score(model, rows.filter(F.col("is_test"))).select(*PREDICTION_COLUMNS)
    return TrainedForest(model, rows, scored)


def trained_forest(spark: SparkSession, data_dir: str, seed: int = 42) -> TrainedForest:
    """Fit the forest once per session, seed and state of the input files."""
    key = (spark.sparkContext.applicationId, files_stamp(spark, f"{data_dir.rstrip('/')}/quote_lines.parquet"), seed)
    if key not in _FORESTS:
        _FORESTS.clear()
        _FORESTS[key] = train_forest(features_frame(spark, data_dir), seed)
    return _FORESTS[key]


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted forest's shape: one row per tree with its depth and node count."""
    return md.forest_shape(spark, trained_forest(spark, data_dir).model)


def predict_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted direction of every test row."""
    return trained_forest(spark, data_dir).scored.select("ticker", "date", "prediction")


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's probability of an up move for every test row."""
    return trained_forest(spark, data_dir).scored.select("ticker", "date", "probability")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity-based importance of each model input."""
    return md.feature_importances(spark, trained_forest(spark, data_dir).model)


def top_features(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The `k` most important inputs."""
    return md.top_features(feature_importances(spark, data_dir), k)


def train_and_score(
    spark: SparkSession, data_dir: str, predictions_path: str | None = None, reports_path: str | None = None
) -> DataFrame:
    """Train, score the held-out rows and store them as the prediction table, with the reports on them.

    `<reports_path>/metrics` gets accuracy, ROC-AUC and the per-class figures, and
    `<reports_path>/importances` what each input contributes.
    """
    reports = reports_path or run_dir(spark, "model-reports")
    predictions = write_prediction_table(spark, data_dir, predictions_path)
    write_table(mt.evaluate_predictions(predictions), f"{reports}/metrics")
    write_table(feature_importances(spark, data_dir), f"{reports}/importances")
    return predictions


def write_prediction_table(spark: SparkSession, data_dir: str, predictions_path: str | None = None) -> DataFrame:
    """Replace the prediction table with the forest's test-row scores and read it back.

    The prediction table has its own path; the feature table is never touched.
    """
    path = predictions_path or run_dir(spark, "predictions")
    write_table(trained_forest(spark, data_dir).scored, path, sort_by=["ticker", "date"])
    return read_table(spark, path, PREDICTIONS, missing="error")


def next_day_signals(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Forecast the next close's direction from each ticker's latest bar.

    The latest bar has no next close yet, so the feature table never holds it. The
    forest learns from every usable feature row, none held out. A ticker whose latest
    bar lacks a close, a volume or a risk score gives no row.
    """
    checkpoint_root(spark)
    path = run_dir(spark, "labelled-bars")
    is_latest = F.lead("date").over(ft.by_ticker()).isNull()
    ft.label_bars(landing_bars(spark, data_dir)).withColumn("is_latest", is_latest).write.parquet(path)
    labelled = spark.read.parquet(path)
    model = md.fit_forest(md.model_rows(ft.complete_rows(labelled)), seed=seed)
    latest = labelled.filter("is_latest AND close IS NOT NULL AND risk_score IS NOT NULL")
    return md.score(model, md.model_rows(latest)).select(
        "ticker", "date", "close", "risk_score", "bullish_ma", "prediction", "probability"
    )


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, ROC-AUC and the per-class figures of the forest's test scores."""
    return mt.evaluate_predictions(trained_forest(spark, data_dir).scored)


def dated_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable model row with `known`, the date of the next bar, which decides its target; stored once."""
    checkpoint_root(spark)
    path = run_dir(spark, "dated-rows")
    labelled = ft.label_bars(landing_bars(spark, data_dir)).withColumn("known", F.lead("date").over(ft.by_ticker()))
    usable = md.model_rows(labelled.filter("target IS NOT NULL AND risk_score IS NOT NULL AND close IS NOT NULL"))
    usable.select("ticker", "date", "known", "close", "next_close", *md.MODEL_INPUTS, "target").write.parquet(path)
    return spark.read.parquet(path)


def known_before(rows: DataFrame, year: int) -> DataFrame:
    """The rows that can train a year's forest: their targets were known before it began."""
    return rows.filter(F.col("known") < F.make_date(F.lit(year), F.lit(1), F.lit(1)))


def forecast_year_by_year(rows: DataFrame, seed: int = 42) -> dict[int, tuple[int, DataFrame]]:
    """For each year with rows to train on: their number, and the year's rows with their stored forecasts."""
    spark = rows.sparkSession

    def forecast(year: int) -> tuple[int, DataFrame] | None:
        past = known_before(rows, year)
        n_train = past.count()
        if not n_train:
            return None
        path = run_dir(spark, f"scored-{year}")
        scored = md.score(md.fit_forest(past, seed=seed), rows.filter(F.year("date") == year))
        scored.select("ticker", "date", "close", "next_close", "target", "prediction", "probability").write.parquet(path)
        return n_train, spark.read.parquet(path)

    # A handful of years, whatever the number of rows.
    years = sorted(r["year"] for r in rows.select(F.year("date").alias("year")).distinct().collect())
    found = zip(years, md.side_by_side(spark, forecast, years, rows.count()))
    return {year: forecasts for year, forecasts in found if forecasts}


def walk_forward_evaluation(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Backtest the forecast: score each calendar year with a forest that knows only what came before it.

    One row per year with rows to train on and to test.
    """
    report_path = run_dir(spark, "walk-forward")
    for year, (n_train, scored) in forecast_year_by_year(dated_model_rows(spark, data_dir), seed).items():
        report = scored.agg(
            F.lit(year).alias("year"),
            F.lit(n_train).cast("bigint").alias("n_train"),
            F.count("*").alias("n_test"),
            F.avg(F.col("target").cast("double")).alias("up_share"),
            F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("accuracy"),
        )
        report.withColumn("roc_auc", mt.roc_auc(scored).scalar()).write.mode("append").parquet(report_path)
    return read_table(spark, report_path, WALK_FORWARD, missing="empty")


def backtest_forecast(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """What trading on the year-by-year forecasts would have earned, day by day, against holding every ticker."""
    forecasts = [scored for _, scored in forecast_year_by_year(dated_model_rows(spark, data_dir), seed).values()]
    none = spark.createDataFrame([], "date date, close double, next_close double, prediction int")
    return mt.trading_returns(reduce(DataFrame.unionByName, [f.select(none.columns) for f in forecasts], none))


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    trees: tuple[int, ...] = (50, 100),
    depths: tuple[int, ...] = (5, 10, 15),
    model_path: str | None = None,
    seed: int = 42,
) -> DataFrame:
    """Choose the forest's size and depth on the year before the latest, and confirm the choice on the latest.

    Every setting is trained on what was known before the earlier year and measured on
    that year. The best, or the smallest of equals, is trained anew for the latest year and saved at
    `model_path`, where `PipelineModel.load` finds it. No rows if a year has none to train on or test.
    """
    rows = dated_model_rows(spark, data_dir)
    latest = rows.agg(F.max(F.year("date"))).first()[0]
    years = [] if latest is None else [latest - 1, latest]
    parts = {year: (known_before(rows, year), rows.filter(F.year("date") == year)) for year in years}
    sizes = {year: (past.count(), test.count()) for year, (past, test) in parts.items()}
    if not sizes or not all(all(size) for size in sizes.values()):
        return spark.createDataFrame([], TUNING)

    def measured(year: int, n_trees: int, depth: int) -> tuple[PipelineModel, float]:
        past, test = parts[year]
        model = md.fit_forest(past, trees=n_trees, depth=depth, seed=seed)
        path = run_dir(spark, "tuning-scores")  # stored once, because the curve reads the scores several times
        md.score(model, test).select("target", "probability").write.parquet(path)
        return model, mt.roc_auc(spark.read.parquet(path)).first()[0]

    settings = [(n, depth) for n in sorted(set(trees)) for depth in sorted(set(depths))]
    found = md.side_by_side(spark, lambda setting: measured(latest - 1, *setting)[1], settings, sizes[latest - 1][0])
    auc = dict(zip(settings, found))
    chosen = min(auc, key=lambda setting: (-auc[setting], setting))
    model, final_auc = measured(latest, *chosen)
    model.save(model_path or run_dir(spark, "tuned-forest"))
    report = [(*s, *sizes[latest - 1], auc[s], s == chosen, final_auc if s == chosen else None) for s in auc]
    return spark.createDataFrame(report, TUNING)
