"""The direction model: split, inputs, an MLlib random forest, scores and importances.

The forest (Breiman 2001) is trained by MLlib across the cluster on binned
features; only split statistics travel to the driver. The split into training
and test rows is a hash of the row key, so it does not depend on partitioning
or on the order rows arrive in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The model inputs, in order; close is deliberately not one of them.
MODEL_INPUTS = ["open", "high", "low", "volume", "risk_score", "bullish_ma", "volatility"]

# A row is a test row when the first 8 hex digits of its key hash are below this (0.3 of 2^32).
TEST_SHARE_BOUND = "4ccccccd"

# Training rows in a partition. With 50 trees, a cached row takes about a kilobyte.
PARTITION_ROWS = 1 << 17

# Training rows of all forests that are fitted side by side.
ROWS_AT_ONCE, FORESTS_AT_ONCE = 1 << 21, 8

Task, Result = TypeVar("Task"), TypeVar("Result")

_ENCODED = {"bullish_ma": "bullish_ma_in"}


def split_train_test(features: DataFrame, seed: int = 42) -> DataFrame:
    """Add `is_test`: about 30% of rows, chosen by MD5 of '<seed>|<ticker>|<yyyy-MM-dd>'.

    The split is random over tickers and dates, not by time, so metrics on it
    are not a backtest.
    """
    key = F.concat_ws("|", F.lit(str(seed)), F.col("ticker"), F.date_format("date", "yyyy-MM-dd"))
    return features.withColumn("is_test", F.substring(F.md5(key), 1, 8) < F.lit(TEST_SHARE_BOUND))


def model_rows(features: DataFrame) -> DataFrame:
    """Feature rows the model can use: those with every input present.

    Only volume can be null in the feature table; a null trend flag is a
    value of its own (see `select_model_inputs`).
    """
    return features.filter(F.col("volume").isNotNull())


def select_model_inputs(features: DataFrame) -> DataFrame:
    """Model rows with their inputs as the model sees them: a null trend flag becomes -1."""
    enc = F.coalesce(F.col("bullish_ma"), F.lit(-1)).cast("int")
    return model_rows(features).withColumn("bullish_ma", enc)


def _label(df: DataFrame) -> DataFrame:
    meta = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}
    return df.withColumn("label", F.col("target").cast("double").alias("label", metadata=meta))


def _model_frame(df: DataFrame) -> DataFrame:
    """Inputs as doubles under assembler names, keeping the stored columns untouched."""
    enc = F.coalesce(F.col("bullish_ma"), F.lit(-1)).cast("double")
    return df.withColumn("bullish_ma_in", enc)


def _assembler() -> VectorAssembler:
    cols = [_ENCODED.get(c, c) for c in MODEL_INPUTS]
    return VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="error")


def spread_rows(train: DataFrame) -> DataFrame:
    """Deal many training rows into partitions of bounded size, each in a fixed order.

    A stored table is read in pieces of equal bytes, but its rows take far more room once
    the forest caches them. The order makes a partition that is computed again the same.
    """
    parts = train.count() // PARTITION_ROWS + 1
    if parts == 1:
        return train
    parts = max(parts, train.sparkSession.sparkContext.defaultParallelism)
    return train.repartition(parts, "ticker", "date").sortWithinPartitions("ticker", "date", *MODEL_INPUTS, "target")


def fit_forest(
    train: DataFrame, trees: int = 50, depth: int = 10, seed: int = 42, max_bins: int = 32
) -> PipelineModel:
    """Train one random forest on the training rows.

    Gini impurity, bootstrap samples, the square root of the inputs tried at
    each split. The label carries two classes in its metadata, so a training
    set holding one class still gives a two-class model.

    Each row's current node is cached between tree levels rather than found
    again from the root, and that cache is checkpointed every ten levels into
    the session's checkpoint folder, which cuts its lineage so a lost executor
    costs at most ten levels of work. Neither changes the trees.
    """
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=trees,
        maxDepth=depth,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        maxBins=max_bins,
        seed=seed,
        cacheNodeIds=True,
        checkpointInterval=10,
    )
    return Pipeline(stages=[_assembler(), forest]).fit(_label(_model_frame(spread_rows(train))))


def side_by_side(spark: SparkSession, fit: Callable[[Task], Result], tasks: Iterable[Task], n_train: int) -> list[Result]:
    """`fit` of every task, in their order; each fits a forest on `n_train` rows at most.

    A forest grows level by level, in many short jobs with work on the driver between them, so one
    alone leaves most of a cluster idle. Large training sets fill it, and are fitted one after another.
    """
    with ThreadPool(max(1, min(FORESTS_AT_ONCE, ROWS_AT_ONCE // max(1, n_train)))) as pool:
        return pool.map(inheritable_thread_target(spark)(fit), tasks, chunksize=1)


def forest_of(model: PipelineModel) -> RandomForestClassificationModel:
    return model.stages[-1]


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `probability` (class 1) and `prediction` (1 exactly when probability > 0.5).

    Every column that the forest adds sends all its trees with each stage, so it adds only one.
    """
    forest = forest_of(model)
    forest = forest.copy({forest.rawPredictionCol: "", forest.predictionCol: ""})
    scored = PipelineModel([*model.stages[:-1], forest]).transform(_model_frame(rows))
    prob = F.get(vector_to_array("probability"), 1)
    out = scored.withColumn("probability", prob)
    out = out.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    return out.drop("features", "bullish_ma_in")


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Impurity-based importance of each input, normalised to sum to 1."""
    imp = forest_of(model).featureImportances.toArray().tolist()
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame(list(zip(MODEL_INPUTS, [float(v) for v in imp])), schema)


def forest_shape(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per tree: its id, depth and node count."""
    rows = [(i, t.depth, t.numNodes) for i, t in enumerate(forest_of(model).trees)]
    schema = T.StructType(
        [T.StructField("tree_id", T.IntegerType()), T.StructField("depth", T.IntegerType()), T.StructField("num_nodes", T.IntegerType())]
    )
    return spark.createDataFrame(rows, schema)


def top_features(importances: DataFrame, k: int = 5) -> DataFrame:
    """The `k` largest importances, ranked from 1; ties by feature name."""
    from pyspark.sql.window import Window

    top = importances.orderBy(F.desc("importance"), "feature").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).cast("int")
    return top.select(rank.alias("rank"), "feature", "importance")
