"""Forecast whether a live campaign will reach its goal, from the money raised so far.

The forecast looks at a campaign as it stood in an export while still live: the share of its goal raised, the
share of its time gone, and where the present pace leads. It learns from finished campaigns, each at its
last live snapshot; the model is saved for scoring those that are live today.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import amount, epoch_to_instant
from starload.operators.snapshots import SNAPSHOT_ORDER, campaign_snapshots
from starload.session import cut_lineage, fresh_dir, pin_utc
from starload.sources.tables import read_table

FEATURES = ["raised", "gone", "pace", "backers", "log_goal", "days", "goal_missing", "pledged_missing"]
STATE_COLUMNS = ["goal", "launched_at", "deadline"]


def live_states(snapshots: DataFrame) -> DataFrame:
    """Each campaign's last live snapshot, with ``final``: the outcome of its last snapshot of all.

    Later snapshots give nothing but that outcome.
    """
    state = F.struct(*SNAPSHOT_ORDER, *STATE_COLUMNS)
    return (
        snapshots.groupBy("cf_id")
        .agg(F.max(F.when(F.col("outcome") == "live", state)).alias("live"), F.max(state)["outcome"].alias("final"))
        .where("live IS NOT NULL")
        .select("cf_id", "live.*", "final")
    )


def forecast_features(states: DataFrame) -> DataFrame:
    """``cf_id, final`` and the features of live states. Missing or unreadable amounts have marks of their own."""
    goal = F.when(amount("goal") > 0, amount("goal"))
    start, end = F.unix_timestamp(epoch_to_instant("launched_at")), F.unix_timestamp(epoch_to_instant("deadline"))
    length = F.when(end > start, end - start)
    gone = F.least(F.greatest((F.unix_timestamp("snapshot_time") - start) / length, F.lit(0.0)), F.lit(1.0))
    raised = F.log1p(F.greatest(F.col("pledged"), F.lit(0.0)) / goal)
    unknown = F.lit(-1.0)
    return states.select(
        "cf_id", "final",
        F.coalesce(raised, unknown).alias("raised"),
        F.coalesce(gone, unknown).alias("gone"),
        F.coalesce(F.log1p(F.expm1(raised) / F.greatest(gone, F.lit(0.02))), unknown).alias("pace"),
        F.coalesce(F.log1p(F.col("backers_count").cast("double")), unknown).alias("backers"),
        F.coalesce(F.log1p(goal), unknown).alias("log_goal"),
        F.coalesce(length / 86400.0, unknown).alias("days"),
        goal.isNull().cast("double").alias("goal_missing"),
        F.col("pledged").isNull().cast("double").alias("pledged_missing"),
    )


def train_forecast(finished: DataFrame) -> PipelineModel:
    """A boosted-tree model on features with ``label`` (1.0 for success)."""
    trees = GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, stepSize=0.15, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(finished)


def score_live(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``probability`` of success for live campaigns, next to their features."""
    return model.transform(features).withColumn("probability", vector_to_array("probability")[1])


def live_campaign_forecast(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on finished campaigns, save the model, and forecast the fifth that was held out.

    Returns ``cf_id, probability, label`` of held-out campaigns (``cf_id`` divisible by 5).
    """
    pin_utc(spark)
    snapshots = campaign_snapshots(read_table(spark, data_dir, "campaign_rows"), read_table(spark, data_dir, "drive_files"))
    finished = forecast_features(live_states(snapshots)).where(F.col("final").isin("successful", "failed", "canceled"))
    labelled = cut_lineage(finished.withColumn("label", (F.col("final") == "successful").cast("double")))
    held_out = F.col("cf_id") % 5 == 0
    model = train_forecast(labelled.where(~held_out))
    model.write().overwrite().save(model_dir or fresh_dir(spark, "forecast_model"))
    return score_live(model, labelled.where(held_out)).select("cf_id", "probability", F.col("label").cast("int").alias("label"))
