"""Streaming jobs for the land-cover classifier."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, when

from tunegrove.functions.chance import DEFAULT_SEED
from tunegrove.operators import trees
from tunegrove.plans.cover.inputs import LandCoverInputs
from tunegrove.sources.schemas import COVER_TYPE
from tunegrove.sources.versions import KEEP_VERSIONS
from tunegrove.streaming.runner import StreamJob
from tunegrove.streaming.tables import add_checks


def _load_or_fit_tree(
    job: StreamJob, inputs: LandCoverInputs, seed: int
) -> PipelineModel:
    """Load the decision tree, or fit and save it on the first run. Incomplete saves are ignored."""
    model_dir = job.state / "model"
    if not (model_dir / "_done").names():
        name = uuid.uuid4().hex
        model = trees.fit_model(inputs.line_examples, trees.SIMPLE_TREE, seed)
        model.save((model_dir / name).path)
        (model_dir / "_done" / name).touch()
        return model
    return PipelineModel.load((model_dir / (model_dir / "_done").names()[0]).path)


def stream_cover_predictions(
    spark: SparkSession,
    folder: str,
    arrivals: DataFrame | None = None,
    *,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Classify incoming plots with a saved decision tree and append to ``plot_predictions``.

    ``confidence`` is the predicted class's probability at the leaf node. Plots with a null feature
    are retained with ``scored`` set to false.
    """
    job = StreamJob(spark, folder, output, "cover_predictions")
    model = _load_or_fit_tree(job, LandCoverInputs(spark, folder), seed)
    plots_df = job.arrivals("cover_plots", arrivals).drop(COVER_TYPE)
    predictions_df = trees.predict(model, plots_df).select(
        "plot_id",
        col("prediction").isNotNull().alias("scored"),
        "prediction",
        array_max("probability").alias("confidence"),
    )
    return job.append("plot_predictions", predictions_df)


def stream_model_accuracy(
    spark: SparkSession,
    folder: str,
    arrivals: DataFrame | None = None,
    *,
    output: str | None = None,
    keep_versions: int = KEEP_VERSIONS,
) -> DataFrame:
    """Update each classifier's cumulative accuracy from incoming field visits."""
    job = StreamJob(spark, folder, output, "model_accuracy", keep_versions)
    is_correct = col("label") == col("prediction")
    conditions = {
        "checks": is_correct.isNotNull(),
        "correct": is_correct,
        "skipped": is_correct.isNull(),
    }
    indicator_cols = [
        when(cond, 1).otherwise(0).alias(name) for name, cond in conditions.items()
    ]
    table = job.tables.model_accuracy

    def process_batch(visits_df: DataFrame, version: int) -> None:
        table.merge(add_checks(visits_df.select("model_id", *indicator_cols)), version)

    job.drain(job.arrivals("cover_checks", arrivals), process_batch)
    return table.read()
