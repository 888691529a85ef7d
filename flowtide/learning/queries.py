"""Machine learning jobs that run on the usage table in a data folder.

Models and their reports are written under ``root``, by default a new folder in the cluster's
shared folder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowtide.learning import evaluation
from flowtide.learning.boosting import BoostingParams, ResponseModel
from flowtide.learning.features import (
    FEATURES,
    LABEL,
    TEXT_FEATURES,
    Codebook,
    drop_incomplete_rows,
    with_model_split,
    with_split,
)
from flowtide.profiling.usage import with_period
from flowtide.runtime import materialize, new_folder, run_concurrently
from flowtide.sources.formats import JSON
from flowtide.sources.schemas import USAGE, USAGE_MEASURES
from flowtide.sources.tables import read_table

# Fixed rather than derived from the cluster size, so training is reproducible across clusters.
TRAINING_PARTITIONS = 32

INITIAL_BOOSTING = BoostingParams(trees=30, partitions=TRAINING_PARTITIONS)
CONTINUED_BOOSTING = BoostingParams(trees=240, partitions=TRAINING_PARTITIONS)

_ROW_KEY_COLUMNS = ("time_stamp", "source", "target", "subtarget")
_SCORED_ROW_COLUMNS = (*_ROW_KEY_COLUMNS, f"{LABEL} AS actual", "split")
_IS_TRAIN = "split = 'train'"


def usage_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the usage table and encode it as numeric features."""
    usage = _read_usage_rows(spark, data_dir)
    encoded = _build_untrained_model(usage).codebook.encode(usage)
    code_cols = (FEATURES[name] for name in TEXT_FEATURES)
    return encoded.select("time_stamp", *USAGE_MEASURES, "hour", "weekday", *code_cols)


def usage_train_test_split(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Split the cleaned usage rows 70/30 deterministically; duplicates get the same split."""
    usage = with_split(_read_usage_rows(spark, data_dir), USAGE.names, seed)
    return usage.select(*_ROW_KEY_COLUMNS, "byte_count", LABEL, "split")


def boosted_response_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    boosting: BoostingParams = INITIAL_BOOSTING,
    large_error: float = evaluation.LARGE_ERROR_THRESHOLD,
) -> DataFrame:
    """Train and save a response-time model, and return each row's prediction and error.

    Predictions come from the reloaded model. The per-split error summary and the rows with large
    errors are written next to the model as JSON.
    """
    root = root or new_folder(spark, "response-model")
    usage = with_model_split(_read_usage_rows(spark, data_dir))
    _train(usage, boosting).save(spark, f"{root}/model")

    model = ResponseModel.load(spark, f"{root}/model")
    predictions = model.predict(model.with_features(usage)).selectExpr(
        *_SCORED_ROW_COLUMNS, "predicted"
    )
    errors = materialize(evaluation.with_errors(predictions), "errors")
    JSON.write(evaluation.error_summary(errors), f"{root}/error_summary")
    JSON.write(evaluation.large_errors(errors, large_error), f"{root}/large_errors")
    return errors


def boosted_error_histograms(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingParams = INITIAL_BOOSTING,
    large_error: float = evaluation.CHART_LARGE_ERROR_THRESHOLD,
) -> DataFrame:
    """Return histograms of the response-time model's absolute and percentage errors."""
    errors = boosted_response_model(spark, data_dir, boosting=boosting)
    return evaluation.error_histograms(errors, large_error)


def continue_boosted_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    initial_boosting: BoostingParams = INITIAL_BOOSTING,
    continued_boosting: BoostingParams = CONTINUED_BOOSTING,
) -> DataFrame:
    """Score the rows after the first 30 days with an initial, a continued and a fresh model.

    The initial model is trained on the first 30 days, saved and reloaded. The continued model
    warm-starts from it on the later rows; the fresh model is trained only on those rows. The RMSE
    of all three is written as JSON.
    """
    root = root or new_folder(spark, "continued-model")
    usage = with_model_split(with_period(_read_usage_rows(spark, data_dir)))
    untrained_model = _build_untrained_model(usage)
    early_train_df = untrained_model.with_features(
        usage.filter(f"period = 1 AND {_IS_TRAIN}")
    )
    untrained_model.boost(early_train_df, initial_boosting).save(spark, f"{root}/first")

    initial_model = ResponseModel.load(spark, f"{root}/first")
    late_df = materialize(
        initial_model.with_features(usage.filter("period = 2")), "late-rows"
    )
    late_train_df = late_df.filter(_IS_TRAIN)
    continued_model, fresh_model = run_concurrently(
        spark,
        [
            partial(base.boost, late_train_df, continued_boosting)
            for base in (initial_model, untrained_model)
        ],
    )
    continued_model.save(spark, f"{root}/continued")

    models = {
        "pred_first": initial_model,
        "pred_continued": continued_model,
        "pred_fresh": fresh_model,
    }
    for output_col, model in models.items():
        late_df = model.predict(late_df, output_col)
    predictions = materialize(
        late_df.selectExpr(*_SCORED_ROW_COLUMNS, *models), "predictions"
    )
    JSON.write(evaluation.rmse_by_model(predictions, list(models)), f"{root}/rmse")
    return predictions


def boosted_feature_importance(
    spark: SparkSession, data_dir: str, boosting: BoostingParams = INITIAL_BOOSTING
) -> DataFrame:
    """Train the response-time model and rank its features by split count."""
    usage = with_model_split(_read_usage_rows(spark, data_dir))
    return _train(usage, boosting).feature_importance(spark)


def _read_usage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete_rows(read_table(spark, data_dir, "application_usage"))


def _build_untrained_model(usage: DataFrame) -> ResponseModel:
    return ResponseModel(
        Codebook.build(usage, new_folder(usage.sparkSession, "text-codes"))
    )


def _train(usage: DataFrame, boosting: BoostingParams) -> ResponseModel:
    untrained_model = _build_untrained_model(usage)
    return untrained_model.boost(
        untrained_model.with_features(usage.filter(_IS_TRAIN)), boosting
    )
