"""Queries over score tables, such as the one that every report appends to."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, expr, lag, try_divide

from flowtide.functions.epoch import parse_date
from flowtide.operators.joins import lookup_join
from flowtide.operators.quantiles import describe_groups
from flowtide.operators.ranking import with_rank
from flowtide.runtime import checkpoint
from flowtide.sources.schemas import ERROR_SCORES, RUN_KEYS, SERIES_KEYS

SCORE_KEYS = ("report", *SERIES_KEYS)

_SUMMARY_COLUMNS = ("series_length", *ERROR_SCORES, "total_run_time")

# Maps each summary statistic to its column in the `describe_groups` output.
_STATISTICS = {
    "count": "double(n_values)",
    "mean": "mean",
    "std": "std",
    "min": "min_value",
    "25%": "q25",
    "50%": "q50",
    "75%": "q75",
    "max": "max_value",
}


def summarize_runs(
    scores: DataFrame, start: str, end: str, report_codes: Sequence[str]
) -> DataFrame:
    """Compute summary statistics for each score, per report and run date in ``[start, end)``."""
    in_range = (col("run_date") >= parse_date(start)) & (
        col("run_date") < parse_date(end)
    )
    unpivoted_scores = (
        scores.filter(in_range & col("report").isin(list(report_codes)))
        .withColumn("series_length", expr("double(series_length)"))
        .unpivot(["report", "run_date"], list(_SUMMARY_COLUMNS), "score", "value")
    )
    statistics_sql = ", ".join(
        f"'{name}', {column}" for name, column in _STATISTICS.items()
    )
    return (
        describe_groups(unpivoted_scores, ["report", "run_date", "score"])
        .selectExpr("report", "run_date", "score", f"explode(map({statistics_sql}))")
        .groupBy("report", "run_date", col("key").alias("statistic"))
        .agg(
            *(
                expr(f"max(if(score = '{s}', value, NULL)) AS {s}")
                for s in _SUMMARY_COLUMNS
            )
        )
    )


def average_scores_by_run(scores: DataFrame) -> DataFrame:
    """Average the main scores of each run across its series."""
    mean_exprs = (
        avg(name).alias(name) for name in ("test_rmse", "test_mape", "test_mape_98")
    )
    return scores.groupBy(*RUN_KEYS).agg(expr("count(*) AS n_rows"), *mean_exprs)


def compute_mape_trend(scores: DataFrame) -> DataFrame:
    """Compare each series' MAPE with the previous run date's, using each date's last attempt."""
    series_window = Window.partitionBy(*SCORE_KEYS).orderBy("run_date")
    return (
        scores.groupBy(*SCORE_KEYS, "run_date")
        .agg(expr("max(struct(attempt, test_mape)).test_mape AS test_mape"))
        .withColumns(
            {
                "previous_run_date": lag("run_date").over(series_window),
                "previous_mape": lag("test_mape").over(series_window),
            }
        )
        .withColumn("mape_ratio", try_divide("test_mape", "previous_mape"))
    )


def get_latest_scores(scores: DataFrame, keys: Sequence[str] = SCORE_KEYS) -> DataFrame:
    """Return the scores from each series' latest run, breaking ties by the highest error."""
    latest_score_exprs = (
        expr(f"max(struct(run_date, attempt, {name})).{name} AS {name}")
        for name in ("test_mape", "test_rmse")
    )
    return scores.groupBy(*keys).agg(
        expr("max(run_date) AS run_date"), *latest_score_exprs
    )


def rank_by_mape(latest_scores: DataFrame) -> DataFrame:
    """Add ``mape_rank`` within each report; ties share a rank and a null MAPE gets a null rank."""
    latest_scores = checkpoint(latest_scores)
    mape_counts = (
        latest_scores.filter("test_mape IS NOT NULL")
        .groupBy("report", "test_mape")
        .count()
    )
    ranks = with_rank(
        mape_counts, ["report"], ["test_mape"], "mape_rank", copies="count"
    ).drop("count")
    return lookup_join(latest_scores, ranks, ["report", "test_mape"]).select(
        *latest_scores.columns, "mape_rank"
    )
