"""Train, warm-start, save and inspect the gradient-boosted response-time model."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit

from flowtide.learning.features import FEATURES, LABEL, Codebook
from flowtide.learning.trees import fit_trees
from flowtide.runtime import (
    checkpoint,
    create_literal_df,
    run_concurrently,
    scratch_scope,
)
from flowtide.sources.folder import Folder


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Together with the training data, they fully determine the model.

    Attributes:
        trees: Number of trees to add.
        max_depth: Maximum number of splits from a tree's root to a leaf.
        learning_rate: Fraction of the squared-error residual that each tree corrects.
        partitions: Number of training partitions, which caps parallelism. Split candidates are
            sampled per partition, so this affects the model. Use about one per million examples.
        seed: Random seed for sampling split candidates.
    """

    trees: int = 30
    max_depth: int = 6
    learning_rate: float = 0.3
    partitions: int = 2
    seed: int = 0

    def estimator(self) -> GBTRegressor:
        """Return an estimator with ``residual`` as the label and ``count`` as the weight."""
        return GBTRegressor(
            labelCol="residual",
            weightCol="count",
            lossType="squared",
            maxIter=self.trees,
            maxDepth=self.max_depth,
            # Spark fits each tree to the loss gradient, which is twice the residual.
            stepSize=self.learning_rate / 2,
            seed=self.seed,
        )


@dataclass(frozen=True)
class ResponseModel:
    """A codebook and additive tree ensembles, each fitted to the residuals of the previous ones.

    A model with no ensembles predicts 0, so boost an empty model to train from scratch.
    """

    codebook: Codebook
    ensembles: tuple[GBTRegressionModel, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "ResponseModel":
        """Load a model written by `save`."""
        folder = Folder(spark, root)
        if not folder.exists("complete"):
            raise FileNotFoundError(f"no complete model in {root}")
        paths = [folder.path(f"trees/{name}") for name in folder.subfolders("trees")]
        ensembles = run_concurrently(
            spark, [partial(GBTRegressionModel.load, path) for path in paths]
        )
        return cls(Codebook(spark, folder.path("codes")), tuple(ensembles))

    def save(self, spark: SparkSession, root: str) -> None:
        """Write the ensembles and the codebook to a new folder."""
        folder = Folder(spark, root)
        if folder.names(""):
            raise FileExistsError(root)
        write_jobs = [partial(self.codebook.copy_to, folder.path("codes"))]
        for index, ensemble in enumerate(self.ensembles):
            write_jobs.append(partial(ensemble.save, folder.path(f"trees/{index:04d}")))
        run_concurrently(spark, write_jobs)
        folder.publish_text("complete", "")

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector required by `boost` and `predict`."""
        vector = array_to_vector(array(*FEATURES.values()).cast("array<double>"))
        return self.codebook.encode(df).withColumn("features", vector)

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add the model's prediction as column ``output_col``."""
        df = df.withColumn(output_col, lit(0.0))
        for ensemble in self.ensembles:
            scored = ensemble.transform(df).withColumn(
                output_col, expr(f"{output_col} + prediction")
            )
            df = scored.drop("prediction")
        return df

    def boost(self, train_df: DataFrame, boosting: BoostingParams) -> "ResponseModel":
        """Return this model extended with trees fitted to its residuals on ``train_df``.

        Duplicates are collapsed into weighted examples, which are partitioned and sorted by value,
        so the trees don't depend on input row order or file layout.
        """
        example_cols = ["features", "residual"]
        residuals = self.predict(train_df).withColumn(
            "residual", expr(f"{LABEL} - predicted")
        )
        weighted = (
            residuals.groupBy(example_cols)
            .count()
            .repartition(boosting.partitions, *example_cols)
        )
        with scratch_scope(train_df.sparkSession):
            examples = checkpoint(weighted.sortWithinPartitions(example_cols))
            if examples.isEmpty():
                return self
            ensemble = fit_trees(examples, boosting.estimator())
        return ResponseModel(self.codebook, (*self.ensembles, ensemble))

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Rank the features by how many tree nodes split on them."""
        debug_string = "".join(ensemble.toDebugString for ensemble in self.ensembles)
        split_counts = Counter(
            map(int, re.findall(r"If \(feature (\d+) ", debug_string))
        )
        ranked = sorted(
            enumerate(FEATURES), key=lambda item: (-split_counts[item[0]], item[1])
        )
        rows = [
            (
                name,
                split_counts[index],
                split_counts[index] / max(split_counts.total(), 1),
                rank,
            )
            for rank, (index, name) in enumerate(ranked, start=1)
        ]
        schema = (
            "feature string, n_splits bigint, importance double, importance_rank int"
        )
        return create_literal_df(spark, rows, schema)
