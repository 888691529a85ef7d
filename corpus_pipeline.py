"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage consumes the previous stage's output. All but the last only filter rows and preserve
the input schema; see the underlying operators' docstrings for edge-case handling.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowtide.llm import bpe
from flowtide.llm.exact_dedup import drop_exact_duplicates
from flowtide.llm.jaccard import drop_near_duplicates
from flowtide.llm.language import fit_language_model, filter_by_language_score
from flowtide.llm.mixing import sample_mixture
from flowtide.llm.queries import RECIPE, load_production_vocabulary
from flowtide.llm.tables import read_documents
from flowtide.runtime import materialize_result


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop low-confidence documents."""
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample sources towards the recipe's weights, using one epoch to avoid new duplicates."""
    mixture_input = docs.selectExpr(
        "doc_id", "text", "lang", "source", "struct(*) AS original"
    )
    return sample_mixture(mixture_input, replace(RECIPE, max_epochs=1)).select(
        "original.*"
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """BPE-encode each text; ``lossless`` flags whether its ids decode to the original bytes."""
    lossless_sql = "decoded = binary(coalesce(text, '')) AS lossless"
    encoded = bpe.round_trip(docs, load_production_vocabulary())
    return encoded.selectExpr(
        "doc_id", "lang", "source", "n_tokens", "ids", lossless_sql
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixture", mix_sources),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result as Parquet."""

    def apply_stages() -> DataFrame:
        docs = read_documents(spark, data_dir)
        *filter_stages, (_, final_stage) = STAGES
        for name, stage in filter_stages:
            docs = materialize_result(
                spark, partial(stage, spark, docs, data_dir), name
            )
        return final_stage(spark, docs, data_dir)

    return materialize_result(spark, apply_stages, "corpus")
