"""Queries that run the corpus operators on a data directory with their production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    transform,
)

from flowtide.llm import bpe
from flowtide.llm.exact_dedup import find_copies
from flowtide.llm.jaccard import duplicate_groups_with_link_counts
from flowtide.llm.language import fit_language_model, identify_languages
from flowtide.llm.mixing import WILDCARD, MixtureConfig, sample_mixture
from flowtide.llm.secret_scan import scan_secrets
from flowtide.llm.spot_signatures import signature_join, with_fingerprints
from flowtide.llm.suffix_dedup import remove_repeated_passages
from flowtide.llm.tables import read_documents, read_labels
from flowtide.llm.toxicity import fit_chain, score_toxicity

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Downsample the large crawl, upsample a few curated sources, and give English half of each domain.
RECIPE = MixtureConfig(
    weights={("crawl",): 2, ("curated",): 3, ("other",): 5, (WILDCARD, "en"): 3},
    domains={"src0": "crawl", **{f"src{i}": "curated" for i in range(1, 6)}},
    share=0.8,
    max_epochs=2,
)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on a 75% training split."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components and link counts at a 75% shingle similarity threshold."""
    return duplicate_groups_with_link_counts(read_documents(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    copies = find_copies(read_documents(spark, data_dir))
    return copies.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose spot signatures have a Jaccard similarity of at least 75%."""
    matches = signature_join(with_fingerprints(read_documents(spark, data_dir)))
    return matches.components().toDF("doc_id", "n_signatures", "component_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the `RECIPE` mixture, returning one row per sampled document and epoch."""
    mixture = sample_mixture(read_documents(spark, data_dir), RECIPE)
    return mixture.select(
        "doc_id", "domain", "lang", "source", "n_tokens", "epoch", "order_key"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in earlier documents and return per-document removal statistics."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier chain over two labels: junk first, then toxic."""
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir).withColumn("junk", 1 - col("quality"))
    scored = score_toxicity(docs, fit_chain(docs, labels, ["junk", "toxic"]))
    return scored.selectExpr(
        "doc_id",
        "scores.toxic AS toxic_score",
        "scores.toxic >= 0.5 AS toxic",
        "scores.junk AS junk_score",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credential findings and count the non-weak ones by kind."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return size(F.filter("base", lambda f: f["kind"] == kind)).cast("bigint")

    scanned = scan_secrets(read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("findings", lambda f: ~f["weak"])
    ).select(
        "doc_id",
        *(
            count_findings(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        read_documents(spark, data_dir), load_production_vocabulary()
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def load_production_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load `RANK_FILE` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_rank_file(os.path.join(tokenizer_dir, RANK_FILE))
