"""Corpus sampling to target mixture weights, using a hierarchical token budget.

The tree's levels are domain, language and source. Each node splits its budget among its children
by weight. Budget beyond a child's capacity is redistributed to its siblings, and to an ancestor's
siblings only once the whole branch is exhausted. Each leaf then samples its documents epoch by
epoch, in a seeded order per epoch, until its budget is met.

Uses only built-in Spark functions. The plan is computed from document sizes alone and yields one
cutoff per leaf, so texts are never sorted.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from flowtide.operators.joins import lookup_join
from flowtide.runtime import materialize, materialize_result

LEVELS = ["domain", "lang", "source"]
WILDCARD = "*"
UNKNOWN = "unknown"


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    Attributes:
        weights: Each node's weight relative to its siblings, keyed by path, e.g. ``("web", "en")``.
            `WILDCARD` matches any name, and the first matching entry applies. The default is 1.
            A node with weight 0 is excluded, even if that leaves the budget unmet.
        domains: Mapping from source to domain.
        other_domain: The domain for sources missing from ``domains``.
        total_tokens: The token budget. Defaults to ``share`` of the corpus's tokens.
        share: See ``total_tokens``.
        max_epochs: The maximum number of passes over a leaf's tokens.
        seed: Seed for the document order in each epoch.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "other"
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                self.total_tokens or 0,
                self.share,
                self.max_epochs,
                *self.weights.values(),
            )
            < 0
        ):
            raise ValueError("weights, budgets and epochs cannot be negative")
        if any(
            isinstance(path, str) or not 0 < len(path) <= len(LEVELS)
            for path in self.weights
        ):
            raise ValueError(f"a path is a tuple of one to three names: {LEVELS}")


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Used as the default token count."""
    return regexp_count(text, lit(r"\S+"))


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return each sampled row once per epoch in which it is selected.

    Adds or replaces ``domain``, ``n_tokens``, ``epoch`` (zero-based) and ``order_key``, the row's
    seeded sort key in that epoch. A leaf takes documents until it meets its budget, so it overshoots
    by less than one document. A null ``lang`` or ``source`` maps to the `UNKNOWN` node. Rows without
    tokens are never sampled. Rows with the same id and text are kept or dropped together; the id
    may be null. The result does not depend on how the input is partitioned.

    Args:
        docs: Rows with ``doc_id``, ``text``, ``lang`` and ``source``.
        config: The mixture weights and token budget.
        token_count: The number of tokens in each row. Defaults to the word count.
    """
    annotated = _with_mixture_columns(docs, config, token_count)
    quotas = materialize_result(
        docs.sparkSession,
        lambda: _compute_quotas(annotated.drop("row"), config),
        "quotas",
    )
    in_partial_epoch = _order_key(config, col("full_epochs")) <= col("cut_off")
    n_epochs = col("full_epochs") + when(in_partial_epoch, 1).otherwise(0)
    epochs = when(
        (n_epochs > 0) & (col("n_tokens") > 0), sequence(lit(0), n_epochs - 1)
    )
    sampled = lookup_join(annotated, quotas, LEVELS, "inner").withColumn(
        "epoch", explode(epochs)
    )

    added_cols = ["domain", "n_tokens", "epoch", "order_key"]
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    keyed = sampled.withColumn("order_key", _order_key(config, col("epoch")))
    return keyed.select(*passthrough_cols, *added_cols)


def compute_token_budgets(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return ``n_docs``, ``n_tokens`` and ``budget`` for each leaf `sample_mixture` can use."""
    return _compute_leaf_budgets(
        _with_mixture_columns(docs, config, token_count).drop("row"), config
    )


def _with_mixture_columns(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None
) -> DataFrame:
    source = coalesce("source", lit(UNKNOWN))
    domains = create_map(*map(lit, chain(*config.domains.items()))).cast(
        "map<string,string>"
    )
    token_count = word_count(col("text")) if token_count is None else token_count
    return docs.select(
        struct("*").alias("row"),
        coalesce(try_element_at(domains, source), lit(config.other_domain)).alias(
            "domain"
        ),
        coalesce("lang", lit(UNKNOWN)).alias("lang"),
        source.alias("source"),
        greatest(token_count.cast("bigint"), lit(0)).alias("n_tokens"),
        xxhash64("doc_id", "text").alias("identity"),
    )


def _order_key(config: MixtureConfig, epoch: Column) -> Column:
    return shiftrightunsigned(xxhash64(lit(config.seed), epoch, "identity"), 1)


def _compute_leaf_budgets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    leaves = doc_sizes.groupBy(LEVELS).agg(
        count_if(col("n_tokens") > 0).alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    weights = {
        f"{level}_weight": _node_weight(config, depth)
        for depth, level in enumerate(LEVELS, 1)
    }
    capacity = floor(col("n_tokens") * config.max_epochs)
    leaves = leaves.withColumns({"root": lit(0), "capacity": capacity, **weights})
    leaves = materialize(leaves, "leaves")
    eligible_leaves = leaves.filter(least("capacity", *weights) > 0)

    total_budget = coalesce(
        lit(config.total_tokens), floor(F.sum("n_tokens") * config.share)
    )
    nodes = leaves.groupBy("root").agg(total_budget.alias("budget"))
    path = ["root"]
    for level in LEVELS:
        children = eligible_leaves.groupBy(*path, level).agg(
            F.sum("capacity").alias("capacity"),
            F.max(f"{level}_weight").alias("weight"),
        )
        nodes = _allocate_budget(children.join(nodes, path), path, level)
        path = [*path, level]
    return eligible_leaves.join(nodes, path).select(
        *LEVELS, "n_docs", "n_tokens", "budget"
    )


def _node_weight(config: MixtureConfig, depth: int) -> Column:
    weight = when(lit(False), 1.0)
    for path, value in config.weights.items():
        if len(path) == depth:
            names = [
                col(level) if name == WILDCARD else lit(name)
                for level, name in zip(LEVELS, path)
            ]
            weight = weight.when(array(*LEVELS[:depth]) == array(*names), float(value))
    return weight.otherwise(1.0)


def _allocate_budget(
    children: DataFrame, parent_keys: list[str], child_key: str
) -> DataFrame:
    """Split each parent's ``budget`` by ``weight``, in whole tokens and capped at ``capacity``.

    Uses water-filling: siblings saturate in order of capacity per unit weight. Each sibling gives
    a candidate rate of tokens per unit weight, assuming all earlier siblings are saturated. The
    actual rate is the maximum of those candidates.
    """
    sibling_window = Window.partitionBy(parent_keys)
    asc_window = sibling_window.orderBy(col("capacity") / col("weight"), child_key)
    running_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    desc_window = sibling_window.orderBy(
        (col("capacity") / col("weight")).desc(), desc(child_key)
    )
    remaining_budget = col("budget") - (
        F.sum("capacity").over(running_window) - col("capacity")
    )
    exact = least("capacity", col("weight") * F.max("rate").over(sibling_window))
    # Rounding the running total keeps the children's sum equal to the parent's budget.
    rounded = col("running") - lag("running", 1, 0).over(asc_window)
    return (
        children.withColumn(
            "rate", remaining_budget / F.sum("weight").over(desc_window)
        )
        .withColumn("exact", exact)
        .withColumn(
            "running", F.round(F.sum("exact").over(running_window)).cast("bigint")
        )
        .select(*parent_keys, child_key, least("capacity", rounded).alias("budget"))
    )


def _compute_quotas(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each leaf's ``full_epochs`` and the last order key included in its partial epoch."""
    doc_sizes = materialize(doc_sizes, "sizes").filter("n_tokens > 0")
    plan = _compute_leaf_budgets(doc_sizes, config).selectExpr(
        *LEVELS,
        "budget div n_tokens AS full_epochs",
        "budget % n_tokens AS rest",
        f"{(1 << 63) - 1} div ceil(sqrt(n_docs)) AS slice_width",
    )
    plan = materialize(plan, "leaf-budgets")
    candidates = lookup_join(doc_sizes, plan.filter("rest > 0"), LEVELS, "inner")
    candidates = candidates.withColumn(
        "cut_off", _order_key(config, col("full_epochs"))
    )
    candidates = candidates.withColumn("slice", expr("cut_off div slice_width"))

    # For a leaf of n documents, search sqrt(n) slices, then the sqrt(n) documents of one slice.
    last_slices = materialize(
        _find_partial_epoch_cutoff(candidates, "slice"), "last-slices"
    )
    last_slice_docs = lookup_join(
        candidates.drop("rest"), last_slices, [*LEVELS, "slice"], "inner"
    )
    cutoffs = _find_partial_epoch_cutoff(last_slice_docs, "cut_off").drop("rest")
    return plan.join(cutoffs, LEVELS, "left").select(*LEVELS, "full_epochs", "cut_off")


def _find_partial_epoch_cutoff(candidates: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's cumulative token count reaches ``rest``.

    In the result, ``rest`` is the budget that remains just before that value.
    """
    totals = candidates.groupBy(*LEVELS, "rest", order_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy(LEVELS).orderBy(order_col)
    ) - col("n_tokens")
    remaining = totals.withColumn("rest", col("rest") - preceding_tokens)
    return remaining.filter("rest BETWEEN 1 AND n_tokens").drop("n_tokens")
