"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, 2008).

A spot signature is the chain of content words that follows a stopword. Stopwords are frequent in
prose but rare in menus, tables and advertisements, so the signatures capture a page's main content
and ignore short boilerplate. A long run without stopwords, such as a list or prose in another
language, also counts as content and is covered in full. Uses only built-in Spark functions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from flowtide.llm.expressions import let
from flowtide.llm.prefix_join import PrefixJoin
from flowtide.operators.joins import lookup_join
from flowtide.runtime import materialize

# English, German, French and Spanish stopwords: articles, auxiliary verbs and common particles.
COMMON_WORDS = (
    *"a an the is are was were be has have and of to that".split(),
    *"der die das den ein eine ist sind hat und zu von".split(),
    *"le la les un une est sont et de des du".split(),
    *"el los las una es son y que del".split(),
)


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Settings for spot signature extraction.

    Attributes:
        anchors: Lowercase stopwords. Chains start after them and skip over them.
        chain_length: Number of content words per chain; may be truncated at the end of the text.
        distance: A chain takes every ``distance``-th content word.
        long_stretch: In a run of at least this many content words, a chain starts at every word.
    """

    anchors: tuple[str, ...] = COMMON_WORDS
    chain_length: int = 3
    distance: int = 1
    long_stretch: int = 16

    def __post_init__(self) -> None:
        if min(self.chain_length, self.distance, self.long_stretch) < 1:
            raise ValueError(
                "chain_length, distance and long_stretch must be at least 1"
            )

    def of(self, text: Column) -> Column:
        """Return the sorted 64-bit hashes of the distinct signatures in the full text.

        Case and punctuation are ignored. A chain starts after each stopword and at every word of a
        long run without stopwords. If this yields no chains, one starts at every word of the text.
        Text that is null or contains no letters or digits has no signatures.
        """
        words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        chains = let(coalesce(words, array()), self._chains)
        return sort_array(array_distinct(transform(chains, self._hash)))

    def _chains(self, words: Column) -> Column:
        chain_span = self.chain_length * self.distance
        chain_pattern = (
            f"(?=([^* ]++(?:[* ]++[^* ]++){{{self.distance - 1},{chain_span - 1}}}))"
        )
        anchored = regexp_extract_all(self._starred(words), lit(rf"\* {chain_pattern}"))
        fallback = regexp_extract_all(
            concat_ws(" ", lit(""), words), lit(f" {chain_pattern}")
        )
        return let(
            anchored, lambda chains: when(size(chains) > 0, chains).otherwise(fallback)
        )

    def _starred(self, words: Column) -> Column:
        """Join the words, with ``*`` replacing each stopword and preceding each word of a long run."""

        def mark_long_run(run: Column) -> Column:
            is_long = run.rlike(f"^(?: [^ ]++){{{self.long_stretch}}}")
            return when(is_long, replace(run, lit(" "), lit(" * "))).otherwise(run)

        marked = transform(
            words, lambda w: when(w.isin(*self.anchors), "*").otherwise(w)
        )
        runs = split(concat_ws(" ", lit(""), marked), r" \*")
        return array_join(transform(runs, mark_long_run), " *")

    def _hash(self, chain: Column) -> Column:
        content = replace(chain, lit("* "))
        if self.distance > 1:
            content = F.filter(
                split(content, " "), lambda _, i: (i + 1) % self.distance == 0
            )
        return xxhash64(content)


def with_fingerprints(
    docs: DataFrame, config: SpotSignatureConfig = SpotSignatureConfig()
) -> DataFrame:
    """Add or replace ``signatures`` and ``fingerprint``, computed independently for each row."""
    with_signatures = docs.withColumn("signatures", config.of(col("text")))
    return with_signatures.withColumn("fingerprint", fingerprint(col("signatures")))


def fingerprint(signatures: Column) -> Column:
    """Serialize a signature set as a string with 16 hexadecimal digits per signature."""
    return lower(
        array_join(transform(signatures, lambda s: lpad(F.hex(s), 16, "0")), "")
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1.0 if both are empty."""
    total_size = size(left) + size(right)
    overlap = size(array_intersect(left, right))
    return coalesce(let(overlap, lambda n: try_divide(n, total_size - n)), lit(1.0))


def signature_join(docs: DataFrame, percent: int = 75) -> PrefixJoin:
    """Build a self-join on ``signatures`` with a minimum Jaccard similarity of ``percent``.

    Sets are partitioned by length, so a set can match only within its own partition and the two
    adjacent ones. Within those, only rare signatures are indexed, and a pair is pruned as soon as
    too few signatures remain. Rows with no signatures or a null id never match.
    """
    sets = docs.select(
        "doc_id", "signatures", monotonically_increasing_id().alias("row")
    )
    sets = materialize(
        sets.withColumn("size", size("signatures").cast("bigint")), "signatures"
    )
    items = sets.select("row", explode("signatures").alias("item"))
    repeated = materialize(
        items.groupBy("item").count().filter("count > 1"), "repeated-signatures"
    )
    rarest_first = sort_array(collect_list(struct("count", "item")))["item"]
    shared = lookup_join(items, repeated, ["item"], "inner").groupBy("row")
    profiles = sets.join(shared.agg(rarest_first.alias("shared")), "row", "left")

    limits = array(*map(lit, partition_length_limits(percent)))
    partition_index = size(F.filter(limits, lambda limit: limit < col("size")))
    return PrefixJoin(
        profiles, percent, partitions=array(partition_index, partition_index + 1)
    )


def partition_length_limits(percent: int) -> Iterator[int]:
    """Yield each partition's maximum set length, covering any set the previous one can match."""
    limit = 1
    while limit < 1 << 31:
        yield limit
        limit = max(limit * 100 // percent, limit + 1 + limit // 8)
