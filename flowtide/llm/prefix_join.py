"""An exact Jaccard self-join of sets by grouped prefix filtering (Bouros et al., 2012).

With all sets in one order, rarest item first, two similar sets share an item among their first
few. Sets of equal size and prefix form a group. Pairs of groups are found by their prefixes and
filtered by length, position and a small bitmap of their items; only the pairs that remain are
expanded to their members and verified.

An item that only one document has can match nothing, so it counts in the size and is not listed.
That drops most documents at once, and lets near copies with private edits share a group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    bit_or,
    call_function,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    shiftright,
    size,
    struct,
    transform,
    xxhash64,
)

from flowtide.llm.components import connected_components, relabel
from flowtide.llm.expressions import let
from flowtide.llm.link_counts import count_linked_rows
from flowtide.operators.joins import lookup_join
from flowtide.runtime import materialize, materialize_result

_BITMAP_WORDS = 8


class PrefixJoin:
    """Links documents when 100 * intersection >= ``percent`` * union.

    Equal sets, told by 128 bits of hash, are compared once, under their smallest id, the
    ``set_id``. Empty sets and rows without an id link with nothing. Rows of one id are one node.

    Args:
        profiles: For each document ``doc_id``, the ``size`` of its set, and ``shared``: its items
            that other documents may have too, in an order common to all sets.
        percent: The least similarity, from 1 to 100.
        partitions: An array expression on ``size``; sets meet only in a partition that both name.
    """

    def __init__(
        self, profiles: DataFrame, percent: int, partitions: Column | None = None
    ) -> None:
        if not 0 < percent <= 100:
            raise ValueError("percent must be from 1 to 100")
        self._percent = percent
        self._partitions = array(lit(0)) if partitions is None else partitions

        can_link = f"doc_id IS NOT NULL AND size > 0 AND 100L * size(shared) >= {percent} * size"
        # A set with private items equals no other, so its id is part of its digest.
        owner = "if(size > size(shared), doc_id, NULL)"
        content = f"concat_ws(',', {owner}, xxhash64(1, shared), xxhash64(2, shared))"
        documents = materialize(
            profiles.selectExpr(
                "doc_id",
                "size",
                f"if({can_link}, shared, NULL) AS shared",
                f"if({can_link}, unhex(sha2({content}, 256)), NULL) AS digest",
            ),
            "set-profiles",
        )
        self._loners = documents.filter("digest IS NULL").select("doc_id", "size")
        self._linkable = documents.filter("digest IS NOT NULL").select(
            "doc_id", "size", "digest"
        )

        least_overlap = f"({percent} * size + 99) div 100"
        kind = (
            "unhex(md5(concat_ws(',', size, xxhash64(1, shared), xxhash64(2, shared))))"
        )
        self._sets = materialize(
            documents.filter("digest IS NOT NULL")
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("set_id"), F.first("shared").alias("shared"))
            .withColumn("n_shared", size("shared").cast("bigint"))
            .withColumn(
                "prefix", expr(f"slice(shared, 1, int(n_shared - {least_overlap} + 1))")
            )
            .withColumn("group", xxhash64("size", "n_shared", "prefix"))
            .withColumn("kind", expr(kind))
            .withColumn("bitmap", _bitmap(col("shared"))),
            "distinct-sets",
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``size`` and ``set_id`` for every row."""
        return self._per_document(self._sets, "set_id")

    def links(self) -> DataFrame:
        """Return every link between different sets: ids ``a`` < ``b``, ``overlap`` and ``union``.

        Their number is quadratic in a cluster of near copies; `components` doesn't list them.
        """
        postings = self._postings(self._sets)
        pairs = self._group_pairs(
            postings.filter(self._is_indexed()), postings, ["token"]
        )
        return self._verified(
            self._expand(pairs, self._sets.select("group", "set_id"), ["group"])
        )

    def link_counts(self) -> DataFrame:
        """Add to `membership` ``n_links``: how many other rows each links with, copies included."""
        return self._with_link_counts(self._connected_sets(), "set_id")

    def components(self, count_links: bool = False) -> DataFrame:
        """Return ``doc_id``, ``size`` and ``component``: the smallest id that links lead to.

        Sets are first compared with one leader per prefix item, which connects a cluster of near
        copies in linear time. Then every candidate pair is verified that is not yet connected.
        ``count_links`` adds the ``n_links`` of `link_counts`, which compares connected sets too.
        """
        per_document = self._with_link_counts if count_links else self._per_document
        return materialize_result(
            self._sets.sparkSession,
            lambda: per_document(self._connected_sets(), "component"),
            "document-components",
        )

    def _connected_sets(self) -> DataFrame:
        """Return the sets, without their items, each with its ``component``."""
        alone = self._sets.drop("shared").withColumn("component", col("set_id"))

        def connect() -> DataFrame:
            first = connected_components(self._verified(self._pairs_with_leaders()))
            sets = materialize(relabel(alone.drop("kind"), first), "led-sets")
            bridges = self._verified(self._pairs_across_components(sets)).select(
                "a", "b"
            )
            return connected_components(bridges.union(first))

        return relabel(
            alone, materialize_result(alone.sparkSession, connect, "set-components")
        )

    def _with_link_counts(self, sets: DataFrame, label: str) -> DataFrame:
        """Like `_per_document` for connected ``sets``, with each row's ``n_links``.

        Sets that differ only in private items are of one kind and link with the same others, so
        one of them is compared for all. Two sets of a kind overlap in just their shared items.
        """
        kind = ["component", "kind"]
        copies = self._linkable.groupBy("digest").agg(count("*").alias("copies"))
        sets = sets.select("digest", "set_id", "size", "n_shared", *kind).join(
            copies, "digest"
        )
        sets = materialize(sets, "set-kinds")
        kinds = sets.groupBy(*kind, "n_shared").agg(
            F.min("digest").alias("digest"), F.sum("copies").alias("n_rows")
        )
        kinds = materialize(kinds, "kinds")

        partitions = transform(self._partitions, lambda one: xxhash64(one)).alias(
            "partitions"
        )
        contents = self._sets.select("digest", "size", "shared", "prefix", partitions)
        totals = kinds.join(
            count_linked_rows(kinds, contents, self._percent), "digest", "left"
        )
        totals = materialize(totals.select(*kind, "n_rows", "n_others"), "kind-links")

        within = f"if(100 * n_shared >= {self._percent} * (2 * size - n_shared), n_rows, copies)"
        counted = lookup_join(sets, totals, kind, "inner").selectExpr(
            "digest", label, f"{within} - 1 + coalesce(n_others, 0) AS n_links"
        )
        counted = materialize(counted, "link-counts")
        labelled = lookup_join(self._linkable, counted, ["digest"], "inner").drop(
            "digest"
        )
        alone = {label: col("doc_id"), "n_links": lit(0).cast("bigint")}
        return self._loners.withColumns(alone).unionByName(labelled)

    def _pairs_with_leaders(self) -> DataFrame:
        """Pair each set with the leaders of its prefix: the sets with the fewest earlier items."""
        postings = self._postings(self._sets)
        rank = struct(expr("size - room AS earlier"), "set_id", "size", "room")
        leaders = (
            postings.groupBy("token")
            .agg(F.min(rank).alias("leader"), F.sum("n_sets").alias("n_sets"))
            .filter("n_sets > 1")
            .select("token", "leader.*")
        )
        leaders = materialize(_prefix_columns(leaders, "b", ["token"]), "leaders")
        met = lookup_join(
            _prefix_columns(postings, "a", ["token"]), leaders, ["token"], "inner"
        )
        led = met.filter(self._can_link(by_bitmap=False))
        led = led.selectExpr("a_group AS group", "b_set_id AS b")
        members = self._sets.selectExpr("group", "set_id AS a")
        led = materialize(led.distinct(), "led-groups")
        return (
            lookup_join(members, led, ["group"], "inner")
            .filter("a != b")
            .select("a", "b")
        )

    def _pairs_across_components(self, sets: DataFrame) -> DataFrame:
        """Return all candidate pairs of sets that lie in different components.

        The postings of an item's main component are never joined with each other.
        """
        postings = self._postings(sets, "component")
        contested = (
            postings.groupBy("token", "component")
            .count()
            .groupBy("token")
            .agg(
                F.max(struct("count", "component")).alias("main"), count("*").alias("n")
            )
            .filter("n > 1")
            .select("token", col("main.component").alias("main"))
        )
        postings = lookup_join(
            postings, materialize(contested, "contested"), ["token"], "inner"
        )
        postings = materialize(
            postings.withColumn("main", expr("component = main")), "sides"
        )
        sides_to_meet = expr("explode(if(main, array(false), array(false, true)))")
        indexed = postings.filter(self._is_indexed()).withColumn("main", sides_to_meet)
        pairs = self._group_pairs(indexed, postings, ["token", "main"])
        keys = ["group", "component"]
        members = sets.select(*keys, "set_id")
        return self._expand(pairs.filter("a_component != b_component"), members, keys)

    def _postings(self, sets: DataFrame, *within: str) -> DataFrame:
        """Collapse the sets of equal size and prefix, and list each group under its prefix items.

        ``room`` counts the group's items from that one on. ``in_all`` and ``in_any`` are the bits
        that all of its sets have, and that any has.
        """
        words = [col("bitmap")[word] for word in range(_BITMAP_WORDS)]
        postings = (
            sets.groupBy("group", "size", "n_shared", "prefix", *within)
            .agg(
                F.min("set_id").alias("set_id"),
                count("*").alias("n_sets"),
                struct(*map(bit_and, words)).alias("in_all"),
                struct(*map(bit_or, words)).alias("in_any"),
            )
            .withColumn("partition", explode(self._partitions))
            .select("*", posexplode("prefix").alias("position", "item"))
            .withColumn("token", xxhash64("item", "partition"))
            .withColumn("room", col("n_shared") - col("position"))
            .drop("prefix", "partition", "position", "item")
        )
        return materialize(postings, "postings")

    def _is_indexed(self) -> Column:
        """Whether a posting can be the first item that its set shares with one no smaller."""
        return expr(f"room * {100 + self._percent} >= size * {2 * self._percent}")

    def _can_link(self, by_bitmap: bool = True) -> Column:
        """Whether two groups that meet at an item can share enough.

        They share no more than remains of either, nor any item whose bit the other lacks.
        """
        bounds = ["a_room", "b_room"]
        for own, other in ("ab", "ba") if by_bitmap else ():
            words = (f"col{word + 1}" for word in range(_BITMAP_WORDS))
            lacking = (
                f"bit_count({own}_in_all.{word} & ~{other}_in_any.{word})"
                for word in words
            )
            bounds.append(" - ".join([f"{own}_n_shared", *lacking]))
        enough = f"* {100 + self._percent} >= (a_size + b_size) * {self._percent}"
        return expr(" AND ".join(f"({bound}) {enough}" for bound in bounds))

    def _group_pairs(
        self, indexed: DataFrame, probing: DataFrame, on: list[str]
    ) -> DataFrame:
        smaller = _prefix_columns(indexed, "a", on)
        larger = _prefix_columns(probing, "b", on)
        met = lookup_join(larger, smaller, on, "inner", lookup_repeats=True)
        return met.filter("a_size <= b_size").filter(self._can_link())

    def _expand(
        self, pairs: DataFrame, members: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Turn pairs of groups, named by ``keys``, into distinct pairs of sets ``a`` < ``b``."""

        def with_members(rows: DataFrame, side: str, on: list[str]) -> DataFrame:
            own = _prefix_columns(members, side, []).withColumnRenamed(
                f"{side}_set_id", side
            )
            distinct = materialize(rows.distinct(), "group-pairs")
            return lookup_join(own, distinct, on, "inner", lookup_repeats=True).drop(
                *on
            )

        a_keys, b_keys = ([f"{side}_{key}" for key in keys] for side in "ab")
        half = with_members(pairs.select(*a_keys, *b_keys), "a", a_keys)
        whole = with_members(half, "b", b_keys).filter("a != b")
        return whole.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs of set ids whose whole sets are similar enough."""
        joined = materialize(pairs, "candidate-pairs")
        for side in "ab":
            sets = _prefix_columns(
                self._sets.select("set_id", "size", "shared"), side, ["set_id"]
            )
            joined = lookup_join(
                joined, sets.withColumnRenamed("set_id", side), [side], "inner"
            )
        # As a generator's output the intersection is computed once, not again for the filter.
        overlap = expr(
            "explode(array(bigint(size(array_intersect(a_shared, b_shared)))))"
        )
        return (
            joined.select("a", "b", "a_size", "b_size", overlap.alias("overlap"))
            .withColumn("union", expr("a_size + b_size - overlap"))
            .filter(100 * col("overlap") >= self._percent * col("union"))
            .drop("a_size", "b_size")
        )

    def _per_document(self, sets: DataFrame, label: str) -> DataFrame:
        """Give each row the ``label`` of its set, or its own id if it can link with nothing."""
        labelled = lookup_join(
            self._linkable, sets.select("digest", label), ["digest"], "inner"
        )
        return self._loners.withColumn(label, col("doc_id")).unionByName(
            labelled.drop("digest")
        )


def _bitmap(items: Column) -> Column:
    """Set one bit for each item, chosen by its hash."""

    def words_of(bits: Column) -> Column:
        def word(number: int) -> Column:
            own = F.filter(bits, lambda bit: shiftright(bit, 6) == number)
            ones = transform(
                own, lambda bit: call_function("shiftleft", expr("1L"), bit)
            )
            return aggregate(
                ones, expr("0L"), lambda so_far, one: so_far.bitwiseOR(one)
            )

        return array(*map(word, range(_BITMAP_WORDS)))

    bits = transform(items, lambda item: pmod(F.hash(item), lit(64 * _BITMAP_WORDS)))
    return let(array_distinct(bits), words_of)


def _prefix_columns(frame: DataFrame, side: str, common: list[str]) -> DataFrame:
    """Prefix all columns but the ``common`` ones with the name of a pair's side."""
    return frame.toDF(
        *(name if name in common else f"{side}_{name}" for name in frame.columns)
    )
