"""Exact counts of the rows linked to each set, without materializing a row per pair.

Links only occur within a connected component. Each component is split into *tiles* of bounded size,
and most fit in one. A task compares the sets in one tile or a pair of tiles by matrix multiplication
and returns one sum per set. A set is replicated only to tiles that contain one of its prefix items.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    sort_array,
)

from flowtide.llm.arrays import is_run_start
from flowtide.operators.joins import lookup_join
from flowtide.runtime import materialize, get_parallelism

# Target number of items per tile. Each set adds an overhead of `_ITEMS_PER_SET`, which caps a tile
# at about a thousand sets even when they are small.
TILE_ITEMS = 1 << 20
_ITEMS_PER_SET = 1 << 10

_ITEMS_PER_PRODUCT = 1 << 11
_TILE_PAIR_KEYS = ("component", "low", "high")


def count_linked_rows(
    sets: DataFrame, contents: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return ``n_others``, the total row count of the linked sets, for each ``digest`` with links.

    Args:
        sets: One row per set, with its ``digest``, ``component``, ``n_shared``, and the ``n_rows``
            it represents.
        contents: One row per ``digest``, with the set's ``size``, its ``shared`` items, their
            ``prefix``, and the ``partitions`` in which it is compared with other sets.
        threshold_pct: The minimum Jaccard similarity of a link, as a percentage.
    """
    tiled_sets = materialize(_with_tiles(sets), "tiled-sets")
    self_routes = tiled_sets.withColumn("others", array("tile"))
    multi_tile = tiled_sets.filter("n_tiles > 1")
    if multi_tile.isEmpty():
        routes = self_routes
    else:
        routes = self_routes.filter("n_tiles = 1").unionByName(
            _with_candidate_tiles(multi_tile, contents)
        )
    replicated = (
        contents.drop("prefix")
        .join(routes.drop("n_tiles"), "digest")
        .selectExpr("*", "explode(others) AS other")
        .selectExpr("*", "least(tile, other) AS low", "greatest(tile, other) AS high")
        .drop("others", "other")
    )
    tile_pairs = replicated.repartition(
        get_parallelism(sets.sparkSession), *_TILE_PAIR_KEYS
    ).groupBy(*_TILE_PAIR_KEYS)
    partial_sums = tile_pairs.applyInArrow(
        lambda group: _sum_linked_rows(group, threshold_pct), "digest binary, n bigint"
    )
    return partial_sums.groupBy("digest").agg(F.sum("n").alias("n_others"))


def _with_tiles(sets: DataFrame) -> DataFrame:
    """Hash-partition each component's sets into ``n_tiles`` tiles; drop singleton components."""
    n_tiles = expr(f"ceil(sum(n_shared + {_ITEMS_PER_SET}) / {TILE_ITEMS}) AS n_tiles")
    sizes = sets.groupBy("component").agg(n_tiles, count("*").alias("n_sets"))
    sizes = materialize(sizes.filter("n_sets > 1").drop("n_sets"), "component-tiles")
    return lookup_join(sets, sizes, ["component"], "inner").selectExpr(
        "digest",
        "component",
        "n_rows",
        "n_tiles",
        "pmod(xxhash64(digest), n_tiles) AS tile",
    )


def _with_candidate_tiles(tiled_sets: DataFrame, contents: DataFrame) -> DataFrame:
    """Add ``others``: the component's tiles sharing a prefix item with a set, including its own."""
    postings = tiled_sets.join(contents.select("digest", "prefix"), "digest")
    postings = postings.select(*tiled_sets.columns, explode("prefix").alias("item"))
    postings = materialize(postings, "tile-postings")
    tiles_by_item = postings.groupBy("component", "item").agg(
        sort_array(collect_set("tile")).alias("tiles")
    )
    candidates = lookup_join(
        postings,
        materialize(tiles_by_item, "item-tiles"),
        ["component", "item"],
        "inner",
    )
    return candidates.groupBy(*tiled_sets.columns).agg(
        array_distinct(flatten(collect_set("tiles"))).alias("others")
    )


def _sum_linked_rows(group: pa.Table, threshold_pct: int) -> pa.Table:
    """Sum each set's linked rows in the other tile, or in its own tile for a self-comparison."""
    tile, size, n_rows = (group[name].to_numpy() for name in ("tile", "size", "n_rows"))
    left, right = (tile == group[side][0].as_py() for side in ("low", "high"))
    overlap = _count_overlaps(group["shared"], left, right)
    linked = 100 * overlap >= threshold_pct * (size[left, None] + size[right] - overlap)
    linked &= _count_overlaps(group["partitions"], left, right) > 0
    linked &= np.flatnonzero(left)[:, None] != np.flatnonzero(right)
    sums = np.zeros(len(group), np.int64)
    sums[left] = linked @ n_rows[right]
    sums[right] = n_rows[left] @ linked
    return pa.table({"digest": group["digest"], "n": sums}).filter(sums > 0)


def _count_overlaps(
    sets: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes between the sets in the ``left`` and ``right`` masks."""
    items = pc.list_flatten(sets).to_numpy()
    order = np.argsort(items)
    rows = np.repeat(np.arange(len(sets)), pc.list_value_length(sets).to_numpy())[order]
    columns = np.cumsum(is_run_start(items[order])) - 1
    on_left, on_right = (np.bincount(columns, side[rows]) > 0 for side in (left, right))
    can_match = (on_left & on_right & (np.bincount(columns) > 1))[columns]
    rows, columns = rows[can_match], np.cumsum(is_run_start(columns[can_match])) - 1

    overlaps = np.zeros((left.sum(), right.sum()), np.int64)
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, _ITEMS_PER_PRODUCT):
        width = min(_ITEMS_PER_PRODUCT, n_columns - start)
        block = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[rows[block], columns[block] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
