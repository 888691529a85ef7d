"""Small synthetic corpora and shared test helpers."""

import random
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from flowtide import llm
from flowtide.llm.tables import DOCUMENTS_SCHEMA
from flowtide.runtime import create_literal_df
from tests.support import collect_sorted_rows

# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """row digest keep_id group_size place score scores lang_pred block address size shared
domain n_tokens epoch identity cut_off full_epochs ids decoded matches signatures passages steps
component a b _key _found""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !?",
    "Ünï çödé 😀 中文",
    "nul\x00in\x00side",
]


def make_documents_df(
    spark: SparkSession, rows: Mapping | Iterable, partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from IDs and texts, with optional language and source."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return create_literal_df(spark, full_rows, DOCUMENTS_SCHEMA).repartition(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        index = rng.randrange(len(edited) or 1)
        edited[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def read_document_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def run_reference_sql(data_dir: str, query_name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        sql = Path(llm.__file__).with_name(f"{query_name}.sql").read_text()
        return collect_sorted_rows(connection.sql(sql).to_arrow_table())


def find_similar_pairs(
    sets: Mapping[int, set], threshold_pct: int
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    }


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def capture_physical_plans(monkeypatch, build_df: Callable[[], DataFrame]) -> str:
    """Return the physical plans of the result and of every intermediate Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    plans.append(build_df()._jdf.queryExecution().executedPlan().toString())
    return "\n".join(plans)
