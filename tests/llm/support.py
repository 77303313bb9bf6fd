"""Synthetic text generators and brute-force reference implementations of the corpus operators."""

import re
import string
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.runtime import create_local_df

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """id a b n key lot size shard slot before total tier rank digest hash host path lane rule score kept group
    item block blocks ours theirs tokens target _salt _salts _stretch _offset _carried0 odd.name""".split()


def words(seed, n_words: int) -> list[str]:
    """Generate random words. Sequences from different seeds share no shingles."""
    rng = Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(n_words)
    ]


def prose(seed, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def make_documents(spark, rows) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def extra_columns_preserved(df: DataFrame, *replaced: str) -> bool:
    """Return whether column names are unique and every conflicting column not in ``replaced`` is unchanged."""
    row = df.first().asDict()
    return len(row) == len(df.columns) and all(
        row[name] == "extra" for name in CONFLICTING_COLUMNS if name not in replaced
    )


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def find_connected_components(node_ids, edges) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    labels = {node: node for node in node_ids}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{Path(data_dir, name)}.parquet'"
            )
        return pa.table(connection.sql(sql))
