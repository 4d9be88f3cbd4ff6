"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainloom.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMNS = (
    "row doc id first n_rows salt count size copies line number place fingerprint component span start starts removed "
    "stratum step kept n_words label draw template lines path host page digest vector cell both"
).split()


def prose(seed: object, n_words: int) -> str:
    """Generate deterministic random words, with almost no overlap between different seeds."""
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 7)))
        for _ in range(n_words)
    )


def replace_word(text: str, position: int, word: str) -> str:
    words = text.split(" ")
    words[position] = word
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) tuples, with optional trailing language and source fields."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1]) if row[1] else None)
        for row in rows
    ]
    return create_local_dataframe(spark, full_rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return bool(rows) and all(
        row[name] == "mine"
        for row in rows
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: frozenset(component) for node, component in components.items()}


def majority_bits(hashes: list[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
