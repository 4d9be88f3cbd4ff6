"""Near-duplicate document detection using SimHash over word shingles.

Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle size forms one shingle.
A null or blank text has fingerprint zero and is matched like any other. Long texts are not truncated.
"""

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainloom.llm.components import connected_components, relabel
from rainloom.llm.rows import (
    batched_udf,
    document_key,
    pack_rows,
    salted_join,
    unpack_rows,
)
from rainloom.llm.text import null_to_empty
from rainloom.llm.vantage import find_spanning_edges
from rainloom.workspace import materialize

HASH_SEED = 42


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes, counting duplicates."""
    return batched_udf(lambda: partial(_simhash, size=shingle_words), "long")(
        text.cast("binary")
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_size: int | None = None,
) -> DataFrame:
    """Return the id, `fingerprint` (a signed long) and `component_id` for each input row.

    Fingerprints within Hamming distance `max_bits` are connected, and `component_id` is the smallest id in the
    connected component. It is null only if every id in the component is null. Duplicate rows are preserved, other
    columns are ignored, and an empty input returns no rows.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words, id_column, text_column)
    labelled_df = salted_join(
        fingerprints_df,
        materialize(_find_components(fingerprints_df, max_bits, shard_size)),
        ["fingerprint"],
    )
    return labelled_df.select(
        F.col("doc.id").alias(id_column),
        "fingerprint",
        F.col("component.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_size: int | None = None,
) -> DataFrame:
    """Keep only the row with the smallest id in each `near_duplicates` component, with all its input columns.

    Null ids sort last and ties are broken by text hash. Rows with the same id and text are deduplicated.
    """
    components_df = _find_components(
        _compute_fingerprints(docs, shingle_words, id_column, text_column),
        max_bits,
        shard_size,
    )
    canonical_df = components_df.filter("node = component").select(
        F.col("node").alias("doc")
    )
    return unpack_rows(
        pack_rows(docs, document_key(id_column, text_column))
        .join(canonical_df, "doc", "semi")
        .dropDuplicates(["doc"])
    )


def _simhash(text: bytes, size: int) -> int:
    # On bytes, `lower` and `split` handle only ASCII letters and whitespace.
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(size, len(words)))))
    digest = xxhash.xxh64_digest
    hashes = b"".join(
        [digest(shingle, HASH_SEED) for shingle in map(b" ".join, shingles)]
    )
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    return int.from_bytes(
        np.packbits(bits.sum(axis=0, dtype=np.int32) > len(bits) // 2).tobytes(),
        signed=True,
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    simhash_expr = fingerprint(null_to_empty(text_column), shingle_words)
    return materialize(
        docs.select(
            document_key(id_column, text_column).alias("doc"),
            simhash_expr.alias("fingerprint"),
        )
    )


def _find_components(
    fingerprints_df: DataFrame, max_bits: int, shard_size: int | None
) -> DataFrame:
    """Return each distinct fingerprint with `n_rows`, its first document (`node`) and its component's (`component`)."""
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc").alias("node"), F.count("*").alias("n_rows")
        )
    )
    components_df = connected_components(
        find_spanning_edges(nodes_df, max_bits, shard_size)
    )
    return relabel(nodes_df.withColumn("component", F.col("node")), components_df)
