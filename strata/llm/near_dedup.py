"""Near-duplicate clustering with b-bit MinHash, a multi-index Hamming join and exact Jaccard verification.

Documents with identical shingle sets are collapsed into one node. The Hamming join finds all candidate pairs whose
signatures are within its distance threshold. Candidates are linked if the Jaccard similarity of their full shingle
sets is high enough, and the connected components of the resulting graph form the clusters.

The default signature has 130 symbols, of which 51 may differ. A pair with a similarity of exactly 0.75 differs in
32.5 symbols on average, giving a false negative rate of 1 in 8,000; at 0.8 the rate is 1 in 7 million. A lower
similarity threshold needs an index that allows more mismatches. There are no false positive links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.corpus import document_key, filter_documents_by_key
from strata.llm.execution import (
    map_texts,
    limit_arrow_batch_size,
    store,
    store_with_row_ids,
)
from strata.llm.hamming_join import MultiIndex
from strata.llm.shingles import SKETCH_SCHEMA, sketches, spanning_links
from strata.operators.components import connected_components
from strata.operators.joins import lookup_join

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
INDEX = MultiIndex()

# Texts are shuffled for verification in blocks of about this many shingles and at most ``tile_side`` texts.
_BLOCK_SHINGLES = 1 << 18


def near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILARITY_PERCENT,
    index: MultiIndex = INDEX,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row, including duplicate rows.

    Documents are linked if their sets of ``shingle_size``-word shingles have a Jaccard similarity of at least
    ``threshold_pct`` percent. ``component_id`` is the smallest ``doc_id`` in the connected component, and rows with
    that id are marked ``kept``. Texts that are null or have no words are never linked. Null ids sort last.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        clustered = _cluster_documents(docs, shingle_size, threshold_pct, index)
    doc_id = F.col("doc.doc_id")
    component_id = F.col("keeper.doc_id")
    is_canonical = doc_id.eqNullSafe(component_id)
    return clustered.select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILARITY_PERCENT,
    index: MultiIndex = INDEX,
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each component, preserving all columns."""
    with limit_arrow_batch_size(docs.sparkSession):
        canonical_docs = _cluster_documents(
            docs, shingle_size, threshold_pct, index
        ).filter(F.col("doc") == F.col("keeper"))
    return filter_documents_by_key(docs, store(canonical_docs.select("doc")))


def _cluster_documents(
    docs: DataFrame, shingle_size: int, threshold_pct: int, index: MultiIndex
) -> DataFrame:
    """Return each row's ``doc`` key and ``n_shingles``, with the smallest key in its component as ``keeper``."""
    sketch = map_texts(
        F.col("text"), partial(sketches, shingle_size, index.symbols), SKETCH_SCHEMA
    ).alias("sketch")
    doc_sketches = store(
        docs.select(document_key().alias("doc"), sketch).select("doc", "sketch.*")
    )
    node_aggs = [
        F.min("doc").alias("doc"),
        *(F.first(name).alias(name) for name in ("n_shingles", "signature")),
    ]
    shingle_sets = store_with_row_ids(
        doc_sketches.filter(F.col("n_shingles") > 0).groupBy("digest").agg(*node_aggs),
        "node",
    )

    memberships = store(index.memberships(shingle_sets))
    nodes = store(_assign_blocks(shingle_sets, memberships, index.tile_side))
    texts = lookup_join(
        docs.select(document_key().alias("doc"), "text"),
        nodes.drop("signature"),
        "doc",
        "inner",
    )
    blocks = store(
        texts.groupBy("block").agg(
            F.collect_set(F.struct("node", "text")).alias("texts")
        )
    )

    components = connected_components(
        _verify_candidate_pairs(
            index.pivot_pairs(memberships, nodes), blocks, shingle_size, threshold_pct
        )
    )
    extra_edges = _verify_candidate_pairs(
        store(index.other_pairs(memberships, nodes, components)),
        blocks,
        shingle_size,
        threshold_pct,
    )
    components = connected_components(components.union(extra_edges))

    label = F.coalesce("component", "node").alias("label")
    labelled = shingle_sets.join(components, "node", "left").select(
        "digest", "doc", label
    )
    canonical_keys = lookup_join(
        labelled, labelled.groupBy("label").agg(F.min("doc").alias("keeper")), "label"
    )
    clustered = lookup_join(
        doc_sketches, canonical_keys.select("digest", "keeper"), "digest"
    )
    return clustered.select(
        "doc", "n_shingles", F.coalesce("keeper", "doc").alias("keeper")
    )


def _assign_blocks(
    shingle_sets: DataFrame, memberships: DataFrame, max_texts: int
) -> DataFrame:
    """Assign a ``block`` to each node that shares a bucket with another node.

    Similar texts usually have the same minimum pivot. Co-locating them means a text is shuffled to a few block
    pairs instead of once per candidate pair.
    """
    nodes = shingle_sets.join(
        memberships.groupBy("node").agg(F.min("pivot").alias("home")), "node"
    )
    weight = F.greatest(F.col("n_shingles") / _BLOCK_SHINGLES, F.lit(1 / max_texts))
    block_counts = nodes.groupBy("home").agg(F.ceil(F.sum(weight)).alias("parts"))
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), "parts")).alias("block")
    return lookup_join(nodes, block_counts, "home").select(
        "node", "doc", "signature", block
    )


def _verify_candidate_pairs(
    pairs: DataFrame, blocks: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return edges that span the same components as the ``pairs`` meeting the exact Jaccard threshold."""
    pairs_agg = F.flatten(F.collect_list(F.arrays_zip("lefts", "rights"))).alias(
        "pairs"
    )
    block_pairs = pairs.groupBy("left_block", "right_block").agg(pairs_agg)
    for side in ("right", "left"):
        block_pairs = lookup_join(
            block_pairs,
            blocks.toDF(f"{side}_block", f"{side}_texts"),
            f"{side}_block",
            "inner",
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for candidates, left, right in zip(
                batch["pairs"], batch["left_texts"], batch["right_texts"]
            ):
                block_nodes, texts = pa.concat_arrays(
                    [left.values, right.values]
                ).flatten()
                nodes, endpoints = np.unique(
                    [side.to_numpy() for side in candidates.values.flatten()],
                    return_inverse=True,
                )
                text_indices = np.intersect1d(
                    block_nodes.to_numpy(), nodes, return_indices=True
                )[1]
                local_edges = spanning_links(
                    texts.take(text_indices),
                    *endpoints.reshape(2, -1),
                    shingle_size,
                    threshold_pct,
                )
                edges += [(nodes[src], nodes[dst]) for src, dst in local_edges]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["left", "right"]
            )

    return block_pairs.select("pairs", "left_texts", "right_texts").mapInArrow(
        verify_batches, "left long, right long"
    )
