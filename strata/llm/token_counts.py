"""Count tokens with a finite-state transducer, without materializing them.

Short texts are counted without a shuffle. Long texts are split into fixed-size chunks, possibly mid-word, and the
chunks are repartitioned across the cluster. A chunk's entry state is not known in advance, so each chunk produces
a *state map*: for each possible entry state, the exit state and the number of tokens emitted. Composing maps
is associative, so a parallel prefix scan (Blelloch, 1990) finds every chunk's actual state and token offset.

A state is a suffix of the text read so far, so at a chunk boundary it is identified by its length. Maps cover states
of up to ``lookback`` characters. A text with a longer state at any boundary is retried with a larger lookback.
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import WordCache, objects, row_sums, segment, text_slices
from strata.llm.corpus import text_or_empty
from strata.llm.execution import (
    bind,
    map_texts,
    ship_library,
    store,
    store_with_row_ids,
    worker_model,
)
from strata.llm.pieces import SPACE_MARK, with_leading_space
from strata.llm.transducer import START_STATE, Transducer

CHUNK_CHARS = 16_384
LOOKBACK = 32
# Number of state maps composed at each node of the prefix scan tree.
FAN_IN = 256

_TRANSITION_TYPE = "struct<state int, tokens long>"
_STATE_MAP_TYPE = pa.list_(pa.struct({"state": pa.int32(), "tokens": pa.int64()}))


def count_tokens(
    docs: DataFrame,
    model_path: str,
    chunk_chars: int = CHUNK_CHARS,
    lookback: int = LOOKBACK,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``token_offsets`` for each input row, including duplicates.

    Counts match the SentencePiece BPE model at ``model_path``, excluding special tokens; null and empty texts have
    zero tokens. ``token_offsets`` maps the position of each chunk's first character to the number of tokens emitted
    before it, for splitting long texts by token count. ``chunk_chars`` and ``lookback`` do not affect the counts.
    """
    ship_library(docs.sparkSession)
    model = Path(model_path).read_bytes()
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    texts = docs.select(
        "doc_id", n_bytes, F.make_valid_utf8(text_or_empty()).alias("text")
    )
    is_short = F.col("n_bytes") <= chunk_chars
    short_counts = texts.filter(is_short).select(
        "doc_id",
        "n_bytes",
        map_texts(F.col("text"), partial(_count_texts, model), "long").alias(
            "n_tokens"
        ),
        F.create_map(F.lit(0), F.lit(0).cast("long")).alias("token_offsets"),
    )
    long_texts = store_with_row_ids(texts.filter(~is_short), "row")
    return short_counts.unionByName(
        _count_in_chunks(long_texts, model, chunk_chars, lookback)
    )


def _count_in_chunks(
    texts: DataFrame, model: bytes, chunk_chars: int, lookback: int
) -> DataFrame:
    def build_state_maps(
        contexts: pa.Array, chunks: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        batches = text_slices(chunks)
        return pa.concat_arrays(
            [
                _get_token_counter(model).state_maps(
                    contexts[batch], chunks[batch], is_last[batch]
                )
                for batch in batches
            ]
        )

    state_map = F.arrow_udf(build_state_maps, f"array<{_TRANSITION_TYPE}>")(
        "before", "chunk", "is_last"
    ).alias("map")
    chunks = texts.select(
        "row", F.inline(_split_into_chunks(F.col("text"), chunk_chars, lookback))
    ).repartition("row", "chunk_no")
    scanned = store(_prefix_scan(store(chunks.select("row", "chunk_no", state_map))))

    total = F.element_at("prefixes", -1)["tokens"]
    start_offsets = F.slice(
        F.array_prepend(F.col("prefixes.tokens"), 0), 1, F.size("prefixes")
    )
    offsets = F.map_from_entries(
        F.transform(
            start_offsets,
            lambda n_tokens, index: F.struct(index * chunk_chars, n_tokens),
        )
    )
    resolved = scanned.filter(total.isNotNull()).select(
        "row", total.alias("n_tokens"), offsets.alias("token_offsets")
    )
    counts = texts.drop("text").join(resolved, "row").drop("row")
    unresolved = scanned.filter(total.isNull())
    if unresolved.isEmpty():
        return counts
    retry_texts = store(texts.join(unresolved, "row", "left_semi"))
    return counts.unionByName(
        _count_in_chunks(
            retry_texts, model, max(chunk_chars, 8 * lookback + 8), 8 * lookback + 8
        )
    )


def _split_into_chunks(text: Column, chunk_chars: int, lookback: int) -> Column:
    """Split a text into chunks with their lookback context in ``before``. Prepend a space to the first chunk."""

    def add_metadata(chunks: Column) -> Column:
        return F.transform(
            chunks,
            lambda chunk, index: F.struct(
                index.alias("chunk_no"),
                F.coalesce(
                    F.right(F.get(chunks, index - 1), F.lit(lookback)), F.lit("")
                ).alias("before"),
                F.when(index == 0, F.concat(F.lit(" "), chunk))
                .otherwise(chunk)
                .alias("chunk"),
                (index == F.size(chunks) - 1).alias("is_last"),
            ),
        )

    normalized = F.replace(text, F.lit(SPACE_MARK), F.lit(" "))
    return bind(
        F.regexp_extract_all(normalized, F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0),
        add_metadata,
    )


def _prefix_scan(state_maps: DataFrame) -> DataFrame:
    """Return the state and cumulative token count after each chunk of each ``row``.

    Values are null from the first chunk whose entry state is missing from its state map.
    """
    nodes = state_maps.groupBy(
        "row", F.floor(F.col("chunk_no") / FAN_IN).alias("node")
    ).agg(_collect_ordered_list("map", "chunk_no"))
    # Up-sweep: compose each node's maps. Root: find the transition into each node. Down-sweep: scan within each node.
    remaining_maps = F.slice("maps", 2, FAN_IN)
    composed = F.transform(
        F.col("maps")[0],
        lambda move: F.aggregate(remaining_maps, move, _apply_state_map),
    ).alias("map")
    roots = (
        nodes.select("row", "node", composed)
        .groupBy("row")
        .agg(_collect_ordered_list("map", "node"))
    )
    initial = F.struct(F.lit(0), F.lit(0)).cast(_TRANSITION_TYPE)
    node_entries = roots.select(
        "row",
        F.posexplode(_scan_state_maps(F.col("maps"), initial)).alias("node", "entry"),
    )
    chunk_prefixes = F.slice(
        _scan_state_maps(F.col("maps"), F.col("entry")), 2, FAN_IN
    ).alias("move")
    transitions = nodes.join(node_entries, ["row", "node"]).select(
        "row", "node", chunk_prefixes
    )
    return transitions.groupBy("row").agg(
        F.flatten(_collect_ordered_list("move", "node")).alias("prefixes")
    )


def _collect_ordered_list(value_col: str, order_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[
        value_col
    ].alias(f"{value_col}s")


def _apply_state_map(move: Column, state_map: Column) -> Column:
    transition = F.get(state_map, move["state"])
    return F.struct(transition["state"], move["tokens"] + transition["tokens"]).cast(
        _TRANSITION_TYPE
    )


def _scan_state_maps(state_maps: Column, initial: Column) -> Column:
    """Return ``initial`` followed by the cumulative transition after each state map."""

    def append_transition(acc: Column, state_map: Column) -> Column:
        return F.array_append(acc, _apply_state_map(F.element_at(acc, -1), state_map))

    return F.aggregate(state_maps, F.array(initial), append_transition)


class _TokenCounter:
    """Counts tokens in batches of texts using the transducer.

    Between two characters that no vocabulary piece spans, the transducer flushes and resets regardless of its
    state. The segments between these boundaries are mostly words, and each distinct segment is processed once.
    """

    def __init__(self, model: bytes):
        self._machine = transducer = Transducer(model)
        self._counts = WordCache(
            lambda words: pa.array(
                map(transducer.count, objects(words.cast(pa.string()))), pa.int64()
            )
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        words = segment(texts, cuts=self._machine.cuts)
        return row_sums(
            self._counts(words.distinct).to_numpy()[words.ids], words.offsets
        )

    def state_maps(
        self, contexts: pa.Array, chunks: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        heads, middles, tails = zip(*map(self._split, objects(chunks)))
        middle_counts = self.count(pa.array(middles)).tolist()
        return pa.array(
            map(
                self._state_map,
                objects(contexts),
                heads,
                middle_counts,
                tails,
                is_last.to_pylist(),
            ),
            _STATE_MAP_TYPE,
        )

    def _split(self, chunk: str) -> tuple[str, str, str]:
        """Split a chunk into head, middle and tail at its first and last segment boundaries.

        Only the head depends on the entry state.
        """
        data = chunk.encode()
        is_boundary = self._machine.cuts
        positions = range(1, len(data))
        first = next(
            (pos for pos in positions if is_boundary[data[pos - 1], data[pos]]),
            len(data),
        )
        last = next(
            (
                pos
                for pos in reversed(positions[first:])
                if is_boundary[data[pos - 1], data[pos]]
            ),
            first,
        )
        return data[:first].decode(), data[first:last].decode(), data[last:].decode()

    def _state_map(
        self, context: str, head: str, middle_count: int, tail: str, is_last: bool
    ) -> list[tuple[int, int] | None]:
        transducer = self._machine

        def compute_transition(entry_state: str) -> tuple[int, int] | None:
            if transducer.run(START_STATE, entry_state)[0] != entry_state:
                return None
            state, n_tokens = transducer.run(entry_state, head)
            if tail:
                n_tokens += transducer.flush(state) + middle_count
                state, tail_count = transducer.run(START_STATE, tail)
                n_tokens += tail_count
            return (
                (0, n_tokens + transducer.flush(state))
                if is_last
                else (len(state), n_tokens)
            )

        return [
            compute_transition(context[len(context) - length :])
            for length in range(len(context) + 1)
        ]


@worker_model
def _get_token_counter(model: bytes) -> _TokenCounter:
    return _TokenCounter(model)


def _count_texts(model: bytes, texts: pa.Array) -> pa.Array:
    return pa.array(
        _get_token_counter(model).count(
            with_leading_space(pc.replace_substring(texts, SPACE_MARK, " "))
        )
    )
