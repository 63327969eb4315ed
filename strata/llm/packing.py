"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

See Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). Each document is encoded as its token ids
followed by an end token, so null and empty texts are one token long. Every row is packed, including duplicates.
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import arrays
from strata.llm.arrays import (
    NOT_SPACE,
    WordCache,
    byte_class,
    lengths_to_offsets,
    concat_ranges,
)
from strata.llm.best_fit import best_fit
from strata.llm.corpus import row_hash
from strata.llm.execution import map_texts, store_with_row_ids, worker_model

SEQUENCE_LENGTH = 4096

# A period or comma after a letter is tokenized separately, so split there to avoid caching each variant of a word.
_BEFORE_PUNCTUATION = np.outer(byte_class(rb"[A-Za-z]"), byte_class(rb"[.,]"))
# Encodes differently word by word if the tokenizer is whitespace-sensitive or merges letters with punctuation.
_PROBE_TEXT = " It's  done,\tmostly.\n\nSee e.g. example.com, or...   ́e 12.5 \r\n"
# The tokenizer uses hundreds of bytes per token, and in scripts without spaces a word can be a whole paragraph.
_ENCODE_BATCH_BYTES = 8192


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``length`` tokens. The last piece may be shorter.

    The columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids`` (packed
    little-endian unsigned 32-bit integers). ``tokenizer_path`` points to a ``tokenizers`` JSON file.
    """
    tokenize = partial(
        _tokenize_into_pieces,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        end_id,
        length,
    )
    pieces = F.posexplode(
        map_texts(F.make_valid_utf8("text"), tokenize, "array<binary>")
    ).alias("piece", "ids")
    return docs.select("doc_id", pieces).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * length).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Bin-pack rows by their ``length`` column, adding or overwriting ``sequence_id`` and ``offset``.

    The rows are materialized once, and only their lengths are used for packing. Ties are broken by a row hash, so
    the result does not depend on the input partitioning.
    """
    ranked = pieces.select(
        F.col("length").alias("size"),
        row_hash().alias("rank"),
        F.struct("*").alias("row"),
    )
    items = store_with_row_ids(ranked, "id")
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.col("bin"))
        .withField("offset", F.col("offset"))
    )
    return (
        items.join(best_fit(items, length), "id")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def training_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Assemble packed pieces into one row per ``sequence_id``, with its ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


class _Encoder:
    """A tokenizer wrapper that caches encodings per word if the tokenizer drops whitespace, otherwise per text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spell = WordCache(self._spell_new)
        self._split = partial(arrays.segment, keep=NOT_SPACE, cuts=_BEFORE_PUNCTUATION)
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            self._split = arrays.segment

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        words = self._split(texts)
        word_tokens = self._spell(words.distinct)
        starts = word_tokens.offsets.to_numpy()
        lengths = np.diff(starts)[words.ids]
        return (
            word_tokens.values.to_numpy()[concat_ranges(starts[words.ids], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _spell_new(self, words: pa.Array) -> pa.Array:
        token_batches = []
        for batch_slice in arrays.text_slices(words, _ENCODE_BATCH_BYTES):
            batch_words = arrays.objects(
                words[batch_slice].cast(pa.large_string())
            ).tolist()
            encoded = self._tokenizer.encode(
                batch_words, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoded.word_ids, np.arange(len(batch_words) + 1))
            token_batches.append(
                arrays.list_array(np.array(encoded.ids, np.uint32), offsets)
            )
        return pa.concat_arrays(token_batches)


@worker_model
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def _tokenize_into_pieces(
    definition: str, end_id: int, length: int, texts: pa.Array
) -> pa.Array:
    ids, offsets = _get_encoder(definition).encode(texts)
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // length)
    starts = (
        np.repeat(lengths_to_offsets(doc_lengths)[:-1], piece_counts)
        + concat_ranges(0, piece_counts) * length
    )
    pieces = arrays.binary_array(ids, 4 * np.append(starts, len(ids))).cast(pa.binary())
    return arrays.list_array(pieces, lengths_to_offsets(piece_counts))
