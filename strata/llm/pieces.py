"""SentencePiece vocabulary utilities."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"


def piece_scores(model: bytes) -> dict[str, float]:
    """Map each non-reserved piece to its score, replacing space markers with plain spaces."""
    processor = SentencePieceProcessor(model_proto=model)
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    return {
        processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): processor.get_score(
            piece_id
        )
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in reserved_checks)
    }


def forced_token_boundaries(pieces: Iterable[str]) -> np.ndarray:
    """Return a 256x256 mask of byte pairs that always form a token boundary because no piece contains them."""
    is_boundary = np.ones((256, 256), bool)
    for first, second in {
        pair for piece in map(str.encode, pieces) for pair in zip(piece, piece[1:])
    }:
        is_boundary[first, second] = False
    # Never split before a UTF-8 continuation byte.
    is_boundary[:, 0x80:0xC0] = False
    return is_boundary


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each non-empty text so that its first word is tokenized like the rest."""
    return pc.if_else(
        pc.equal(pc.binary_length(texts), 0),
        texts,
        pc.binary_replace_slice(texts, 0, 0, " "),
    )
