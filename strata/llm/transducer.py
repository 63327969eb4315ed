"""A byte-pair encoding (BPE) tokenizer compiled to a deterministic transducer that counts tokens.

A state is the suffix of the consumed input whose tokenization can still change. Each transition consumes one
character and is annotated with the number of tokens it finalizes. The text on each side of a token boundary is
tokenized independently (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The token that will
cover the end of the consumed input must start where the remaining suffix is a prefix of a vocabulary piece. Tokens
shared by the tokenizations up to all such positions are therefore final, regardless of later input.

As in a lazy DFA regex engine, transitions are compiled on first use.
"""

from __future__ import annotations

import math
from functools import cache, lru_cache

from sentencepiece import SentencePieceProcessor

from strata.llm.pieces import forced_token_boundaries, piece_scores

START_STATE = ""

# Each compiled transition takes about 100 bytes. The cache is cleared when it reaches this size.
_MAX_CACHED_TRANSITIONS = 1_000_000
# Detects unsupported models: other algorithms or normalization rules give a different token count for this text.
_PROBE_TEXT = "  Unbelievably   ﬁne\tＡＢ\n\U00013000 é <s> 1234 aaaaaaa thathe "


class Transducer:
    """Counts tokens for a SentencePiece BPE model with byte fallback, an added leading space and no normalization."""

    def __init__(self, model: bytes):
        self._scores = piece_scores(model)
        self._unfinished = {
            piece[:end] for piece in self._scores for end in range(1, len(piece))
        }
        self._transitions: dict[str, tuple[int, int]] = {}
        self._tokens = lru_cache(maxsize=50_000)(self._merge)
        self.cuts = forced_token_boundaries(self._scores)
        if self.count(f" {_PROBE_TEXT}") != len(
            SentencePieceProcessor(model_proto=model).encode(_PROBE_TEXT)
        ):
            raise ValueError(
                "only BPE models with byte fallback and without normalization can be compiled"
            )

    def run(self, state: str, text: str) -> tuple[str, int]:
        """Consume ``text`` starting from ``state`` and return the new state and the number of tokens emitted."""
        transitions, total = self._transitions, 0
        for character in text:
            pending = state + character
            finalized_chars, emitted = transitions.get(pending) or self._compile(
                pending
            )
            state = pending[finalized_chars:]
            total += emitted
        return state, total

    def flush(self, state: str) -> int:
        """Return the number of tokens emitted if the input ends in ``state``."""
        return self._size(self._tokens(state))

    def count(self, text: str) -> int:
        state, emitted = self.run(START_STATE, text)
        return emitted + self.flush(state)

    def _compile(self, pending: str) -> tuple[int, int]:
        """Compute and cache the number of characters and tokens finalized for a state plus one input character."""
        finalized = self._tokens(pending)
        for pos in range(len(pending)):
            if finalized and pending[pos:] in self._unfinished:
                prefix_tokens = self._tokens(pending[:pos])
                while finalized != prefix_tokens[: len(finalized)]:
                    finalized = finalized[:-1]
        if len(self._transitions) >= _MAX_CACHED_TRANSITIONS:
            self._transitions.clear()
        return self._transitions.setdefault(
            pending, _intern_annotation(sum(map(len, finalized)), self._size(finalized))
        )

    def _merge(self, text: str) -> tuple[str, ...]:
        """Tokenize ``text`` by merging the highest-scoring adjacent pair, leftmost on ties, until no merge applies."""
        get_score = self._scores.get
        no_merge = -math.inf
        tokens = list(text)
        pair_scores = [
            get_score(left + right, no_merge) for left, right in zip(tokens, tokens[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) > no_merge:
            pos = pair_scores.index(best_score)
            tokens[pos] += tokens.pop(pos + 1)
            del pair_scores[pos]
            if pos > 0:
                pair_scores[pos - 1] = get_score(
                    tokens[pos - 1] + tokens[pos], no_merge
                )
            if pos < len(pair_scores):
                pair_scores[pos] = get_score(tokens[pos] + tokens[pos + 1], no_merge)
        return tuple(tokens)

    def _size(self, tokens: tuple[str, ...]) -> int:
        """Count tokens with byte fallback: an out-of-vocabulary character counts as one token per byte."""
        return sum(
            [1 if token in self._scores else len(token.encode()) for token in tokens]
        )


@cache
def _intern_annotation(settled: int, emitted: int) -> tuple[int, int]:
    """Intern the tuple so that transitions with equal annotations share one object."""
    return settled, emitted
