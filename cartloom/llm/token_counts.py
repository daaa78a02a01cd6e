"""Token counting under a unigram model, using the Viterbi algorithm over a shared prefix trie.

The distinct pre-tokens in each chunk of rows are inserted into a trie. A prefix's forward score
(the score of its best segmentation) depends only on the prefix, so it is computed once per node.
A pre-token's terminal node holds its token count, and a text's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cartloom.llm.batches import (
    VectorizedLookup,
    get_string_buffers,
    apply_in_chunks,
    sum_segments,
)
from cartloom.llm.columns import text_or_empty, with_struct_fields

# Log probability penalty for a fallback byte, relative to the rarest piece.
FALLBACK_PENALTY = 10.0
# Log probabilities are quantized to this step so that their sums are exact in any order.
SCORE_STEP = 2.0**-16

_SPACE_MARK = "▁"
_DEAD_STATE = -1
_BRANCH_THRESHOLD = 4


class UnigramModel:
    """A unigram model loaded from a SentencePiece model file with byte fallback.

    BPE model files store ranks instead of probabilities, so these are estimated with Zipf's law.
    Token counts then reflect a unigram model over that vocabulary, not the BPE merges.
    """

    def __init__(self, path: str):
        self._processor = processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        if not any(map(processor.is_byte, ids)):
            raise ValueError(
                "the model has no byte fallback, so it cannot count every text"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(i)
            .replace(_SPACE_MARK, " ")
            .encode(): processor.get_score(i)
            for i in ids
            if not any(is_special(i) for is_special in special_checks)
        }
        self.pieces = _log_probabilities(scores)

        # Each state is a prefix of a piece. Costs are complex numbers: negative log probability
        # (real) and token count (imaginary), so that NumPy's minimum breaks ties by token count.
        states = {b"": 0}
        self._within_piece = np.zeros((256, 256), bool)
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                states.setdefault(piece[:end], len(states))
            for pair in zip(piece, piece[1:]):
                self._within_piece[pair] = True
        self._steps = {
            states[s[:-1]] << 8 | s[-1]: state_id for s, state_id in states.items() if s
        }
        self._step = VectorizedLookup(self._steps, _DEAD_STATE)
        costs = [-self.pieces.get(state, -math.inf) for state in states]
        self._worth = np.array([*costs, math.inf]) + 1j

    def normalize(self, text: str) -> str:
        """Apply the model's normalization and replace whitespace markers with plain spaces."""
        return self._processor.normalize(text).replace(_SPACE_MARK, " ")

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and log probability of each text's most likely segmentation."""
        data, offsets = get_string_buffers(
            pa.array(map(self.normalize, texts.to_pylist()), pa.string())
        )
        # Split into pre-tokens at boundaries no piece can span, so the segmentation is unaffected.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._within_piece[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        encoded = pre_tokens.dictionary_encode()

        costs = self._terminal_worths(encoded.dictionary)[encoded.indices.to_numpy()]
        totals = sum_segments(costs, np.diff(np.searchsorted(boundaries, offsets)))
        return totals.imag.astype(np.int64), 0.0 - totals.real

    def _terminal_worths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Build the trie breadth-first and return the cost at each pre-token's terminal node.

        Row i is node i of the current level, and column j tracks its suffix of j + 1 bytes:
        ``states`` holds the matching piece prefix, and ``start_costs`` the forward cost before it.
        """
        data, offsets = get_string_buffers(pre_tokens)
        terminal_costs = np.zeros(len(pre_tokens), complex)
        active_ids = np.arange(len(pre_tokens))
        positions = offsets[:-1]
        nodes = np.zeros(len(pre_tokens), np.int64)
        forward_costs = np.zeros(1, complex)
        states = np.zeros((1, 0), np.int64)
        start_costs = np.zeros((1, 0), complex)
        while len(active_ids) > _BRANCH_THRESHOLD:
            edges, nodes = np.unique(nodes << 8 | data[positions], return_inverse=True)
            parents = edges >> 8
            last_bytes = edges[:, None] & 255
            states = np.hstack([np.zeros((len(forward_costs), 1), np.int64), states])[
                parents
            ]
            is_live = states != _DEAD_STATE
            states[is_live] = self._step((states << 8 | last_bytes)[is_live])
            width = np.flatnonzero((states != _DEAD_STATE).any(axis=0))[-1] + 1
            states = states[:, :width]
            start_costs = np.hstack([forward_costs[:, None], start_costs])[
                parents, :width
            ]
            forward_costs = (start_costs + self._worth[states]).min(axis=1)

            is_terminal = positions + 1 == offsets[active_ids + 1]
            terminal_costs[active_ids[is_terminal]] = forward_costs[nodes[is_terminal]]
            active_ids = active_ids[~is_terminal]
            nodes = nodes[~is_terminal]
            positions = positions[~is_terminal] + 1
        for idx, node, start in zip(active_ids, nodes, positions):
            suffixes = [
                (0, forward_costs[node]),
                *zip(states[node].tolist(), start_costs[node]),
            ]
            terminal_costs[idx] = self._follow(
                suffixes, data[start : offsets[idx + 1]].tobytes()
            )
        return terminal_costs

    def _follow(
        self, suffixes: list[tuple[int, complex]], remaining_bytes: bytes
    ) -> complex:
        """Finish the Viterbi pass for one branch, when too few remain to be worth vectorizing."""
        for byte in remaining_bytes:
            transitions = (
                (self._steps.get(state << 8 | byte), cost) for state, cost in suffixes
            )
            suffixes = [(state, cost) for state, cost in transitions if state]
            suffixes.append(
                (0, min(cost + self._worth[state] for state, cost in suffixes))
            )
        return suffixes[-1][1]


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_tokens`` and ``log_probability`` for the most likely segmentation of each full text.

    Ties are broken by fewest tokens. Null or empty text has no tokens and log probability 0.
    Out-of-vocabulary characters fall back to one token per byte. No shuffle is required.

    Returns one row per input row, including duplicates, so empty input gives empty output.
    Existing output columns are overwritten; others are preserved, including nulls.
    """
    schema = "n_tokens bigint, log_probability double"
    return with_struct_fields(
        docs, apply_in_chunks(model.count, F.make_valid_utf8(text_or_empty()), schema)
    )


def _log_probabilities(scores: Mapping[bytes, float]) -> dict[bytes, float]:
    """Return the quantized log probability of every piece and every single byte."""
    if all(score.is_integer() for score in scores.values()):
        ranked = sorted(scores, key=scores.get, reverse=True)
        total = sum(1 / rank for rank in range(1, len(ranked) + 1))
        scores = {
            piece: -math.log(rank * total) for rank, piece in enumerate(ranked, 1)
        }
    fallback = min(scores.values()) - FALLBACK_PENALTY
    scores = {bytes([byte]): fallback for byte in range(256)} | scores
    return {
        piece: round(score / SCORE_STEP) * SCORE_STEP for piece, score in scores.items()
    }
