"""Byte-level BPE encoding and decoding, using a segment tree to select merges.

Each pre-token has a min segment tree with one leaf per adjacent token pair, keyed by
``rank * width + position``. The root is therefore the leftmost merge with the lowest rank.
A merge updates three leaves and their ancestors, so encoding n bytes takes O(n log n) time.
"""

from __future__ import annotations

import json
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from cartloom.llm.batches import (
    VectorizedLookup,
    get_string_buffers,
    apply_in_chunks,
    get_list_lengths,
    to_list_array,
    lengths_to_offsets,
    sum_segments,
)
from cartloom.llm.columns import text_or_empty, with_struct_fields

# Splits text into byte-level BPE pre-tokens. Merges never cross pre-token boundaries.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Unassigned or recently assigned code points. Regex engines disagree on whether they are letters.
_UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"

_NO_MERGE = 2**22
_REMOVED_TOKEN = -1
_MAX_VECTORIZED_LENGTH = 256


class ByteBpeTokenizer:
    """Byte-level BPE tokenizer that loads a ``tokenizers`` JSON file and matches that library's ids."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.size = max([*vocab.values(), *self.special_ids.values()]) + 1

        alphabet = _build_byte_alphabet()
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int64)
        self._ranks = {
            vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(merges)
        }
        self._ranks_of = VectorizedLookup(self._ranks, _NO_MERGE)
        self._merged_ids = np.array([vocab[a + b] for a, b in merges], np.int64)

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {i: token.encode() for token, i in self.special_ids.items()}
        for token, i in vocab.items():
            if i not in id_to_bytes:
                id_to_bytes[i] = token.translate(char_to_byte).encode("latin-1")
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.size + 1)]
        )

        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._pre_token = regex.compile(PRE_TOKENIZER_PATTERN)

    def encode(self, texts: pa.Array, special_tokens: bool = True) -> pa.ListArray:
        """Encode each text to ids. If ``special_tokens`` is false, treat them as ordinary text."""
        unassigned_flags = pc.match_substring_regex(
            texts, _UNASSIGNED_CHAR_PATTERN
        ).to_pylist()
        pre_tokens_per_text = [
            pa.array(
                self._pre_tokens(text, has_unassigned_chars, special_tokens),
                pa.string(),
            )
            for text, has_unassigned_chars in zip(texts.to_pylist(), unassigned_flags)
        ]
        pre_tokens = (
            pa.chunked_array(pre_tokens_per_text, pa.string())
            .combine_chunks()
            .dictionary_encode()
        )
        ids = self._encode_distinct(pre_tokens.dictionary, special_tokens).take(
            pre_tokens.indices
        )
        return to_list_array(
            ids.flatten(),
            sum_segments(get_list_lengths(ids), [len(p) for p in pre_tokens_per_text]),
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each id list, skipping unknown and null ids. Invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(self.size).to_numpy()
        token_bytes = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > self.size), self.size, flat_ids)
        )
        text_bytes = pc.binary_join(
            to_list_array(token_bytes, get_list_lengths(ids)), b""
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in text_bytes.to_pylist()],
            pa.string(),
        )

    def _pre_tokens(
        self, text: str, has_unassigned_chars: bool, special_tokens: bool
    ) -> list[str]:
        pre_tokens = []
        for i, part in enumerate(
            self._special.split(text) if special_tokens else [text]
        ):
            if i % 2:
                pre_tokens.append(part)
            elif has_unassigned_chars:
                spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(part)
                pre_tokens += [part[start:end] for _, (start, end) in spans]
            else:
                pre_tokens += self._pre_token.findall(part)
        return pre_tokens

    def _encode_distinct(
        self, pre_tokens: pa.StringArray, special_tokens: bool
    ) -> pa.ListArray:
        """Encode each distinct pre-token, batching those with the same segment tree width."""
        special_ids = self.special_ids if special_tokens else {}
        encoded = [pa.array([[i] for i in special_ids.values()], pa.list_(pa.int32()))]
        encoded_indices = np.array(
            pc.index_in(pre_tokens, pa.array(special_ids, pa.string())).fill_null(-1)
        )

        data, offsets = get_string_buffers(pre_tokens)
        ids = np.append(self._byte_ids[data], _REMOVED_TOKEN)
        widths = np.where(
            encoded_indices < 0, 2 ** np.ceil(np.log2(np.diff(offsets))).astype(int), 0
        )
        for width in np.unique(widths[widths > 0]).tolist():
            batch_indices = np.flatnonzero(widths == width)
            starts = offsets[batch_indices]
            ends = offsets[batch_indices + 1]
            encoded_indices[batch_indices] = sum(map(len, encoded)) + np.arange(
                len(batch_indices)
            )
            positions = starts[:, None] + np.arange(width + 1)
            batch = ids[np.where(positions < ends[:, None], positions, -1)]
            if width <= _MAX_VECTORIZED_LENGTH:
                batch = self._merge_in_step(batch)
            else:
                batch = np.array(
                    [self._merge(array("q", row.tobytes())) for row in batch]
                )
            valid_mask = batch != _REMOVED_TOKEN
            encoded.append(
                to_list_array(
                    batch[valid_mask].astype(np.int32), valid_mask.sum(axis=1)
                )
            )
        return pa.concat_arrays(encoded).take(encoded_indices)

    def _merge(self, ids: array) -> array:
        """Apply BPE merges to one pre-token, given as byte ids padded to length ``2**k + 1``."""
        width = len(ids) - 1
        prev_pos = array("q", range(-1, width))
        next_pos = array("q", range(1, width + 2))
        tree = array("q", [_NO_MERGE * width]) * (2 * width)

        def update_tree(pos: int) -> None:
            node = width + pos
            tree[node] = (
                self._ranks.get(ids[pos] << 32 | ids[next_pos[pos]], _NO_MERGE) * width
                + pos
            )
            while node > 1 and tree[node >> 1] != (
                min_key := min(tree[node], tree[node ^ 1])
            ):
                node >>= 1
                tree[node] = min_key

        for pos in range(width):
            update_tree(pos)
        while tree[1] < _NO_MERGE * width:
            rank, pos = divmod(tree[1], width)
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = int(self._merged_ids[rank]), _REMOVED_TOKEN
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for changed_pos in (removed_pos, max(prev_pos[pos], 0), pos):
                update_tree(changed_pos)
        return ids

    def _merge_in_step(self, batch: np.ndarray) -> np.ndarray:
        """Vectorized ``_merge`` for short pre-tokens, applying one merge per tree per iteration."""
        batch_size, width = len(batch), batch.shape[1] - 1
        trees = np.empty((batch_size, 2 * width), np.int32)
        ranks = self._ranks_of(batch[:, :-1] << 32 | batch[:, 1:])
        trees[:, width:] = ranks * width + np.arange(width)
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])

        ids, flat_trees = batch.ravel(), trees.ravel()
        prev_pos = np.arange(-1, len(ids) - 1)
        next_pos = np.arange(1, len(ids) + 1)
        active_rows = np.arange(batch_size)
        while len(
            active_rows := active_rows[trees[active_rows, 1] < _NO_MERGE * width]
        ):
            row_offsets = active_rows * (width + 1)
            tree_offsets = active_rows * 2 * width
            rank, pos_in_row = np.divmod(trees[active_rows, 1], width)
            pos = row_offsets + pos_in_row
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = self._merged_ids[rank], _REMOVED_TOKEN
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos

            changed_pos = np.stack(
                [removed_pos, np.maximum(prev_pos[pos], row_offsets), pos]
            )
            ranks = self._ranks_of(ids[changed_pos] << 32 | ids[next_pos[changed_pos]])
            nodes = width + changed_pos - row_offsets
            flat_trees[tree_offsets + nodes] = ranks * width + changed_pos - row_offsets
            for _ in range(width.bit_length() - 1):
                children = tree_offsets + nodes
                nodes >>= 1
                flat_trees[tree_offsets + nodes] = np.minimum(
                    flat_trees[children], flat_trees[children ^ 1]
                )
        return ids.reshape(batch.shape)


def encode(
    docs: DataFrame,
    tokenizer: ByteBpeTokenizer,
    special_tokens: bool = True,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. Null or empty text produces no tokens.

    There is no shuffle, truncation or padding, and each distinct pre-token is encoded once per
    chunk of rows. ``packed`` stores the ids in a binary column as little-endian unsigned 32-bit
    integers, the format used by training files. ``with_decoded`` also adds the decoded text,
    which is cheaper than decoding in a separate pass.

    Returns one row per input row, including duplicates, so empty input gives empty output. Existing
    columns with the output names are replaced; all others pass through, including nulls.
    """

    def encode_chunk(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts, special_tokens)
        fields = [
            _pack_ids(ids) if packed else ids,
            get_list_lengths(ids).astype(np.int64),
        ]
        return [*fields, tokenizer.decode(ids)] if with_decoded else fields

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    schema += ", decoded string" if with_decoded else ""
    return with_struct_fields(
        docs, apply_in_chunks(encode_chunk, F.make_valid_utf8(text_or_empty()), schema)
    )


def decode(df: DataFrame, tokenizer: ByteBpeTokenizer) -> DataFrame:
    """Add a ``decoded`` column from packed or array ``token_ids``. Null gives an empty string."""

    def decode_chunk(ids: pa.Array) -> list:
        return [
            tokenizer.decode(ids if pa.types.is_list(ids.type) else _unpack_ids(ids))
        ]

    return with_struct_fields(
        df, apply_in_chunks(decode_chunk, F.col("token_ids"), "decoded string")
    )


def _pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    sequences = np.split(
        ids.flatten().to_numpy().astype("<u4"),
        lengths_to_offsets(get_list_lengths(ids))[1:-1],
    )
    return pa.array([sequence.tobytes() for sequence in sequences], pa.binary())


def _unpack_ids(packed: pa.BinaryArray) -> pa.ListArray:
    sequences = [np.frombuffer(raw or b"", "<u4") for raw in packed.to_pylist()]
    return pa.array(sequences, pa.list_(pa.uint32()))


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 upward."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
    ]
    unsupported_options += map(
        model.get, ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    )
    for token in config["added_tokens"]:
        unsupported_options += map(token.get, ("single_word", "lstrip", "rstrip"))
    tokenizer_type = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_options):
        raise ValueError("the file does not describe a plain byte-level BPE tokenizer")
