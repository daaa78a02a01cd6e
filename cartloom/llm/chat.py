"""Format conversations as token ids with a loss mask.

Roles and texts are encoded separately and reserved marker ids are inserted between them, so no
token spans a segment boundary and content cannot be encoded as a marker. Prefix sums of the segment
lengths determine the segment offsets and the loss mask.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.llm.batches import (
    apply_in_chunks,
    get_list_lengths,
    to_list_array,
    lengths_to_offsets,
    sum_segments,
)
from cartloom.llm.bpe import ByteBpeTokenizer
from cartloom.llm.columns import text_or_empty, with_struct_fields
from cartloom.llm.numbering import with_group_index
from cartloom.operators.joins import join_null_safe, anti_join
from cartloom.session import materialize

_BEGIN, _OPEN_ROLE, _CLOSE_ROLE, _END_TURN = range(4)


@dataclass(frozen=True)
class ChatTemplate:
    """Conversation layout: ``begin``, then ``open_role role close_role text end_turn`` per turn.

    The loss mask covers the text of ``learned_roles``, plus their end markers if ``learn_end_turn``.
    """

    begin: str = "<s>"
    open_role: str = "[INST]"
    close_role: str = "[/INST]"
    end_turn: str = "</s>"
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_end_turn: bool = False


class ChatFormat:
    """Applies a chat template, assigning its four markers the ids just after the vocabulary."""

    def __init__(
        self, tokenizer: ByteBpeTokenizer, template: ChatTemplate = ChatTemplate()
    ):
        self.vocabulary = tokenizer
        self.template = template
        self.markers = (
            template.begin,
            template.open_role,
            template.close_role,
            template.end_turn,
        )
        control_tokens = [*self.markers, *tokenizer.special_ids]
        suffix_chars = "".join(token[1:] for token in control_tokens)
        if any(
            len(token) < 2 or "\\" in token or token[0] in suffix_chars
            for token in control_tokens
        ):
            raise ValueError(
                "control strings must start with a character that is inside none"
            )
        pattern_parts = [
            (re.escape(token[0]), re.escape(token[1:])) for token in control_tokens
        ]
        self._to_escape = re.compile(
            "|".join(rf"{first}(?=\\*{rest})" for first, rest in pattern_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{first}\\(?=\\*{rest})" for first, rest in pattern_parts)
        )

    def escape(self, content: str) -> str:
        """Insert a backslash after the first character of every control token.

        Tokens that already have backslashes there get one more, so escaping is reversible. All
        other text is unchanged.
        """
        return self._to_escape.sub(lambda match: match[0] + "\\", content)

    def unescape(self, content: str) -> str:
        """Reverse ``escape`` and return the original content."""
        return self._escaped.sub(lambda match: match[0][0], content)

    def assemble(
        self, conversations: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Build the token ids and loss mask for each list of turns."""
        turns = conversations.flatten()
        n_turns = get_list_lengths(conversations)
        role_ids = self._encode(turns.field("role"))
        text_ids = self._encode(turns.field("text"))

        # Each turn has six segments: begin (first turn only), open, role, close, text and end.
        segment_lengths = np.ones((len(turns), 6), np.int64)
        segment_lengths[:, 0] = np.isin(
            np.arange(len(turns)), lengths_to_offsets(n_turns)
        )
        segment_lengths[:, 2], segment_lengths[:, 4] = get_list_lengths(
            role_ids
        ), get_list_lengths(text_ids)
        starts = lengths_to_offsets(segment_lengths.ravel())[:-1].reshape(-1, 6)

        ids = np.full(segment_lengths.sum(), self.vocabulary.size + _BEGIN, np.int32)
        for segment, marker in ((1, _OPEN_ROLE), (3, _CLOSE_ROLE), (5, _END_TURN)):
            ids[starts[:, segment]] = self.vocabulary.size + marker
        for segment, encoded in ((2, role_ids), (4, text_ids)):
            lengths = segment_lengths[:, segment]
            shifts = np.repeat(
                starts[:, segment] - lengths_to_offsets(lengths)[:-1], lengths
            )
            ids[shifts + np.arange(len(shifts))] = encoded.flatten().to_numpy()

        learned_roles = pa.array(self.template.learned_roles, pa.string())
        is_loss_turn = np.array(pc.is_in(turns.field("role"), learned_roles))
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[starts[is_loss_turn, 4]] += 1
        mask_deltas[starts[is_loss_turn, 5] + self.template.learn_end_turn] -= 1
        loss_mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0

        lengths = sum_segments(segment_lengths.sum(axis=1), n_turns)
        return to_list_array(ids, lengths), to_list_array(loss_mask, lengths)

    def disassemble(
        self, sequences: pa.StructArray
    ) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Decode each sequence into its turns, the text included in the loss, and rendered text."""
        lengths = get_list_lengths(sequences.field("input_ids"))
        ids = sequences.field("input_ids").flatten().to_numpy()
        loss_mask = np.array(sequences.field("loss_mask").flatten())
        is_marker = ids >= self.vocabulary.size
        markers = ids[is_marker] - self.vocabulary.size
        n_markers = sum_segments(is_marker, lengths)

        # Decoding skips reserved ids, so each segment is the text between consecutive markers.
        segment_lengths = np.diff(np.flatnonzero(is_marker), append=len(ids))
        segments = self.vocabulary.decode(to_list_array(ids, segment_lengths))
        loss_segments = self.vocabulary.decode(
            to_list_array(ids[loss_mask], sum_segments(loss_mask, segment_lengths))
        )

        roles = self._unescape_all(segments.filter(markers == _OPEN_ROLE))
        texts = self._unescape_all(segments.filter(markers == _CLOSE_ROLE))
        turns = pa.StructArray.from_arrays([roles, texts], ["role", "text"])
        rendered_segments = pc.binary_join_element_wise(
            pa.array(self.markers).take(markers), segments, ""
        )
        return (
            to_list_array(turns, sum_segments(markers == _END_TURN, n_markers)),
            pc.binary_join(
                to_list_array(self._unescape_all(loss_segments), n_markers), ""
            ),
            pc.binary_join(to_list_array(rendered_segments, n_markers), ""),
        )

    def _encode(self, contents: pa.Array) -> pa.ListArray:
        escaped = pa.array(map(self.escape, contents.to_pylist()), pa.string())
        return self.vocabulary.encode(escaped, special_tokens=False)

    def _unescape_all(self, contents: pa.Array) -> pa.Array:
        return pa.array(map(self.unescape, contents.to_pylist()), pa.string())


def format_conversations(
    turns_df: DataFrame, chat_format: ChatFormat, max_turns: int = 256
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to (conv_id, part, n_parts, input_ids, loss_mask).

    Returns one row per conversation. Conversations longer than ``max_turns`` are split into parts,
    each a separate sequence, so no task or row has to hold the whole conversation. Turns are sorted
    by number (nulls last), then by role and text. Duplicate rows are kept as repeated turns, a null
    role or text is treated as empty, and rows with a null conv_id form one conversation. Other
    columns are ignored. Text is never truncated, and empty input gives empty output.
    """
    content_cols = (
        F.make_valid_utf8(text_or_empty(name)).alias(name) for name in ("role", "text")
    )
    turn_struct = F.struct(F.isnull("turn").alias("unnumbered"), "turn", *content_cols)
    turn_structs_df = turns_df.select("conv_id", turn_struct.alias("turn"))

    part_counts_df = turns_df.groupBy("conv_id").agg(
        F.ceil(F.count("*") / max_turns).alias("n_parts")
    )
    long_convs_df = materialize(part_counts_df.filter(F.col("n_parts") > 1))
    single_part_df = anti_join(
        turn_structs_df, long_convs_df.select("conv_id")
    ).withColumns({"n_parts": F.lit(1), "position": F.lit(0)})
    multi_part_df = with_group_index(
        join_null_safe(turn_structs_df, long_convs_df, ["conv_id"]),
        "conv_id",
        [F.col("turn")],
        "position",
    )

    parts_df = (
        single_part_df.unionByName(multi_part_df)
        .groupBy(
            "conv_id", F.floor(F.col("position") / max_turns).alias("part"), "n_parts"
        )
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    schema = "input_ids array<int>, loss_mask array<boolean>"
    return with_struct_fields(
        parts_df, apply_in_chunks(chat_format.assemble, F.col("turns"), schema)
    ).drop("turns")


def decode_conversations(formatted_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Decode the token ids and loss mask, adding ``turns``, ``loss_text`` and ``rendered`` columns.

    The first two are unescaped. ``rendered`` stays escaped, so its control tokens are all markers.
    """
    schema = "turns array<struct<role: string, text: string>>, loss_text string, rendered string"
    sequence = F.struct("input_ids", "loss_mask")
    return with_struct_fields(
        formatted_df, apply_in_chunks(chat_format.disassemble, sequence, schema)
    )
