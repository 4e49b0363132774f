"""Render conversations for training, with loss masks aligned to tokens by character offset."""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import chain, compress, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, coalesce, col, lit
from tokenizers import Encoding, Tokenizer

from emberline.functions.arrow import map_rows
from emberline.llm.tokens import chunk_by_size

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PART_SCHEMA = "part struct<section: long, piece: long>, whole boolean"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``open_role``, the role, ``close_role``, the text and ``end_turn``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of every marker or
    ``reserved`` string. This prevents text from injecting a turn and is always reversible.
    """

    open_role: str = "[INST]"
    close_role: str = "[/INST]"
    end_turn: str = "</s>"
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if len(set(self.markers)) < 3 or any(
            len(token) < 2 or "\\" in token for token in self.markers + self.reserved
        ):
            raise ValueError(
                "markers must differ, and control strings need two characters or more and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.open_role, self.close_role, self.end_turn

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for token in self.markers + self.reserved:
            while token in text:
                text = text.replace(token, f"{token[0]}\\{token[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[str, int, int]]]:
        """Render ``(role, text)`` turns, returning the string and a ``(role, start, end)`` span per escaped text."""
        parts, spans, length = [], [], 0
        for role, text in turns:
            header = self.open_role + self.escape(role) + self.close_role
            body = self.escape(text)
            spans.append((role, length + len(header), length + len(header) + len(body)))
            parts.append(header + body + self.end_turn)
            length += len(parts[-1])
        return "".join(parts), spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a rendered string into ``(role, text)`` turns. Inverse of :meth:`render`."""
        turns = (
            turn.removeprefix(self.open_role)
            for turn in rendered.split(self.end_turn)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.close_role))) for turn in turns
        ]


@dataclass(frozen=True)
class ChatFormat:
    """A chat template paired with a tokenizer that encodes each template marker as a single token."""

    template: ChatTemplate
    tokenizer_json: str

    @classmethod
    def load(
        cls, tokenizer_path: str | None = None, template: ChatTemplate = ChatTemplate()
    ) -> ChatFormat:
        """Load a byte-level ``tokenizers`` file, by default from the ``TOKENIZER_DIR`` directory.

        Executors don't need the file. The tokenizer's own special tokens are escaped in texts, like the markers.
        """
        tokenizer = Tokenizer.from_file(
            tokenizer_path or str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        )
        special_tokens = tuple(
            token.content
            for token in tokenizer.get_added_tokens_decoder().values()
            if token.special
        )
        tokenizer.add_special_tokens(list(template.markers))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A post-processor may trim whitespace from the offsets, which would leave whitespace tokens outside any span.
        tokenizer.post_processor = None
        return cls(
            replace(template, reserved=template.reserved + special_tokens),
            tokenizer.to_str(),
        )


class _LazyTokenOffsets(Sequence):
    """Lazy view of an encoding's token spans. Binary search reads very few, and materializing them all is slow."""

    def __init__(self, encoding: Encoding):
        self._encoding = encoding

    def __len__(self) -> int:
        return len(self._encoding)

    def __getitem__(self, index: int) -> tuple[int, int]:
        if (span := self._encoding.token_to_chars(index)) is None:
            raise IndexError(index)
        return span


def loss_mask(
    token_spans: Sequence[tuple[int, int]], trained_spans: Sequence[tuple[int, int]]
) -> np.ndarray:
    """Return a mask of the tokens overlapping a trained span. Both inputs are sorted, which allows binary search."""
    mask = np.zeros(len(token_spans), bool)
    for start, end in trained_spans:
        if start < end:
            first_token = bisect_right(token_spans, start, key=itemgetter(1))
            mask[
                first_token : bisect_left(
                    token_spans, end, first_token, key=itemgetter(0)
                )
            ] = True
    return mask


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat,
    *,
    trained_roles: Collection[str] = ("assistant",),
    train_end_of_turn: bool = False,
    part_turns: int = 4096,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render each conversation from its ``(conv_id, turn, role, text)`` rows, tokenize it once and build a loss mask.

    Returns ``conv_id``, ``part``, ``whole``, ``formatted``, ``turn_spans`` (in code points), ``input_ids`` and
    ``loss_mask``. The mask selects only the texts of ``trained_roles`` and, optionally, their end-of-turn markers.

    Each conversation produces one row with ``whole`` set, unless its turn numbers reach ``part_turns`` or its texts
    exceed ``part_chars``. In that case it is split at turn boundaries and formatted in parallel. No token crosses a
    marker, so concatenating the rows in ``part`` order gives exactly the tokens of the full conversation.

    A null role or text is treated as empty. Null turn numbers count as turn 0 and sort first, ties are broken by role
    and text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored.
    """
    template = chat_format.template
    trained_role_set = frozenset(trained_roles)
    tokenizer_broadcast = _broadcast_tokenizer(
        turns.sparkSession.sparkContext, chat_format.tokenizer_json
    )
    end_marker_len = len(template.end_turn) if train_end_of_turn else 0

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokenizer = tokenizer_broadcast.value
        for (conv_id, section), section_rows in groupby(rows, itemgetter(0, 1)):
            for chunk_index, (chunk, is_only_chunk) in enumerate(
                _split_turns(map(itemgetter(3, 4), section_rows), part_chars)
            ):
                text, spans = template.render(chunk)
                encoding = tokenizer.encode(text, add_special_tokens=False)
                trained_spans = [
                    (start, end + end_marker_len)
                    for role, start, end in spans
                    if role in trained_role_set
                ]
                input_ids = np.array(encoding.ids, np.int32)
                mask = loss_mask(_LazyTokenOffsets(encoding), trained_spans)
                yield conv_id, (
                    section,
                    chunk_index,
                ), is_only_chunk and section == 0, text, spans, input_ids, mask

    section = coalesce(
        call_function("div", col("turn").cast("long"), lit(part_turns)), lit(0)
    )
    coalesced_columns = (
        coalesce(name, lit("")).alias(name) for name in ("role", "text")
    )
    sectioned_df = turns.select(
        "conv_id", section.alias("section"), "turn", *coalesced_columns
    )
    sentinels_df = (
        sectioned_df.where(col("section") != 0)
        .select("conv_id", lit(0).alias("section"))
        .distinct()
    )
    sectioned_df = sectioned_df.unionByName(sentinels_df, allowMissingColumns=True)
    return map_rows(
        sectioned_df.repartition("conv_id", "section").sortWithinPartitions(
            *sectioned_df.columns
        ),
        encode,
        f"{_id_field_ddl(turns)}, {_PART_SCHEMA}, formatted string, turn_spans array<struct<role: string, start: int, end: int>>,"
        " input_ids array<int>, loss_mask array<boolean>",
    )


def _split_turns(
    turns: Iterator[tuple], part_chars: int
) -> Iterator[tuple[list[tuple[str, str]], bool]]:
    """Split a section's turns by text size, yielding ``(chunk, is_only_chunk)`` pairs.

    A leading row with a null role is a sentinel indicating that the conversation has more sections. It is dropped,
    and ``is_only_chunk`` is then false.
    """
    first_turn = next(turns)
    has_more_sections = first_turn[0] is None
    chunks = chunk_by_size(
        turns if has_more_sections else chain([first_turn], turns),
        lambda turn: len(turn[1]),
        part_chars,
    )
    for index, (chunk, next_chunk) in enumerate(pairwise(chain(chunks, [None]))):
        yield chunk, not (has_more_sections or index or next_chunk)


def decode_conversations(formatted_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Decode the model input using only the token ids and the loss mask.

    Returns ``conv_id``, ``part``, ``whole``, ``turns``, ``loss_text`` (the unescaped text selected by the mask) and
    ``n_chars``.
    """
    template = chat_format.template
    tokenizer_broadcast = _broadcast_tokenizer(
        formatted_df.sparkSession.sparkContext, chat_format.tokenizer_json
    )

    def decode(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokenizer = tokenizer_broadcast.value
        for *metadata, input_ids, mask in rows:
            text = tokenizer.decode(input_ids, skip_special_tokens=False)
            loss_text = tokenizer.decode(
                list(compress(input_ids, mask)), skip_special_tokens=False
            )
            yield *metadata, template.parse(text), template.unescape(loss_text), len(
                text
            )

    return map_rows(
        formatted_df.select("conv_id", "part", "whole", "input_ids", "loss_mask"),
        decode,
        f"{_id_field_ddl(formatted_df)}, {_PART_SCHEMA}, turns array<struct<role: string, text: string>>, loss_text string,"
        " n_chars long",
    )


@lru_cache(maxsize=1)
def _broadcast_tokenizer(context: SparkContext, tokenizer_json: str) -> Broadcast:
    """Broadcast one tokenizer for both encoding and decoding, so it is built once per worker rather than per task."""
    return context.broadcast(Tokenizer.from_str(tokenizer_json))


def _id_field_ddl(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}"
