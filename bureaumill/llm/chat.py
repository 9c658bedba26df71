"""Build chat training examples from multi-party conversations, one per participant.

Each participant gets one rendering, in which its own turns have the assistant role and all others
come from named users. From Ana's perspective:

    <|im_start|>user name=Ben
    Shall we start?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

The loss mask covers the assistant's messages and their end markers, so across all perspectives each
turn contributes to the loss exactly once.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from bureaumill.llm.frames import (
    compute_block_offsets,
    cache_per_worker,
    get_partition_id,
    get_partition_row_index,
)
from bureaumill.llm.inputs import read_tokenizer_file
from bureaumill.llm.tokenizing import TextEncoder
from bureaumill.operators.frames import broadcast_if_small
from bureaumill.operators.joins import join_summary
from bureaumill.sources.scratch import checkpoint

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"

_TURN_ORDER = ("turn", "speaker", "text")
_BATCH_TOKENS = 1 << 19
_EXAMPLE_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "perspective": pa.string(),
        "n_turns": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)


def build_speaker_examples(
    conversations: DataFrame,
    speaker: str = "role",
    tokenizer: str = "byte_bpe_50k.json",
    max_turns: int | None = None,
) -> DataFrame:
    """Build one example per conversation and participant from (conv_id, turn, speaker, text) rows.

    - ``conv_id``, ``part``, ``n_turns``: by default, a conversation is rendered in full as part 0.
      If ``max_turns`` is set, longer conversations are split into consecutive parts, each rendered
      once per speaker in that part. A part is prefixed with all earlier system turns and the
      preceding turn as context, which is excluded from the loss and ``n_turns``. No turn is dropped.
    - ``perspective``: the speaker in the assistant role. ``system`` keeps its role and gets no
      example of its own.
    - ``text`` with ``loss_spans`` in code points, and ``token_ids`` with ``loss_mask``. The two
      turn markers use the first ids after the vocabulary, so message text cannot inject them.

    Turns are sorted by turn number, nulls first, with ties broken by speaker and text. Duplicate
    rows count once. A null text is treated as empty, a null speaker as ``unknown``, and rows with a
    null ``conv_id`` form one conversation. Messages are never truncated. Other columns are ignored,
    and input with no participants produces no rows.
    """
    if max_turns is not None and max_turns < 1:
        raise ValueError("max_turns must be positive")
    turns = conversations.select(
        F.struct("conv_id").alias("key"),
        "turn",
        F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.lit(False).alias("is_context"),
    )
    dialogues = (
        _assign_parts(turns, max_turns)
        .groupBy("key", "part")
        .agg(
            F.sort_array(F.collect_set(F.struct(*_TURN_ORDER, "is_context"))).alias(
                "turns"
            )
        )
        .select(
            "key.conv_id", "part", "turns.speaker", "turns.text", "turns.is_context"
        )
    )
    schema = StructType(
        [dialogues.schema["conv_id"], *from_arrow_schema(_EXAMPLE_SCHEMA)]
    )
    template = cache_per_worker(
        turns.sparkSession, partial(_ChatTemplate, read_tokenizer_file(tokenizer))
    )
    return dialogues.mapInArrow(partial(_render_examples, template=template), schema)


def _assign_parts(turns: DataFrame, max_turns: int | None) -> DataFrame:
    """Add each turn's ``part``. Row numbering for long conversations is distributed across tasks."""
    first_part = F.lit(0).cast("long")
    if max_turns is None:
        return turns.withColumn("part", first_part)
    turn_counts = turns.groupBy("key").count()
    long_conv_keys = checkpoint(
        turn_counts.where(F.col("count") > max_turns).select("key")
    )
    if long_conv_keys.isEmpty():
        return turns.withColumn("part", first_part)
    long_conv_keys = broadcast_if_small(long_conv_keys)

    sorted_turns = checkpoint(
        turns.join(long_conv_keys, "key", "left_semi")
        .distinct()
        .orderBy("key", *_TURN_ORDER)
        .withColumn("row_id", F.monotonically_increasing_id())
    ).withColumn("partition", get_partition_id("row_id"))
    indexed_turns = sorted_turns.join(
        compute_block_offsets(sorted_turns, [], ["partition"]), "partition"
    ).withColumn("place", F.col("rows_before") + get_partition_row_index("row_id"))
    bounds = indexed_turns.groupBy("key").agg(
        F.min("place").alias("start"), F.max("place").alias("end")
    )

    def get_part_index(row_index: Column) -> Column:
        return F.floor((F.least(row_index, F.col("end")) - F.col("start")) / max_turns)

    # A system turn is context for all later parts; any other turn is context only for the next turn.
    context_end = F.when(F.col("speaker") == SYSTEM, F.col("end")).otherwise(
        F.col("place") + 1
    )
    source_part = get_part_index(F.col("place"))
    long_conv_turns = (
        join_summary(indexed_turns, bounds, ["key"])
        .withColumn(
            "part", F.explode(F.sequence(source_part, get_part_index(context_end)))
        )
        .withColumn("is_context", F.col("part") > source_part)
        .select(*turns.columns, "part")
    )
    short_conv_turns = turns.join(long_conv_keys, "key", "left_anti")
    return short_conv_turns.withColumn("part", first_part).union(long_conv_turns)


class _EncodedPiece(NamedTuple):
    text: str
    ids: np.ndarray


class _ChatTemplate:
    """Dialogue renderer. Encodes headers and messages separately so no token spans a mask boundary."""

    def __init__(self, tokenizer: bytes):
        self._encoder = TextEncoder(tokenizer, special_tokens_as_text=True)
        self._start = _EncodedPiece(
            TURN_START, np.array([self._encoder.vocabulary_size])
        )
        self._end = _EncodedPiece(
            TURN_END, np.array([self._encoder.vocabulary_size + 1])
        )
        self._line_break, self._assistant = self._encode(["\n", "assistant\n"])

    def perspectives(
        self, speakers: list[str], texts: list[str], is_context: list[bool]
    ) -> Iterator[dict]:
        """Yield one example per participant in a dialogue, encoding the messages only once."""
        unique_speakers = sorted(set(speakers))
        pieces = self._encode([*map(_format_header, unique_speakers), *texts])
        headers = dict(zip(unique_speakers, pieces))
        messages = pieces[len(unique_speakers) :]
        # Context turns copied from earlier parts sort before this part's own turns.
        num_context_turns = sum(is_context)
        for assistant_speaker in sorted(set(speakers[num_context_turns:]) - {SYSTEM}):
            role_headers = headers | {assistant_speaker: self._assistant}
            yield self._render(
                assistant_speaker, speakers, role_headers, messages, num_context_turns
            )

    def _encode(self, texts: list[str]) -> list[_EncodedPiece]:
        ids, offsets = self._encoder.encode(pa.array(texts, pa.string()))
        return list(map(_EncodedPiece, texts, np.split(ids, offsets[1:-1])))

    def _render(
        self,
        assistant_speaker: str,
        speakers: list[str],
        headers: dict[str, _EncodedPiece],
        messages: list[_EncodedPiece],
        num_context_turns: int,
    ) -> dict:
        pieces, piece_loss_mask = [], []
        for turn_index, (speaker, message) in enumerate(zip(speakers, messages)):
            is_target = speaker == assistant_speaker and turn_index >= num_context_turns
            pieces += [
                self._start,
                headers[speaker],
                message,
                self._end,
                self._line_break,
            ]
            piece_loss_mask += [False, False, is_target, is_target, False]
        end_offsets = np.cumsum([len(piece.text) for piece in pieces])
        span_boundaries = end_offsets[:-1][np.diff(piece_loss_mask)].tolist()
        return {
            "perspective": assistant_speaker,
            "n_turns": len(speakers) - num_context_turns,
            "text": "".join(piece.text for piece in pieces),
            "loss_spans": list(zip(span_boundaries[::2], span_boundaries[1::2])),
            "token_ids": np.concatenate([piece.ids for piece in pieces]).astype(
                np.int32
            ),
            "loss_mask": np.repeat(
                piece_loss_mask, [len(piece.ids) for piece in pieces]
            ),
        }


def _format_header(speaker: str) -> str:
    """Format a role header, escaping whitespace and marker characters to keep the name on its line."""
    if speaker == SYSTEM:
        return f"{SYSTEM}\n"
    name = re.sub(r"[\s<|>%]", lambda match: quote(match[0]), speaker)
    return f"user name={name}\n"


def _render_examples(
    batches: Iterator[pa.RecordBatch], template: Callable[[], _ChatTemplate]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schema = _EXAMPLE_SCHEMA.insert(0, batch.schema.field("conv_id"))
        examples, num_tokens = [], 0
        for conv_id, part, *turn_fields in zip(*batch.columns):
            for example in template().perspectives(
                *(field.as_py() for field in turn_fields)
            ):
                examples.append(
                    {"conv_id": conv_id.as_py(), "part": part.as_py(), **example}
                )
                num_tokens += len(example["token_ids"])
                if num_tokens >= _BATCH_TOKENS:
                    yield pa.RecordBatch.from_pylist(examples, schema)
                    examples, num_tokens = [], 0
        yield pa.RecordBatch.from_pylist(examples, schema)
