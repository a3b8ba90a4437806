"""Conversation formatting for training, with spans for loss masking.

The input has one row per turn: `conv_id`, `turn`, `role` and `text`; other columns are ignored. A null role or text
is treated as empty, and rows with a null `conv_id` form one conversation. Turns are ordered by `turn`, nulls last,
with ties broken by role and text. Duplicate rows are kept as repeated turns. Text is never truncated, and empty
input produces empty output.
"""

import hashlib
from collections.abc import Collection, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.chat_template import BRACKETS_TEMPLATE, ChatTemplate, Turn
from tallydesk.llm.frames import nulls_last_key
from tallydesk.llm.streams import map_rows
from tallydesk.llm.text import whole_text
from tallydesk.operators.materialize import (
    broadcast_if_small,
    estimate_size_bytes,
    checkpoint_to_storage,
)
from tallydesk.operators.ordering import OrderedGroups

_FORMATTED_SCHEMA = """part struct<block: bigint, piece: bigint>, text string, n_turns bigint, n_escaped bigint,
    loss_spans array<struct<start: bigint, end: bigint>>, is_whole boolean"""
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_TURN_SORT_COLUMNS = ("turn", "role", "text")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = BRACKETS_TEMPLATE,
    *,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 1024,
    bytes_per_part: int = 16 << 20,
) -> DataFrame:
    """Render each conversation's `text` in parts, validating each part with a round-trip parse.

    Every conversation is split the same way: into blocks of `turns_per_part` consecutive turns, then each block
    into pieces that end once their turns reach `bytes_per_part`. Each row is one `part`, and concatenating them in
    `part` order gives the full conversation. `is_whole` marks single-part conversations. `n_turns` and `n_escaped`
    count the part's total and escaped turns. `loss_spans` holds the start and end offsets, in code points within
    the part, of the text of each turn whose role is in `loss_roles`.
    """
    normalized_df = turns.select(
        "conv_id",
        nulls_last_key("conv_id").alias("conversation"),
        "turn",
        whole_text("role").alias("role"),
        whole_text("text").alias("text"),
    )
    blocks_df = _with_turn_block(normalized_df, turns_per_part).select(
        "conv_id", "block", "is_only_block", *_TURN_SORT_COLUMNS
    )
    sorted_df = blocks_df.repartition("conv_id", "block").sortWithinPartitions(
        "conv_id", "block", *map(F.asc_nulls_last, _TURN_SORT_COLUMNS)
    )
    render = partial(
        _render_parts,
        template=template,
        loss_roles=loss_roles,
        bytes_per_part=bytes_per_part,
    )
    return map_rows(
        sorted_df.drop("turn"), render, f"{_conv_id_ddl(turns)}, {_FORMATTED_SCHEMA}"
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = BRACKETS_TEMPLATE
) -> DataFrame:
    """Return one row of checksums and counts per formatted conversation, using only its text and spans.

    `turns_sha256` hashes the role and text of every parsed turn, each followed by a newline. `loss_sha256` and
    `loss_chars` cover the unescaped text within the loss spans. Hashing is sequential, so a long conversation's
    parts are streamed through a single task, one at a time.
    """
    columns = ["conv_id", "part", "text", "loss_spans"]
    single_part_df, multi_part_df = (
        formatted_df.filter(condition).select(*columns)
        for condition in ("is_whole", "NOT is_whole")
    )
    sorted_df = single_part_df.unionByName(
        multi_part_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    )
    return map_rows(
        sorted_df.drop("part"),
        partial(_compute_digests, template=template),
        f"{_conv_id_ddl(formatted_df)}, {_DIGEST_SCHEMA}",
    )


def _conv_id_ddl(rows: DataFrame) -> str:
    return f"conv_id {rows.select('conv_id').dtypes[0][1]}"


def _with_turn_block(rows: DataFrame, turns_per_block: int) -> DataFrame:
    """Add each turn's `block` index. Only turns in long conversations need row numbers for this."""
    single_block_columns = {
        "block": F.lit(0).cast("bigint"),
        "is_only_block": F.lit(True),
    }
    long_convs_df = checkpoint_to_storage(
        rows.groupBy("conversation").count().filter(F.col("count") > turns_per_block)
    )
    if not (n_bytes := estimate_size_bytes(long_convs_df)):
        return rows.withColumns(single_block_columns)
    long_convs_df = broadcast_if_small(long_convs_df, n_bytes)
    # Duplicate turns get a unique tiebreaker only so that row numbering can be spread across tasks.
    long_conv_turns_df = rows.join(
        long_convs_df, "conversation", "left_semi"
    ).withColumn("copy", F.monotonically_increasing_id())
    numbered_df = (
        OrderedGroups.by_range(
            long_conv_turns_df, ["conversation"], [*_TURN_SORT_COLUMNS, "copy"]
        )
        .with_row_number("position")
        .rows
    )
    multi_block_columns = {
        "block": F.expr(f"(position - 1) div {turns_per_block}"),
        "is_only_block": F.lit(False),
    }
    short_conv_turns_df = rows.join(
        long_convs_df, "conversation", "left_anti"
    ).withColumns(single_block_columns)
    return short_conv_turns_df.unionByName(
        numbered_df.withColumns(multi_block_columns).drop("copy", "position")
    )


def _render_parts(
    rows: Iterator[tuple],
    template: ChatTemplate,
    loss_roles: Collection[str],
    bytes_per_part: int,
) -> Iterator[tuple]:
    for (conv_id, block_index, is_only_block), block_rows in groupby(
        rows, itemgetter(0, 1, 2)
    ):
        for piece_index, (turns, is_last) in enumerate(
            _pieces((Turn(*row[3:]) for row in block_rows), bytes_per_part)
        ):
            text, parsed, n_escaped = template.render(turns)
            spans = [
                (start, end) for turn, start, end in parsed if turn.role in loss_roles
            ]
            yield conv_id, (block_index, piece_index), text, len(
                parsed
            ), n_escaped, spans, is_only_block and is_last and not piece_index


def _pieces(
    turns: Iterator[Turn], target_bytes: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Group consecutive turns into pieces of about `target_bytes`, yielding (piece, is_last) tuples."""
    piece, piece_bytes = [], 0
    for turn in turns:
        if piece_bytes >= target_bytes:
            yield piece, False
            piece, piece_bytes = [], 0
        piece.append(turn)
        piece_bytes += len(turn.role.encode()) + len(turn.text.encode())
    yield piece, True


def _compute_digests(rows: Iterator[tuple], template: ChatTemplate) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, text, spans in parts:
            for turn, _, _ in template.parse(text):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                n_turns += 1
            loss_text = "".join(
                template.unescape(text[span["start"] : span["end"]]) for span in spans
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
