"""Formatting of conversations as training texts with a loss mask.

A turn is written as ``<turn>``, its role, a line end, its text, a line end and
``</turn>``.  Control strings inside a text get a backslash in front, one more
than they have, so that texts can be read back exactly.  The bytes of all turns
of a batch are laid out at once: segment lengths give offsets, and these say
where each byte of the roles and texts goes in one buffer made beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evident.llm.batches import cells, gathered

OPEN, CLOSE = b"<turn>", b"\n</turn>\n"
CONTROL = r"(\\*</?turn>)"
ESCAPED = regex.compile(r"\\(\\*</?turn>)")
TURN = regex.compile(r"<turn>(.*)\n")
TRAINED_ROLE = "assistant"
# Bytes that are copied at once; each needs 24 bytes of indices.
COPIED = 1 << 20

FORMATTED = "conv_id long, n_turns long, formatted string, loss_starts array<long>, loss_ends array<long>"
_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()),
    ("loss_starts", pa.list_(pa.int64())), ("loss_ends", pa.list_(pa.int64())),
])


def _escaped(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(column, ""), CONTROL, r"\\\1")


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings of ``column`` on end, and where each begins and the last ends."""
    column = pa.concat_arrays([column])  # offsets from zero
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def _scatter(buffer: np.ndarray, data: np.ndarray, offsets: np.ndarray, places: np.ndarray) -> None:
    """Copy each piece of ``data`` to its place in ``buffer``, with indices for ``COPIED`` bytes at once."""
    shifts = places - offsets[:-1]
    for start in range(0, len(data), COPIED):
        end = min(start + COPIED, len(data))
        first, last = np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
        lengths = np.diff(np.clip(offsets[first : last + 1], start, end))
        buffer[np.arange(start, end) + np.repeat(shifts[first:last], lengths)] = data[start:end]


def assembled(turns: pa.Table) -> pa.RecordBatch:
    """Formatted conversations of ``turns`` (conv_id, role, text), whose rows are in order."""
    ids = turns.column("conv_id").combine_chunks()
    trained = pc.fill_null(pc.equal(turns.column("role"), TRAINED_ROLE), False).to_numpy(zero_copy_only=False)
    # A role is one line of the header.
    role, role_at = _bytes(pc.replace_substring(_escaped(turns.column("role").combine_chunks()), "\n", " "))
    text, text_at = _bytes(_escaped(turns.column("text").combine_chunks()))
    lengths = np.diff(role_at) + np.diff(text_at) + len(OPEN) + 1 + len(CLOSE)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    role_place = starts + len(OPEN)
    text_place = role_place + np.diff(role_at) + 1
    buffer = np.empty(int(ends[-1]), np.uint8)
    _scatter(buffer, role, role_at, role_place)
    _scatter(buffer, text, text_at, text_place)
    for mark, places in ((OPEN, starts), (b"\n", text_place - 1), (CLOSE, ends - len(CLOSE))):
        buffer[places[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)

    known = ids.is_valid().to_numpy(zero_copy_only=False)
    values = pc.fill_null(ids, 0).to_numpy()
    first = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]) | (known[1:] != known[:-1])]))
    size = np.diff(np.append(first, len(ids)))
    offsets = np.append(starts[first], ends[-1]).astype(np.int32)
    formatted = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(buffer)])
    masked = np.flatnonzero(trained)
    base = np.repeat(starts[first], size)[masked]
    masks = np.concatenate([[0], np.cumsum(np.add.reduceat(trained.astype(np.int32), first))]).astype(np.int32)
    spans = [
        pa.ListArray.from_arrays(pa.array(masks), pa.array(at[masked] - base)) for at in (text_place, text_place + np.diff(text_at))
    ]
    return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), pa.array(size), formatted, *spans], schema=_SCHEMA)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """One training text for each conversation.

    ``turns`` has conv_id, turn, role and text; other columns are left out.
    Returns conv_id, n_turns, formatted, and loss_starts and loss_ends: the spans,
    in bytes of ``formatted``, that hold the assistant's texts.  Null texts and
    roles count as empty.  Rows with the same turn all stay, in the order of role
    and text; null turns come first.  Rows without conv_id are one conversation.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = batch.column("conv_id")[-1]
            if held and held[0].column("conv_id")[-1] == last == batch.column("conv_id")[0]:
                held.append(batch)  # one conversation goes on
                continue
            ids = batch.column("conv_id")
            others = pc.fill_null(pc.not_equal(ids, last), True) if last.is_valid else ids.is_valid()
            cut = pc.sum(others).as_py() or 0  # rows are in order, so that the last conversation is at the end
            if held or cut:
                ready = pa.Table.from_batches([*held, batch.slice(0, cut)])
                if ready.num_rows and (cut or held[0].column("conv_id")[-1] != last):
                    yield assembled(ready)
                    held = []
            held.append(batch.slice(cut))
        if held:
            yield assembled(pa.Table.from_batches(held))

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(join, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns, at = [], 0
    close = CLOSE.decode()
    while at < len(formatted):
        header = TURN.match(formatted, at)
        end = formatted.index(close, header.end() - 1)
        turns.append((ESCAPED.sub(r"\1", header[1]), ESCAPED.sub(r"\1", formatted[header.end() : end])))
        at = end + len(close)
    return turns


def conversation_contents(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them.

    Returns conv_id, n_turns, turns (role, line end, text and line end of each turn),
    loss (all text under the loss mask) and formatted_chars.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns", pa.string()), ("loss", pa.string()), ("formatted_chars", pa.int64()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for conv_id, text, starts, ends in cells(batches):
                turns, data = read_turns(text), text.encode()
                loss = "".join(ESCAPED.sub(r"\1", data[a:b].decode()) for a, b in zip(starts, ends))
                yield conv_id, len(turns), "".join(f"{role}\n{said}\n" for role, said in turns), loss, len(text)

        yield from gathered(rows(), schema)

    return conversations.select("conv_id", "formatted", "loss_starts", "loss_ends").mapInArrow(
        read, "conv_id long, n_turns long, turns string, loss string, formatted_chars long"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of what each formatted conversation holds."""
    return conversation_contents(formatted_conversations(turns)).select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
