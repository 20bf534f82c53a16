"""Conversations as training texts: windows of whole turns within a token budget, with loss spans."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hydroroll.llm.tables import small_batches

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"
#: Control strings of this template and of common others. A backslash after the first character makes one plain text.
CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|</?SYS>>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|</?SYS>>)")
PARTS = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}", re.DOTALL)
WINDOWS = "conv_id long, window int, text string, turns array<int>, loss array<struct<first: int, last: int>>, n_tokens int"

WINDOW_TYPES = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("window", pa.int32()),
        ("text", pa.string()),
        ("turns", pa.list_(pa.int32())),
        ("loss", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
        ("n_tokens", pa.int32()),
    ]
)


def escape(text: str | None) -> str:
    return CONTROL.sub(r"\1\\\2", text or "")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def rendered(role: str | None, text: str | None) -> str:
    return f"{TURN}{escape(role)}{SAYS}{escape(text)}{END}"


def spans(tokens: np.ndarray, first_new: int, budget: int, history: int) -> Iterator[tuple[int, int, int]]:
    """(first turn shown, first new turn, end) of each window over turns with the given numbers of tokens.

    With the tokens summed along the turns, a window repeats up to
    ``history`` turns before its first new one, within a quarter of the
    budget, and then takes the new turns that fit: one at least, for which
    repeated turns make room.
    """
    upto = np.concatenate([[0], np.cumsum(tokens)])
    start = first_new
    while start < len(tokens):
        again = max(start - history, 0, *np.searchsorted(upto, [upto[start] - budget // 4, upto[start + 1] - budget]))
        again = min(int(again), start)
        end = max(start + 1, int(np.searchsorted(upto, upto[again] + budget, "right")) - 1)
        yield again, start, end
        start = end


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    """Rows by conv_id as they stream past; the rows must come sorted."""
    return groupby((row for batch in small_batches(batches) for row in batch.to_pylist()), key=lambda row: row["conv_id"])


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 2, vocabulary: str | None = None, pieces: int = 4096) -> DataFrame:
    """Training windows of ``turns`` (conv_id, turn, role, text).

    Turns stand in the order of ``turn``, nulls first and ties by role and
    text; a null role or text is empty. A window holds whole turns: the
    system turn that opens the conversation, up to ``history`` turns of the
    window before, and new ones. It stays within ``budget`` tokens unless a
    single turn is longer, which is never cut. ``turns`` are the places of
    the turns in the conversation, and ``loss`` the spans of the assistant's
    escaped texts in code points, each in one window only: repeated ones are
    masked. Conversations of any length stream through, ``pieces`` turns at
    a time.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        count: Callable[[list[str]], list[int]] = lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
        rows: list[dict] = []
        for conv_id, said in by_conversation(batches):
            for row in windows_of(said, count, budget, history, pieces):
                rows.append({"conv_id": conv_id} | row)
                if len(rows) == 256:
                    yield pa.RecordBatch.from_pylist(rows, schema=WINDOW_TYPES)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=WINDOW_TYPES)

    order = ["conv_id", "turn", "role", "text"]
    return turns.select(*order).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(write, WINDOWS)


def windows_of(said: Iterator[dict], count: Callable[[list[str]], list[int]], budget: int, history: int, pieces: int) -> Iterator[dict]:
    """The windows of one conversation, whose turns are read ``pieces`` at a time."""
    system: list[tuple[int, str, str, int]] = []
    kept: list[tuple[int, str, str, int]] = []
    place = window = 0
    while new := list(islice(said, pieces)):
        texts = [rendered(row["role"], row["text"]) for row in new]
        turns = [(place + i, row["role"] or "", text, n) for i, (row, text, n) in enumerate(zip(new, texts, count(texts), strict=True))]
        if place == 0 and turns[0][1] == "system":
            system = turns[:1]
        place += len(new)
        turns, fresh = kept + turns, len(kept)
        for again, start, end in spans(np.array([t[3] for t in turns]), fresh, max(1, budget - sum(t[3] for t in system)), history):
            shown = [t for t in system if t[0] < turns[again][0]] + turns[again:end]
            at, loss = 0, []
            for number, role, text, _ in shown:
                if role == "assistant" and number >= turns[start][0]:
                    loss.append({"first": at + len(TURN) + len(role) + len(SAYS), "last": at + len(text) - len(END)})
                at += len(text)
            yield {"window": window, "text": "".join(t[2] for t in shown), "turns": [t[0] for t in shown], "loss": loss, "n_tokens": sum(t[3] for t in shown)}
            window += 1
        kept = turns[-history:] if history else []


def read_windows(windows: DataFrame) -> DataFrame:
    """What the texts of ``windows`` say, read back by conversation and checked against their turns.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text and line
    feed for every turn), loss_chars and loss_sha256 (of all text under the
    loss spans, unescaped) and formatted_chars.
    """
    types = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for conv_id, own in by_conversation(batches):
            seen = loss_chars = characters = 0
            every, loss = hashlib.sha256(), hashlib.sha256()
            for window in own:
                characters += len(window["text"])
                for number, (role, text) in zip(window["turns"], PARTS.findall(window["text"]), strict=True):
                    if number == seen:  # others are repeated
                        every.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                        seen += 1
                for span in window["loss"]:
                    text = unescape(window["text"][span["first"] : span["last"]])
                    loss.update(text.encode())
                    loss_chars += len(text)
            rows.append([conv_id, seen, every.hexdigest(), loss_chars, loss.hexdigest(), characters])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)] if rows else [pa.array([], t) for t in types.types], schema=types)

    columns = ", ".join(f"{f.name} {'string' if pa.types.is_string(f.type) else 'long'}" for f in types)
    return windows.select("conv_id", "window", "text", "turns", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(read, columns)
