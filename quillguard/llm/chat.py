"""Chat formatting over a prefix tree, so that shared turns are trained on once.

Conversations that start with the same turns share the tokens of those turns.
They are sorted so that sharers meet in one task, and each task builds prefix
trees of bounded size. A tree is laid out depth first in one run of tokens;
every turn keeps its position within its own conversation and the intervals of
the run that it may attend to: its ancestors and itself.

The template marks turns with ``### role: `` and ``</turn>``. Where a text
holds these strings, or a backslash, they are escaped and can be restored.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillguard.llm.common import stored

VOCABULARY = "byte_bpe_50k.json"
TREE_TOKENS = 1_000_000

LEARNED_ROLE = "assistant"
OPEN, ROLE_END, CLOSE = "### ", ": ", "</turn>\n"

# Every control string starts with one of these; none is left in an escaped text.
ESCAPES = (("\\", "\\\\"), ("###", "\\h"), ("</turn>", "\\t"), (": ", "\\c"))

TREE_SCHEMA = ("ids array<int>, turns array<struct<start int, text_start int, text_end int, end int, position long, "
               "learned boolean, attends array<struct<start int, end int>>>>, "
               "conversations array<struct<conv_id long, part int, last_turn int>>")
TURN_SCHEMA = "conv_id long, part int, turn int, role string, text string, learned boolean, formatted_chars long"


def escape(text: str) -> str:
    for plain, escaped in ESCAPES:
        text = text.replace(plain, escaped)
    return text


def unescape(text: str) -> str:
    plain = {escaped[1]: string for string, escaped in ESCAPES}
    first, *rest = text.split("\\")
    out, parts = [first], iter(rest)
    for part in parts:
        # An empty part is an escaped backslash; what follows it is plain text.
        out.append(plain[part[0]] + part[1:] if part else "\\" + next(parts))
    return "".join(out)


class Codec:
    """Token ids of strings and back, for a vocabulary that keeps every byte."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The template's own strings come back with every turn.
        self.encode_template = functools.lru_cache(4096)(self.encode)

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=False)


class Turn:
    """A node of the tree: one turn after one sequence of earlier turns."""

    def __init__(self, parent: Turn | None, head: list[int], text: list[int], tail: list[int], learned: bool) -> None:
        self.parent, self.children = parent, {}
        self.head, self.text, self.tail, self.learned = head, text, tail, learned
        self.number = self.start = 0

    def size(self) -> int:
        return len(self.head) + len(self.text) + len(self.tail)


class Branch(NamedTuple):
    """A conversation, or a part of a long one: the path to ``last``."""

    conv_id: int | None
    part: int
    last: Turn


class PrefixTree:
    def __init__(self, codec: Codec) -> None:
        self.codec, self.tokens = codec, 0
        self.roots: dict[tuple[str, str], Turn] = {}
        self.branches: list[Branch] = []

    def add(self, parent: Turn | None, role: str, text: str) -> Turn:
        """The node of this turn below ``parent``; a turn already there is shared."""
        below = parent.children if parent else self.roots
        if (role, text) not in below:
            head, body = OPEN + escape(role) + ROLE_END, escape(text)
            turn = Turn(parent, self.codec.encode_template(head), self.codec.encode(body), self.codec.encode_template(CLOSE),
                        role == LEARNED_ROLE)
            self.tokens += turn.size()
            below[role, text] = turn
        return below[role, text]

    def lay_out(self) -> dict[str, list]:
        """The tree as one row: tokens depth first, turns and conversations."""
        ids, turns, open_turns = [], [], [(t, 0, []) for t in reversed(self.roots.values())]
        while open_turns:
            turn, position, ancestors = open_turns.pop()
            turn.number, start = len(turns), len(ids)
            ids += turn.head + turn.text + turn.tail
            attends = [*ancestors, (start, len(ids))]
            if ancestors and ancestors[-1][1] == start:  # right after its parent: one interval
                attends[-2:] = [(ancestors[-1][0], len(ids))]
            text_start = start + len(turn.head)
            turns.append({"start": start, "text_start": text_start, "text_end": text_start + len(turn.text),
                          "end": len(ids), "position": position, "learned": turn.learned,
                          "attends": [{"start": a, "end": b} for a, b in attends]})
            open_turns += [(t, position + turn.size(), attends) for t in reversed(turn.children.values())]
        return {"ids": ids, "turns": turns, "conversations": [
            {"conv_id": b.conv_id, "part": b.part, "last_turn": b.last.number} for b in self.branches]}


def sorted_conversations(rows: DataFrame) -> DataFrame:
    """Turns in order within their conversation, and sharers of first turns next to each other.

    The order of conversations is set by hashes of the first turn and of all
    turns, which are combined before any text is moved; equal conversations
    follow each other. A first turn that many share spans as many tasks as it
    needs, while a conversation stays in one, where it is read as a stream.
    """
    slim = rows.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    mark = F.xxhash64("turn", "role", "text")
    order = stored(slim.groupBy("conv_id").agg(F.min(F.struct("turn", mark.alias("mark")))["mark"].alias("_first"),
                                               F.bit_xor(mark).alias("_all")), "order").withColumnRenamed("conv_id", "_conv")
    keys = ["_first", "_all", "conv_id"]
    return (slim.join(order, F.col("conv_id").eqNullSafe(F.col("_conv"))).repartitionByRange(*keys)
            .sortWithinPartitions(*keys, "turn", "role", "text").select("conv_id", "role", "text"))


def build_trees(rows: DataFrame, path: str, tree_tokens: int = TREE_TOKENS) -> DataFrame:
    """Merge conversations into prefix trees, one row per tree.

    ``rows`` has conv_id, turn, role and text. Null roles and texts are empty,
    and turns that share a number are ordered by role and text. A tree is
    closed at ``tree_tokens``; a conversation that it cuts goes on in the next
    tree as a part with a higher number. An empty table gives no trees.
    """
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(path)
        tree, at, conv_id, part = PrefixTree(codec), None, None, 0

        def row() -> pa.RecordBatch:
            if at is not None:
                tree.branches.append(Branch(conv_id, part, at))
            return pa.RecordBatch.from_pylist([tree.lay_out()], schema=TREE_FIELDS)

        for batch in batches:
            for next_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                new = at is None or next_id != conv_id
                if tree.tokens >= tree_tokens:
                    yield row()
                    part = 0 if new else part + 1
                    tree, at, conv_id = PrefixTree(codec), None, next_id
                elif new:
                    if at is not None:
                        tree.branches.append(Branch(conv_id, part, at))
                    at, conv_id, part = None, next_id, 0
                at = tree.add(at, role, text)
        if at is not None:
            yield row()

    return sorted_conversations(rows).mapInArrow(build, TREE_SCHEMA)


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
TREE_FIELDS = pa.schema([
    ("ids", pa.list_(pa.int32())),
    ("turns", pa.list_(pa.struct([
        ("start", pa.int32()), ("text_start", pa.int32()), ("text_end", pa.int32()), ("end", pa.int32()),
        ("position", pa.int64()), ("learned", pa.bool_()), ("attends", pa.list_(_SPAN))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("part", pa.int32()), ("last_turn", pa.int32())]))),
])
TURN_FIELDS = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int32()), ("turn", pa.int32()), ("role", pa.string()), ("text", pa.string()),
    ("learned", pa.bool_()), ("formatted_chars", pa.int64())])


def read_turns(trees: DataFrame, path: str) -> DataFrame:
    """The turns of all conversations, decoded from the tokens that each may attend to."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(path)
        for tree in (t for batch in batches for t in batch.to_pylist()):
            starts = {t["start"]: n for n, t in enumerate(tree["turns"])}
            decoded: dict[int, tuple] = {}

            def turn(number: int) -> tuple:
                if number not in decoded:
                    t, ids = tree["turns"][number], tree["ids"]
                    head = codec.decode(ids[t["start"]:t["text_start"]])
                    text = codec.decode(ids[t["text_start"]:t["text_end"]])
                    tail = codec.decode(ids[t["text_end"]:t["end"]])
                    decoded[number] = (unescape(head[len(OPEN):-len(ROLE_END)]), unescape(text), t["learned"],
                                       len(head) + len(text) + len(tail))
                return decoded[number]

            rows: list[tuple] = []
            for c in tree["conversations"]:
                order = 0
                for span in tree["turns"][c["last_turn"]]["attends"]:
                    start = span["start"]
                    while start < span["end"]:
                        number = starts[start]
                        rows.append((c["conv_id"], c["part"], order, *turn(number)))
                        order, start = order + 1, tree["turns"][number]["end"]
                if len(rows) >= 5_000:
                    yield _turn_rows(rows)
                    rows = []
            if rows:
                yield _turn_rows(rows)

    return trees.mapInArrow(read, TURN_SCHEMA)


def _turn_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), TURN_FIELDS)], schema=TURN_FIELDS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of whole conversations, to compare what was read back with what was written.

    A conversation's turns pass through one task in order, as a hash needs
    them, but as a stream: none is held longer than its batch.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        state: list[Any] | None = None
        for batch in batches:
            for row in batch.to_pylist():
                if state is None or state[0] != row["conv_id"]:
                    if state:
                        done.append(_finish(state))
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2].update(f"{row['role']}\n{row['text']}\n".encode())
                if row["learned"]:
                    state[3] += len(row["text"])
                    state[4].update(row["text"].encode())
                state[5] += row["formatted_chars"]
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*done), types)], names)
                done = []
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(_finish(state), types)], names)

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn")
            .mapInArrow(digest, schema))


def _finish(state: list[Any]) -> tuple:
    return tuple(v.hexdigest() if hasattr(v, "hexdigest") else v for v in state)


def formatted_conversations(rows: DataFrame, path: str) -> DataFrame:
    """Format conversations, read them back from the tokens and digest them."""
    return conversation_digests(read_turns(stored(build_trees(rows, path), "trees"), path))
