"""Packing tokenized documents into fixed windows with hardly any padding.

Documents are cut at the window size first: every full stretch is a window by itself. The rests are
gathered in groups, and multiway Karmarkar-Karp differencing spreads each group over windows: it
repeatedly takes the two partial partitions with the largest imbalance and joins them the opposite
way round, the fullest part of one with the emptiest of the other. If the fullest window exceeds the
capacity, the group gets one window more and is spread anew. The windows come out nearly equal, and
the little room left in each is filled with slices of the next documents.
"""

from __future__ import annotations

import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tokens import PieceEncoder, read_tokenizer
from larder.sources.tables import read_table


def spread(sizes: list[int], parts: int) -> list[tuple[int, list[int]]]:
    """Divide items over ``parts`` sets of nearly equal total size by multiway differencing.

    Returns (total, item positions) per set, the largest total first. Empty sets are included.
    """
    empty = (0, None)
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    count = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        a, b = a + [empty] * (parts - len(a)), b + [empty] * (parts - len(b))
        merged = [(x + y, (p, q)) for (x, p), (y, q) in zip(a, reversed(b))]
        merged.sort(key=lambda part: -part[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], count, merged))
        count += 1
    result = heap[0][2] if heap else []
    return [(total, _leaves(tree)) for total, tree in result + [empty] * (parts - len(result))]


def _leaves(tree) -> list[int]:
    found, stack = [], [tree]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack.extend(node)
        elif node is not None:
            found.append(node)
    return sorted(found)


class Packer:
    """Packs pieces (document, start, length) that arrive one document at a time.

    ``add`` and ``finish`` return finished windows, each a list of pieces that fill it in order.
    """

    def __init__(self, capacity: int, group: int):
        self.capacity, self.group = capacity, group
        self.waiting: list[tuple[int, int, int]] = []
        self.tokens = 0

    def add(self, doc: int, length: int) -> list[list[tuple[int, int, int]]]:
        full = length - length % self.capacity
        windows = [[(doc, start, self.capacity)] for start in range(0, full, self.capacity)]
        if length > full:
            self.waiting.append((doc, full, length - full))
            self.tokens += length - full
        if self.tokens >= 1.2 * self.group * self.capacity:
            windows += self._pack(self.group)
        return windows

    def finish(self) -> list[list[tuple[int, int, int]]]:
        windows = self._pack(int(self.tokens / self.capacity / 1.1)) if self.tokens > 2 * self.capacity else []
        rest: list[tuple[int, int, int]] = []
        room = self.capacity
        for piece in self.waiting:
            while piece:
                taken, piece = _cut(piece, room)
                rest.append(taken)
                room -= taken[2]
                if not room:
                    windows.append(rest)
                    rest, room = [], self.capacity
        self.waiting, self.tokens = [], 0
        return windows + [rest] * bool(rest)

    def _pack(self, count: int) -> list[list[tuple[int, int, int]]]:
        """Spread about 94% of ``count`` windows' worth of pieces; fill the room from the others."""
        used = size = 0
        while used < len(self.waiting) and size + self.waiting[used][2] <= 0.94 * count * self.capacity:
            size += self.waiting[used][2]
            used += 1
        chosen, fill = self.waiting[:used], self.waiting[used:][::-1]
        parts = spread([p[2] for p in chosen], count)
        while parts and parts[0][0] > self.capacity:
            count += 1
            parts = spread([p[2] for p in chosen], count)
        windows = []
        for total, members in parts:
            window = [chosen[i] for i in members]
            while total < self.capacity and fill:
                taken, rest = _cut(fill.pop(), self.capacity - total)
                window.append(taken)
                total += taken[2]
                if rest:
                    fill.append(rest)
            windows.append(window)
        self.waiting = fill[::-1]
        self.tokens = sum(p[2] for p in self.waiting)
        return [w for w in windows if w]


def _cut(piece: tuple[int, int, int], room: int):
    """The part of a piece that fits into ``room``, and what is left of it (or None)."""
    doc, start, length = piece
    if length <= room:
        return piece, None
    return (doc, start, room), (doc, start + room, length - room)


_PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    definition: str,
    capacity: int = 1024,
    end_id: int = 0,
    group: int = 32,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, end each with ``end_id``, and pack them into windows of ``capacity`` ids.

    Returns one row per piece: ``id_col``; ``start``, the ids of its document before it; ``length``;
    ``ids``, little-endian unsigned 32-bit integers; ``doc_tokens``, all ids of the document; the
    piece's ``sequence_id`` and its ``offset`` there. Each id lies in exactly one piece. Only the
    last window of each input partition can be short.

    Null and empty texts are the single id ``end_id``. Repeated rows are packed like any others, null
    ids stay null, other columns play no part and an empty table gives no pieces. Windows are filled
    from one partition, so nothing is shuffled and a task holds about 1.2 ``group`` windows of ids
    beside the Arrow batch it reads. Sequence ids are unique across the result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.uint32(end_id).astype("<u4").tobytes()

    def pack(batches):
        encoder = PieceEncoder(definition)
        packer = Packer(capacity, group)
        sequence = TaskContext.get().partitionId() << 33
        held: dict[int, tuple] = {}  # documents with ids that wait for a window
        count = 0

        def rows(windows):
            nonlocal sequence
            columns = ([], [], [], [], [], [], [])
            for window in windows:
                offset = 0
                for doc, start, length in window:
                    key, ids = held[doc]
                    row = (key, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence, offset)
                    for column, value in zip(columns, row):
                        column.append(value)
                    offset += length
                sequence += 1
            kinds = (schema[0].type, *(pa.binary() if i == 2 else pa.int64() for i in range(6)))
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=_NAMES)

        schema = None
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            schema = batch.schema
            keys, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            windows = []
            for key, ids in zip(keys, encoder(texts)):
                held[count] = (key, ids + end)
                windows += packer.add(count, len(held[count][1]) // 4)
                count += 1
                if len(windows) >= 2000:
                    yield rows(windows)
                    windows = []
                    waiting = {p[0] for p in packer.waiting}
                    held = {doc: held[doc] for doc in waiting}
            yield rows(windows)
            waiting = {p[0] for p in packer.waiting}
            held = {doc: held[doc] for doc in waiting}
        if schema is not None:
            yield rows(packer.finish())

    packed = docs.select(id_col, text_col).mapInArrow(pack, f"id {id_type}, {_PIECES}")
    return packed.withColumnRenamed("id", id_col)


_NAMES = ["id", *(column.split()[0] for column in _PIECES.split(", "))]


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens, with a checksum of each piece's ids."""
    return piece_checksums(pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer(tokenizer_path)))


def default_tokenizer(tokenizer_path: str | None = None) -> str:
    return read_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the ids of packed pieces by their CRC-32."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
