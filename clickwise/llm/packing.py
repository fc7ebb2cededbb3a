"""Pack tokenised documents into training sequences of near-equal length by multiway differencing.

Full windows of a document are sequences of their own. What remains of the documents is cut into
smaller pieces and dealt to windows by Karmarkar-Karp differencing: partial partitions are merged two
at a time, the fullest window of one with the emptiest of the other, always the two most uneven
first. If a window exceeds the capacity, the partition is made again with one window more.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clickwise.llm.arrays import slices
from clickwise.llm.bpe import read_definition, vocabulary

#: Windows that are balanced together, and how full they are on average before differencing.
WINDOWS, FILL = 64, 0.995
#: The largest piece of a document's remainder, as a part of the capacity.
PARTS = 6

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal item numbers to windows so that the sums of their sizes are nearly equal."""
    order = 0
    heap: list[tuple[int, int, list[tuple[int, tuple | None]]]] = []
    for item, size in enumerate(sizes):
        heap.append((-size, order := order + 1, [(size, (None, item))] + [(0, None)] * (windows - 1)))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        merged = [(x + y, p and q and (p, q) or p or q) for (x, p), (y, q) in zip(a, reversed(b), strict=True)]
        merged.sort(key=lambda window: -window[0])
        least = merged[-1][0]
        merged = [(x - least, p) for x, p in merged] if least else merged
        heapq.heappush(heap, (-merged[0][0], order := order + 1, merged))
    dealt = []
    for _, tree in heap[0][2] if heap else []:
        items, left = [], [tree] if tree else []
        while left:
            a, b = left.pop()
            if a is None:
                items.append(b)
            else:
                left += [b, a]
        dealt.append(items)
    return dealt


def balanced(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows of at most `capacity`, as few as differencing can fill."""
    windows = -(-sum(sizes) // capacity)
    while True:
        dealt = differencing(sizes, windows)
        if all(sum(sizes[i] for i in items) <= capacity for items in dealt):
            return dealt
        windows += 1


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack the token ids of all documents, each followed by `end_id`, into sequences.

    Returns a row per piece: doc_id, start (the document's ids before it), length, ids_crc32 (of its
    ids as little-endian unsigned 32-bit numbers), doc_tokens (with the end id), sequence_id and
    offset in the sequence. A null or empty text is its end id alone. Repeated rows are packed each
    on its own; other columns are ignored. Packing goes on within each task, without a shuffle, and
    holds the pieces of `WINDOWS` windows at a time.
    """
    definition = read_definition(tokenizer_file)
    largest = -(-capacity // PARTS)
    enough = int(WINDOWS * capacity * FILL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(definition)
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple[int, int, int, int, int]] = []
        held = 0
        rows: list[tuple[int, ...]] = []

        def deal(pieces: list[tuple[int, int, int, int, int]]) -> None:
            nonlocal sequence
            for items in balanced([p[2] for p in pieces], capacity):
                offset = 0
                for i in sorted(items):
                    rows.append((*pieces[i], sequence, offset))
                    offset += pieces[i][2]
                sequence += bool(items)

        def table() -> pa.RecordBatch:
            columns = np.array(rows, np.int64).reshape(-1, 7).T
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in SCHEMA.split(", ")])

        for batch in slices(batches, 1):
            for doc, ids in zip(batch.column(0).to_pylist(), bpe.encode([t or "" for t in batch.column(1).to_pylist()]), strict=True):
                ids = np.append(ids, np.int32(end_id)).astype("<u4")
                whole = len(ids) - len(ids) % capacity
                cuts = [*range(0, whole, capacity)]
                rest = len(ids) - whole
                if rest:
                    parts = -(-rest // largest)
                    cuts += [whole + rest * k // parts for k in range(parts)]
                for a, b in zip(cuts, [*cuts[1:], len(ids)], strict=True):
                    piece = (doc, a, b - a, zlib.crc32(ids[a:b].tobytes()), len(ids))
                    if b - a == capacity:
                        rows.append((*piece, sequence, 0))
                        sequence += 1
                        continue
                    if held + b - a > enough:
                        deal(waiting)
                        waiting, held = [], 0
                    waiting.append(piece)
                    held += b - a
            yield table()
        deal(waiting)
        yield table()

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
