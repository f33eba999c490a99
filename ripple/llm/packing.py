"""Packing of token sequences of any length into as few training sequences as possible.

Only lengths matter for packing, and there are at most ``capacity`` of them, so the plan is made from
how many pieces have each length, a table of fixed size. Reduction by dominance fixes sequences that some
best packing must contain; what remains is packed best fit, longest first. Pieces of one
length are interchangeable: each takes the place that its rank among them has in the plan.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.llm.batches import add_columns, documents, map_batches, raw_texts, record_batch
from ripple.llm.byte_pairs import read_ranks, vocabulary_file
from ripple.llm.pretokens import PATTERN, PieceMemo
from ripple.session import materialize

CAPACITY = 2048
BUCKETS = 64
# the library encodes new pieces fast, and what is remembered stays in a worker's memory after its task
MEMO_PIECES = 100_000
# texts whose ids are held at once
TEXTS = 1000
Group = tuple[tuple[int, ...], int]


def dominating_sets(stock: dict[int, int], capacity: int) -> list[Group]:
    """Take sequences out of ``stock`` that dominate every other way to place their longest piece.

    That holds for a piece that no other fits beside, for two that fill a sequence exactly, and,
    where no two more pieces fit, for the longest partner. Repeats until nothing more is fixed.
    """
    fixed: list[Group] = []

    def take(lengths: tuple[int, ...], copies: int) -> None:
        fixed.append((lengths, copies))
        for length in lengths:
            stock[length] -= copies
            if not stock[length]:
                del stock[length]

    changed = True
    while changed:
        changed = False
        for length in sorted(stock, reverse=True):
            while stock.get(length):
                room = capacity - length
                others = sorted(k for k in stock if k != length or stock[k] > 1)
                partner = bisect.bisect_right(others, room) - 1
                if partner < 0:
                    take((length,), stock[length] if length > room else 1)
                elif others[partner] == room or 2 * others[0] > room and (len(others) == 1 or others[0] + others[1] > room):
                    other = others[partner]
                    take((length, other), stock[length] // 2 if other == length else min(stock[length], stock[other]))
                else:
                    break
                changed = True
    return fixed


def best_fit(stock: dict[int, int], capacity: int) -> list[Group]:
    """Longest first, each into the fullest sequence that has room; equal sequences are handled together."""
    open_by_room: dict[int, list[Group]] = {}
    rooms: list[int] = []

    def put(lengths: tuple[int, ...], copies: int) -> None:
        room = capacity - sum(lengths)
        if room not in open_by_room:
            open_by_room[room] = []
            bisect.insort(rooms, room)
        open_by_room[room].append((lengths, copies))

    for length in sorted(stock, reverse=True):
        left = stock[length]
        while left and (at := bisect.bisect_left(rooms, length)) < len(rooms):
            room = rooms[at]
            lengths, copies = open_by_room[room].pop()
            each = min(room // length, left)
            filled = min(copies, left // each)
            if copies > filled:
                open_by_room[room].append((lengths, copies - filled))
            if not open_by_room[room]:
                del open_by_room[room], rooms[at]
            put((*lengths, *(length,) * each), filled)
            left -= each * filled
        if left:
            each = capacity // length
            if left // each:
                put((length,) * each, left // each)
            if left % each:
                put((length,) * (left % each), 1)
    return [group for groups in open_by_room.values() for group in groups]


def packing_plan(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """For each length, rows of (first rank, first sequence, offset), by rank."""
    stock = {length: n for length, n in counts.items() if n}
    groups = dominating_sets(stock, capacity)
    groups += best_fit(stock, capacity)
    places: dict[int, list[tuple[int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for lengths, copies in groups:
        offset = 0
        for length in lengths:
            places.setdefault(length, []).append((ranks.get(length, 0), sequence, offset))
            ranks[length] = ranks.get(length, 0) + copies
            offset += length
        sequence += copies
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pack(pieces: DataFrame, order: list[str], length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence exceeds ``capacity`` or has a gap.

    ``order`` names columns that tell pieces apart; equal rows may swap places. Lengths run from 1 to
    ``capacity``. Columns named ``sequence_id`` or ``offset`` are replaced; no pieces give no rows.
    """
    pieces = materialize(pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(BUCKETS)).cast("int")), "pieces")
    counts = sorted((r[0], r[1], r[2]) for r in pieces.groupBy(length, "_bucket").count().collect())
    totals: dict[int, int] = {}
    before: dict[tuple[int, int], int] = {}
    for size, bucket, n in counts:
        if not 1 <= size <= capacity:
            raise ValueError(f"a piece of length {size} does not fit a sequence of {capacity}")
        before[size, bucket] = totals.get(size, 0)
        totals[size] = totals.get(size, 0) + n
    shared = pieces.sparkSession.sparkContext.broadcast((before, packing_plan(totals, capacity)))

    def place(batch: pa.RecordBatch) -> dict:
        first, plan = shared.value
        sizes, buckets, ranks = (batch.column(c).to_pylist() for c in (length, "_bucket", "_rank"))
        found = np.zeros((len(sizes), 2), np.int64)
        for n, (size, bucket, rank) in enumerate(zip(sizes, buckets, ranks)):
            places = plan[size]
            rank += first[size, bucket] - 1
            start, sequence, offset = places[np.searchsorted(places[:, 0], rank, "right") - 1]
            found[n] = sequence + rank - start, offset
        return {"sequence_id": pa.array(found[:, 0]), "offset": pa.array(found[:, 1])}

    ranked = pieces.withColumn("_rank", F.row_number().over(Window.partitionBy(length, "_bucket").orderBy(*order)))
    return add_columns(ranked, place, "sequence_id long, offset long").drop("_bucket", "_rank")


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> PieceMemo:
    import tiktoken

    library = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=read_ranks(vocabulary), special_tokens={})
    return PieceMemo(lambda pieces: (np.array(library.encode_ordinary(p), "<u4").tobytes() for p in pieces), MEMO_PIECES)


def token_pieces(docs: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Token ids of each text and a closing ``end_id``, cut into pieces of at most ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``, ids as little-endian unsigned 32-bit numbers. Only the
    first piece of a text may be shorter than ``capacity``. Null texts count as empty: the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _encoder(shared.value)
        for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS)):
            rows, number, start, length, ids = [], [], [], [], []
            for row, raw in enumerate(raw_texts(batch, text)):
                data = memo.ids(raw.decode("utf-8", "replace")) + end
                n = len(data) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row), number.append(piece), start.append(a), length.append(b - a), ids.append(data[4 * a:4 * b])
            yield record_batch(doc_id=batch.column(key).take(pa.array(rows, pa.int64())), piece=pa.array(number, pa.int32()), start=pa.array(start, pa.int64()),
                               length=pa.array(length, pa.int64()), ids=pa.array(ids, pa.binary()))

    return map_batches(docs.select(F.col(key).cast("long").alias(key), text), cut, "doc_id long, piece int, start long, length long, ids binary")


def packed_documents(spark: SparkSession, folder: str, vocabulary: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """The place of every document's tokens in packed sequences of 2048."""
    pieces = token_pieces(documents(spark, folder), vocabulary_file(vocabulary))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), ["doc_id", "piece", "ids_crc32"])
