"""Removal of long word sequences that occur more than once in a collection.

A window is ``size`` consecutive words of one document. Most windows occur once, so a count-min
sketch rules them out first. Each window is represented by its anchor, the smallest hash among its
sub-windows of half the length: equal windows have equal anchors, so an anchor occurs at least as
often as any window it stands for, and one window in nine words needs a cell of its own. Every
partition counts its anchors, the partitions' counts are merged, and only windows whose anchor may
occur twice go on to be grouped exactly by a 128-bit hash of their words. A sketch that is too small
for a collection lets more windows through; it never loses one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.batches import add_columns, documents, hash_words, key_runs, map_batches, raw_texts, record_batch, text_bytes

SLICE_BITS = 20
# texts whose words are held in memory at once; a word takes about 150 bytes there
TEXT_BYTES = 1 << 21
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_BLANKS = re.compile(rb"([ \t-\r]+)")


def window_hashes(words: np.ndarray, size: int, base: np.uint64) -> np.ndarray:
    """Polynomial hash of every ``size`` consecutive word hashes, built from windows of doubling length."""
    out, length = None, 0
    part, part_length, factor = words, 1, base
    while size:
        if size & 1:
            n = len(words) - length - part_length + 1
            out = part if out is None else out[:n] * factor + part[length:length + n]
            length += part_length
        size >>= 1
        if size:
            part = part[:-part_length] * factor + part[part_length:]
            part_length, factor = 2 * part_length, np.uint64(int(factor) ** 2 % 2**64)
    return out


def sliding(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values, done = extreme(values[:-done], values[done:]), 2 * done
    return extreme(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


class Windows:
    """All windows of a batch of texts: their documents, positions and anchors."""

    def __init__(self, texts: list[bytes], size: int):
        words = [t.split() for t in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        self.size, half = size, (size + 1) // 2
        self.any = counts.sum() >= size
        if not self.any:
            return
        self.words = hash_words([w for text in words for w in text])
        owner = np.repeat(np.arange(len(words)), counts)
        self.valid = owner[:len(owner) - size + 1] == owner[size - 1:]
        self.document = owner[:len(self.valid)]
        self.at = np.arange(len(self.valid)) - (np.cumsum(counts) - counts)[self.document]
        self.parts = window_hashes(self.words, half, _BASES[0])
        self.anchors = np.where(self.valid, sliding(np.minimum, self.parts, size - half + 1), np.uint64(0))

    def anchor_occurrences(self) -> np.ndarray:
        """The hash of every sub-window that is the anchor of some window, once per position."""
        reach = self.size - (self.size + 1) // 2
        edge = np.zeros(reach, np.uint64)
        highest = sliding(np.maximum, np.concatenate([edge, self.anchors, edge]), reach + 1)
        return self.parts[(highest == self.parts) & (highest > 0)]


def _windows(texts: pa.Array, size: int) -> Iterator[tuple[int, Windows]]:
    """The windows of a few texts at a time, with the position of the first of these texts."""
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // TEXT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        windows = Windows(texts[start:end].to_pylist(), size)
        if windows.any:
            yield start, windows


def _cells(anchors: np.ndarray, base: np.uint64, bits: int) -> np.ndarray:
    return ((anchors * base) >> np.uint64(64 - bits)).astype(np.int64)


def _partition_sketch(batches: Iterator[pa.RecordBatch], size: int, bits: int) -> Iterator[pa.RecordBatch]:
    """The partition's cells per slice of the sketch: those hit, and those hit more than once."""
    found = [windows.anchor_occurrences() for batch in batches for _, windows in _windows(batch.column(0), size)]
    if not found:
        return
    for row, base in enumerate(_BASES):
        cells, times = np.unique(_cells(np.concatenate(found), base, bits), return_counts=True)
        slices = cells >> SLICE_BITS
        cuts = np.flatnonzero(np.diff(slices)) + 1
        for own, n in zip(np.split(cells, cuts), np.split(times, cuts)):
            if len(own):
                inner = (own & ((1 << SLICE_BITS) - 1)).astype("<u4")
                yield record_batch(slice=pa.array([(row << (bits - SLICE_BITS)) + int(own[0] >> SLICE_BITS)], pa.int32()),
                                   hit=pa.array([inner.tobytes()]), again=pa.array([inner[n > 1].tobytes()]))


def _merged_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, hit, again in zip(*(c.to_pylist() for c in batch.columns)):
            count = counts.setdefault(number, np.zeros(1 << SLICE_BITS, np.uint8))
            hit = np.frombuffer(hit, "<u4")
            count[hit] = np.minimum(count[hit] + 1, 2)
            count[np.frombuffer(again, "<u4")] = 2
    for number, count in counts.items():
        yield record_batch(slice=pa.array([number], pa.int32()), repeated=pa.array([np.packbits(count > 1).tobytes()]))


def repeated_anchors(texts: DataFrame, size: int, bits: int) -> np.ndarray:
    """Merged sketch as bits: cells that anchors hit at least twice. Its size is fixed by ``bits``."""
    partial = map_batches(texts, lambda b: _partition_sketch(b, size, bits), "slice int, hit binary, again binary")
    merged = map_batches(partial.repartition("slice"), _merged_slices, "slice int, repeated binary")
    sketch = np.zeros((2 << (bits - SLICE_BITS), 1 << (SLICE_BITS - 3)), np.uint8)
    for number, repeated in merged.collect():
        sketch[number] = np.frombuffer(repeated, np.uint8)
    return sketch.reshape(2, -1)


def _candidates(batches: Iterator[pa.RecordBatch], size: int, bits: int, sketch) -> Iterator[pa.RecordBatch]:
    """Windows that may be repeated, each distinct one once per batch; those repeated inside the batch are settled."""
    for batch in batches:
        found = []
        for start, windows in _windows(batch.column(1), size):
            chosen = np.flatnonzero(windows.valid)
            for row, base in zip(sketch.value, _BASES):
                cells = _cells(windows.anchors[chosen], base, bits)
                chosen = chosen[(row[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1]
            if len(chosen):
                hashes = [window_hashes(windows.words, size, base)[chosen] for base in _BASES]
                found.append((*hashes, windows.document[chosen] + start, windows.at[chosen].astype(np.int32)))
        if found:
            yield from _grouped(batch.column(0).to_numpy(), *map(np.concatenate, zip(*found)))


def _grouped(keys: np.ndarray, first: np.ndarray, second: np.ndarray, document: np.ndarray, at: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = np.lexsort((second, first))
    first, second, document, at = first[order], second[order], document[order], at[order]
    new = np.concatenate([[True], (np.diff(first) != 0) | (np.diff(second) != 0)])
    alone = new & np.concatenate([new[1:], [True]])

    def rows(chosen: np.ndarray, settled: bool) -> pa.RecordBatch:
        return record_batch(first=first[chosen].view(np.int64), second=second[chosen].view(np.int64), document=keys[document[chosen]],
                            at=at[chosen], settled=np.full(int(chosen.sum()), settled))

    yield rows(new, False)
    yield rows(~alone, True)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose window some other row has too, and all settled rows."""
    for block in key_runs(batches, "first"):
        settled = block["settled"].astype(bool)
        asked = {n: a[~settled] for n, a in block.items()}
        same = (np.diff(asked["first"]) == 0) & (np.diff(asked["second"]) == 0)
        shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        yield record_batch(document=np.concatenate([block["document"][settled], asked["document"][shared[:len(asked["at"])]]]),
                           at=np.concatenate([block["at"][settled], asked["at"][shared[:len(asked["at"])]]]))


def without_words(text: bytes, removed: np.ndarray) -> bytes:
    """The text without the marked words and the blanks after them; other blanks stay."""
    parts = _BLANKS.split(text)
    if not parts[0]:
        lead, parts = parts[1] if len(parts) > 1 else b"", parts[2:]
    else:
        lead = b""
    return lead + b"".join(word + blank for word, blank, gone in zip(parts[::2], [*parts[1::2], b""], removed) if not gone)


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 35, sketch_bits: int = 26) -> DataFrame:
    """``docs`` with every word removed that lies in a repeated window, plus ``n_words`` and ``n_removed``.

    All copies of a repeated window go, also inside one document. Windows are judged on the input, so
    the result does not depend on any order. Null texts stay null and count no words; texts shorter
    than a window are never changed. Repeated rows are copies of each other. Columns named
    ``n_words`` or ``n_removed`` are replaced. ``sketch_bits`` sets the memory of the prefilter
    (two rows of ``2 ** sketch_bits`` bits); it changes speed, not results.
    """
    if size < 2:
        raise ValueError("a window has at least two words")
    spark = docs.sparkSession
    docs = docs.withColumn("_document", F.xxhash64(F.col(key), F.col(text)))
    raw = docs.select("_document", text_bytes(text).alias("text"))
    sketch = spark.sparkContext.broadcast(repeated_anchors(raw.select("text"), size, sketch_bits))
    asked = map_batches(raw, lambda b: _candidates(b, size, sketch_bits, sketch),
                        "first long, second long, document long, at int, settled boolean")
    repeated = map_batches(asked.repartition("first").sortWithinPartitions("first", "second"), _repeated, "document long, at int")
    covers = repeated.groupBy(F.col("document").alias("_document")).agg(F.collect_list("at").alias("_starts"))

    def remove(batch: pa.RecordBatch) -> dict:
        left, words, gone = [], [], []
        for raw_text, starts in zip(raw_texts(batch, text), batch.column("_starts")):
            count = len(raw_text.split())
            removed = np.zeros(count + 1, np.int64)
            if starts.is_valid:
                at = np.unique(starts.values.to_numpy())
                removed[at] += 1
                removed[at + size] -= 1
                marked = np.cumsum(removed[:-1]) > 0
                raw_text = without_words(raw_text, marked)
                gone.append(int(marked.sum()))
            else:
                gone.append(0)
            left.append(raw_text)
            words.append(count)
        valid = batch.column(text).is_valid().to_numpy(zero_copy_only=False)
        left = pa.array(left, pa.binary(), mask=~valid).cast(pa.string())
        return {text: left, "n_words": pa.array(words, pa.int64()), "n_removed": pa.array(gone, pa.int64())}

    joined = docs.join(covers, "_document", "left")
    return add_columns(joined, remove, f"`{text}` string, n_words long, n_removed long").select(
        *[c for c in docs.columns if c not in ("_document", "n_words", "n_removed")], "n_words", "n_removed")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages leave of every document, as a digest of the kept words."""
    left = remove_repeated_passages(documents(spark, folder))
    kept = F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(kept), 256).alias("kept_sha256"))
