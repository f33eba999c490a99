"""Near-duplicate embeddings, found through a product-quantised index.

Vectors are listed under the nearest of a set of coarse centroids. What is left of a vector after its centroid is
taken away is coded piece by piece, each piece as the number of a codeword. Inside a list, a table of products of one
vector with all codewords gives its approximate cosine to every coded vector by lookups alone. The coding error of a
vector bounds how far that can be off, so only pairs that may reach the threshold are left, and their cosine is computed in full.

Two close vectors may lie on either side of the border between two lists. The one nearer to the border is at most half
their distance away from it: vectors that near to a border also visit the list behind it. In many dimensions hardly any of a
distance points straight at one plane, so the visited strip is made thinner than that, at the risk of a rare miss.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripple.llm.batches import map_batches, record_batch
from ripple.llm.components import connected_components
from ripple.session import materialize

PIECE = 8  # dimensions coded together
CODEWORDS = 256
ROWS_PER_CENTROID = 4096
MAX_CENTROIDS = 4096
SAMPLE_VALUES = 1 << 21  # numbers in the sample of vectors that the index is fitted on
STRIP = 4.0  # width of the visited strip, in standard deviations of the share of a distance that points at a plane
BLOCK_VALUES = 1 << 18  # numbers in a part of a list; the parts of a long list are compared by several tasks
_QUERIES = 512  # rows compared with a whole part at a time
_TASK = ["label", "list", "part", "other_part"]


@dataclass(frozen=True)
class Index:
    """Centroids and codewords; ``parts`` tells into how many parts the long lists of a label are cut."""

    centroids: np.ndarray  # (lists, dims)
    codewords: np.ndarray  # (pieces, codewords, PIECE)
    strip: float
    parts: dict[tuple[object, int], int]


def _gain(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Largest for the nearest centre."""
    return points @ centres.T - (centres**2).sum(1) / 2


def _centres(points: np.ndarray, count: int, rounds: int = 6) -> np.ndarray:
    """Centres of the points by Lloyd's method, which starts from points at even steps."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)]
    for _ in range(rounds):
        home = _gain(points, centres).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, points)
        sizes = np.bincount(home, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def _pieces(vectors: np.ndarray) -> np.ndarray:
    """(pieces, rows, PIECE), filled up with zeros."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % PIECE)))
    return padded.reshape(len(vectors), padded.shape[1] // PIECE, PIECE).transpose(1, 0, 2)


def unit_rows(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors of length one in double precision; short ones are filled up with zeros."""
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < column.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)  # keeps squares in range
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def fit(vectors: np.ndarray, labels: list, rows: int, threshold: float) -> Index:
    """An index for ``rows`` vectors, fitted on some of them."""
    dims = vectors.shape[1]
    centroids = _centres(vectors, min(MAX_CENTROIDS, max(1, rows // ROWS_PER_CENTROID)))
    home = _gain(vectors, centroids).argmax(axis=1)
    codewords = np.stack([np.resize(_centres(p, CODEWORDS), (CODEWORDS, PIECE)) for p in _pieces(vectors - centroids[home])])
    strip = min(1.0, STRIP / math.sqrt(dims)) * math.sqrt(max(0.0, 2 - 2 * threshold)) / 2
    lists: dict[tuple[object, int], int] = {}
    for place in zip(labels, home.tolist()):
        lists[place] = lists.get(place, 0) + 1
    share = rows / len(vectors) / max(64, BLOCK_VALUES // dims)
    return Index(centroids, codewords, strip, {place: math.ceil(n * share) for place, n in lists.items() if n * share > 1})


def _listed(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    """Each vector in its own list and in those behind a near border, once for every two parts that are to be compared."""
    for batch in batches:
        for part in (batch.slice(at, _QUERIES) for at in range(0, batch.num_rows, _QUERIES)):
            unit = unit_rows(part.column("embedding"), index.centroids.shape[1])
            gain = _gain(unit, index.centroids)
            home = gain.argmax(axis=1)
            apart = np.linalg.norm(index.centroids, axis=1) ** 2
            apart = np.sqrt(np.maximum(apart[home][:, None] + apart - 2 * index.centroids[home] @ index.centroids.T, 0))
            near = gain[np.arange(len(gain)), home][:, None] - gain <= index.strip * apart  # distance to the border
            near[np.arange(len(gain)), home] = True
            rows = []
            for row, (label, node) in enumerate(zip(part.column("label").to_pylist(), part.column("node").to_pylist())):
                lists = np.flatnonzero(near[row])
                for place in lists.tolist():
                    parts = index.parts.get((label, place), 1)
                    own = node % parts
                    rows += [(row, place, min(own, other), max(own, other), own, lists.astype(np.int32).tobytes()) for other in range(parts)]
            row, place, first, second, own, lists = zip(*rows)
            taken = part.take(pa.array(row))
            yield record_batch(label=taken.column("label"), list=pa.array(place, pa.int32()), part=first, other_part=second, own_part=own,
                               home=home[list(row)].astype(np.int32), lists=pa.array(lists, pa.binary()),
                               **{c: taken.column(c) for c in ("node", "copies", "embedding")})


def _candidates(unit: np.ndarray, entries: np.ndarray, centroid: np.ndarray, index: Index, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a row and an entry of the list whose cosine may reach the threshold, by table lookups."""
    rest = _pieces(unit[entries] - centroid)
    codes = [_gain(piece, words).argmax(axis=1) for piece, words in zip(rest, index.codewords)]
    error = np.sqrt(sum(((piece - words[code]) ** 2).sum(axis=1) for piece, words, code in zip(rest, index.codewords, codes)))
    enough = threshold - error - 1e-9
    for at in range(0, len(unit), _QUERIES):
        query = unit[at:at + _QUERIES]
        cosine = np.repeat((query @ centroid)[:, None], len(entries), axis=1)
        for piece, words, code in zip(_pieces(query), index.codewords, codes):
            cosine += (piece @ words.T)[:, code]
        one, other = np.nonzero(cosine >= enough)
        yield one + at, entries[other]


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` after the groups of each ``a`` and ``b`` became one; a group is named by its first member."""
    while (group[a] != group[b]).any():
        low = np.minimum(group[a], group[b])
        np.minimum.at(group, group[a], low)
        np.minimum.at(group, group[b], low)
        while (group != group[group]).any():
            group = group[group]
    return group


def _compared(rows: pa.Table, index: Index, threshold: float) -> pa.RecordBatch:
    """Links counted for each vector, and for each group of linked vectors links that hold it together."""
    place, split = rows.column("list")[0].as_py(), rows.column("part")[0] != rows.column("other_part")[0]
    unit = unit_rows(rows.column("embedding").combine_chunks(), index.centroids.shape[1])
    node, copies, home, own = (rows.column(c).to_numpy() for c in ("node", "copies", "home", "own_part"))
    visited = np.zeros((len(node), len(index.centroids)), bool)
    for row, lists in enumerate(rows.column("lists").to_pylist()):
        visited[row, np.frombuffer(lists, np.int32)] = True
    links, group = np.zeros(len(node), np.int64), np.arange(len(node))
    for a, b in _candidates(unit, np.flatnonzero(home == place), index.centroids[place], index, threshold):
        # entries meet in both orders; a visitor and an entry that visits the other's list meet in two lists
        once = np.where(home[a] == place, node[a] < node[b], ~visited[b, home[a]] | (place < home[a]))
        if split:
            once &= own[a] != own[b]
        a, b = a[once], b[once]
        near = np.concatenate([np.einsum("ij,ij->i", unit[a[i:i + 65536]], unit[b[i:i + 65536]]) >= threshold for i in range(0, len(a), 65536)] or [[]]).astype(bool)
        a, b = a[near], b[near]
        links += np.bincount(a, copies[b], len(node)).astype(np.int64) + np.bincount(b, copies[a], len(node)).astype(np.int64)
        group = join_groups(group, a, b)
    found = np.flatnonzero(links)
    return record_batch(node=node[found], links=links[found], other=node[group[found]])


def _links(batches: Iterator[pa.RecordBatch], index: Index, threshold: float) -> Iterator[pa.RecordBatch]:
    held, task = [], None
    for batch in batches:
        start = 0
        for key, rows in groupby(zip(*(batch.column(c).to_pylist() for c in _TASK))):
            if held and key != task:
                yield _compared(pa.Table.from_batches(held), index, threshold)
                held = []
            size = len(list(rows))
            held.append(batch.slice(start, size))
            task, start = key, start + size
    if held:
        yield _compared(pa.Table.from_batches(held), index, threshold)


def _usable(vector: str) -> F.Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def similar_vectors(vectors: DataFrame, threshold: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Two rows link when their labels are equal and the cosine of their vectors, in double precision, is at least
    ``threshold``. ``n_links`` counts the other rows linked to a row, ``component_id`` is the smallest id that links lead to, and ``kept``
    marks the row that bears it. No pair below the threshold ever links; of those above it, the index may miss a few that lie astride
    the border of two lists.

    Rows without a label, and vectors that are null, empty, zero or hold null or non-finite numbers link with nothing. Shorter vectors count as
    filled up with zeros. Equal vectors are indexed once, with their number. Repeated rows link with each other; rows
    without an id take part, and have the component of the ids they lead to. No rows give no rows; other columns are ignored.
    """
    usable = _usable("embedding") & F.col("label").isNotNull()
    # two hashes stand for a vector where rows are matched again with its result
    marks = {"usable": usable, "mark": F.xxhash64("embedding"), "mark_2": F.xxhash64(F.lit(1), "embedding")}
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("embedding"), F.col(label).alias("label"))
    marked = rows.withColumns(marks).select("id", "label", "mark", "mark_2", "usable")
    nodes = materialize(rows.where(usable).groupBy("label", "embedding").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("smallest")).select(
        F.monotonically_increasing_id().alias("node"), "*"), "vectors")
    total = nodes.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("embedding")).alias("dims")).first()
    single = marked.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if not total.rows:
        return single
    sample = nodes.orderBy(F.xxhash64("embedding", "label"), "node").limit(max(1, SAMPLE_VALUES // total.dims)).select("label", "embedding").toArrow()
    index = fit(unit_rows(sample.column("embedding").combine_chunks(), total.dims), sample.column("label").to_pylist(), total.rows, threshold)
    shared = vectors.sparkSession.sparkContext.broadcast(index)
    kept_types = {f.name: f.dataType for f in nodes.schema.fields}
    listed = T.StructType([T.StructField("label", kept_types["label"])] + T.StructType.fromDDL(
        "list int, part long, other_part long, own_part long, home int, lists binary, node long, copies long").fields
        + [T.StructField("embedding", kept_types["embedding"])])
    tasks = map_batches(nodes, lambda b: _listed(b, shared.value), listed).repartition(*_TASK).sortWithinPartitions(*_TASK)
    links = materialize(map_batches(tasks, lambda b: _links(b, shared.value, threshold), "node long, links long, other long"), "vector-links")
    components = connected_components(links, "node", "other")
    counted = nodes.select("node", "label", "copies", "smallest", marks["mark"].alias("mark"), marks["mark_2"].alias("mark_2")).join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = counted.groupBy("component").agg(F.min("smallest").alias("component_id"))
    result = counted.join(smallest, "component").select(
        "label", "mark", "mark_2", F.lit(True).alias("usable"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "component_id")
    found = marked.join(result, ["label", "mark", "mark_2", "usable"], "left")
    component = F.when(F.col("usable") & F.col("links").isNotNull(), F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings of the same label."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
