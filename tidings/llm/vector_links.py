"""Near-duplicate embeddings: inverted lists, product quantisation and exact cosine.

Vectors are scaled to length one and belong to the list of their nearest coarse centre,
where they are stored as codes of their residual, one per group of dimensions. A vector
searches its own list and every list whose border runs within ``margin`` of it. There its
distance to a stored vector is added up from lookup tables; the stored vector's own coding
error bounds how far that can be off, so no true neighbour is passed over at this step. What
remains is compared by cosine in double precision. Of two linked vectors in different lists,
at least one lies within half the linking distance of the border between them. If only one
searches the other's list, the link counts for both there.

Centres and codes are fitted on a bounded sample (``fit_rows``), apart for each length of
vectors; every vector is indexed. A length too rare for the sample has a single list.
Lists are dealt in blocks to tasks, so a long list is no single task, and equal vectors are
searched once. A task gives back counts and a spanning star of its links, not pairs.

Defined cases: vectors that are null, all zero or hold a null or non-finite component, and
rows without a label or an id, link with nothing. Vectors link only with those of their own
length. Further columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.links import components
from tidings.llm.tables import stored

_PAIRS_AT_A_TIME = 1 << 16


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def _centres(points: np.ndarray, k: int, rng: np.random.Generator, turns: int = 12) -> np.ndarray:
    """k-means centres; a centre that loses all its points stays where it was."""
    centres = points[rng.permutation(len(points))[:k]].copy()
    for _ in range(turns):
        nearest = _squared(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


class VectorIndex:
    """Coarse centres and residual codebooks, fitted on unit vectors."""

    def __init__(self, sample: np.ndarray, n_lists: int, parts: int = 8, codes: int = 64):
        rng = np.random.default_rng(17)
        self.centres = _centres(sample, n_lists, rng)
        residuals = sample - self.centres[_squared(sample, self.centres).argmin(axis=1)]
        self.splits = np.array_split(np.arange(sample.shape[1]), min(parts, sample.shape[1]))
        self.books = [_centres(residuals[:, s], codes, rng) for s in self.splits]

    def lists(self, vectors: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
        """The own list of each vector, and a mask of the lists whose border is within the margin."""
        d = _squared(vectors, self.centres)
        own = d.argmin(axis=1)
        apart = np.sqrt(_squared(self.centres, self.centres))[own]
        return own, d - d.min(axis=1, keepdims=True) <= 2 * margin * apart + 1e-9

    def encode(self, vectors: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors stored in one list, and how far each lies from what its codes stand for."""
        residual = vectors - self.centres[at]
        codes = np.stack([_squared(residual[:, s], b).argmin(1) for s, b in zip(self.splits, self.books)])
        known = np.concatenate([b[c] for b, c in zip(self.books, codes)], axis=1)
        return codes, np.sqrt(((residual[:, np.concatenate(self.splits)] - known) ** 2).sum(axis=1))

    def distances(self, queries: np.ndarray, codes: np.ndarray, at: int) -> np.ndarray:
        """Distances of exact queries to coded vectors, summed from one table for each part."""
        residual = queries - self.centres[at]
        total = np.zeros((len(queries), codes.shape[1]))
        for s, book, code in zip(self.splits, self.books, codes):
            total += _squared(residual[:, s], book)[:, code]
        return np.sqrt(total)


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _by_length(rows: pa.RecordBatch):
    """Yield each length of vectors and the rows that have it."""
    lengths = rows.column("vector").value_lengths().to_numpy()
    for length in np.unique(lengths):
        yield int(length), rows.filter(pa.array(lengths == length))


def _fitted(vectors: DataFrame, total: int, fit_rows: int) -> dict[int, VectorIndex]:
    """An index for each length of vectors in the sample."""
    rows = vectors.orderBy(F.xxhash64("vector"), "first").limit(fit_rows).select("vector").toArrow()
    out = {}
    for length, own in _by_length(rows.combine_chunks().to_batches()[0]):
        sample = _unit(_matrix(own.column("vector")))
        lists = np.sqrt(total * len(sample) / len(rows)) / 4
        out[length] = VectorIndex(sample, int(np.clip(lists, 1, min(2048, len(sample)))))
    return out


def _index_for(fitted: dict[int, VectorIndex], length: int) -> VectorIndex:
    return fitted.get(length) or VectorIndex(np.zeros((1, length)), 1)


def _star(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of n nodes reaches over the links a-b."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _reach(cosine: float) -> float:
    """How far apart unit vectors of that cosine are, with room for rounding."""
    return float(np.sqrt(2 - 2 * cosine)) + 1e-6


def _searcher(fitted, cosine: float):
    reach = _reach(cosine)

    def search(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        at = key[2].as_py()
        stored_rows = rows.column("stored").to_numpy()
        ids, copies = rows.column("first").to_numpy(), rows.column("copies").to_numpy()
        vectors = _unit(_matrix(rows.column("vector")))
        index = _index_for(fitted.value, vectors.shape[1])
        home, lists = rows.column("home").to_numpy(), rows.column("searched").combine_chunks()
        searches = np.zeros((len(ids), len(index.centres)), bool)
        searches[np.repeat(np.arange(len(ids)), lists.value_lengths().fill_null(0)), lists.flatten()] = True
        q, x = np.flatnonzero(~stored_rows), np.flatnonzero(stored_rows)
        counts, left, right = np.zeros(len(ids), np.int64), [], []
        if len(q) and len(x):
            codes, error = index.encode(vectors[x], at)
            step = max(1, _PAIRS_AT_A_TIME // len(x))
            for start in range(0, len(q), step):
                part = q[start: start + step]
                i, j = np.nonzero(index.distances(vectors[part], codes, at) <= reach + error)
                i, j = part[i], x[j]
                near = (np.einsum("ij,ij->i", vectors[i], vectors[j]) >= cosine) & (ids[i] != ids[j])
                i, j = i[near], j[near]
                np.add.at(counts, i, copies[j])
                one_way = ~searches[j, home[i]]
                np.add.at(counts, j[one_way], copies[i[one_way]])
                left.append(i)
                right.append(j)
        names, node = np.unique(ids, return_inverse=True)
        a, b = (node[np.concatenate([*side, np.zeros(0, np.int64)]).astype(np.int64)] for side in (left, right))
        root = names[_star(a, b, len(names))[node]]
        keep = (counts > 0) | (root != ids)
        return pa.table({"first": ids[keep], "n": counts[keep], "root": root[keep]})

    return search


def linked_vectors(embeddings: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   cosine: float = 0.98, margin: float | None = None, fit_rows: int = 20_000, block: int = 2048) -> DataFrame:
    """Return (vec_id, n_links, component_id) per row of the table, ids being whole numbers.

    ``margin`` is a distance between unit vectors. From half the linking distance on, which is
    the default (0.1 at a cosine of 0.98), every link is found and counts for both its vectors.
    """
    margin = _reach(cosine) / 2 if margin is None else margin
    named = embeddings.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    sound = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.expr(
        "exists(vector, x -> x != 0) and forall(vector, x -> x is not null and abs(x) < double('infinity'))"))
    unique = stored(sound.groupBy("label", "vector").agg(
        F.min("id").alias("first"), F.count_distinct("id").alias("copies")), "vectors")
    total = unique.count()
    if total:
        fitted = embeddings.sparkSession.sparkContext.broadcast(_fitted(unique, total, fit_rows))
        links = _links(unique, fitted, cosine, margin, block)
    else:
        links = unique.selectExpr("first", "copies as n", "first as root")
    counts = links.groupBy("first").agg(F.sum("n").alias("n"))
    groups = components(links.where("first != root"), "first", "root")
    members = sound.join(unique, ["label", "vector"]).select("id", "first", "copies").distinct()
    found = (members.join(counts, "first", "left").join(groups, F.col("first") == F.col("node"), "left")
             .select("id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    return (named.select("id").join(found, "id", "left")
            .select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))


def _links(unique: DataFrame, fitted, cosine: float, margin: float, block: int) -> DataFrame:
    """Counts and spanning stars (first, n, root) of the links that each pair of blocks holds."""

    def place(batches):
        for length, batch in (part for batch in batches for part in _by_length(batch)):
            own, probes = _index_for(fitted.value, length).lists(_unit(_matrix(batch.column("vector"))), margin)
            rows, at = np.nonzero(probes)
            take = np.concatenate([np.arange(len(own)), rows])
            is_stored = np.arange(len(take)) < len(own)
            out = batch.take(pa.array(take))
            ends = np.concatenate([[0], np.cumsum(probes.sum(axis=1))])
            searched = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [*out.columns, pa.array(np.full(len(take), length), pa.int32()), pa.array(np.concatenate([own, at]), pa.int32()),
                 pa.array(is_stored), pa.array(own[take], pa.int32()), searched.take(pa.array(take, mask=~is_stored))],
                [*out.schema.names, "length", "list", "stored", "home", "searched"])

    shape = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in unique.schema),
                       "length int, list int, stored boolean, home int, searched array<int>"])
    placed = stored(unique.mapInArrow(place, shape), "lists")
    sizes = placed.groupBy("label", "length", "list").agg(*[
        F.ceil(F.count_if(side) / block).alias(name) for side, name in
        ((F.col("stored"), "stored_blocks"), (~F.col("stored"), "query_blocks"))]).where("stored_blocks > 0")
    own = F.when(F.col("stored"), F.col("stored_blocks")).otherwise(F.col("query_blocks"))
    others = F.when(F.col("stored"), F.col("query_blocks")).otherwise(F.col("stored_blocks"))
    dealt = (placed.join(sizes, ["label", "length", "list"]).withColumn("mine", F.pmod(F.xxhash64("first"), own))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
             .withColumn("row_block", F.when(F.col("stored"), F.col("mine")).otherwise(F.col("other")))
             .withColumn("query_block", F.when(F.col("stored"), F.col("other")).otherwise(F.col("mine"))))
    groups = dealt.select("label", "length", "list", "row_block", "query_block", "first", "copies", "vector", "stored",
                          "home", "searched").groupBy("label", "length", "list", "row_block", "query_block")
    return stored(groups.applyInArrow(_searcher(fitted, cosine), "first long, n long, root long"), "links")
