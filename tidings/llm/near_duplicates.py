"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is the set of its runs of ``gram`` consecutive words (fewer words: one run). Each
run throws darts from hashes of itself: their ranks are arrival times of a unit-rate process
for each unit of weight, and each dart falls on one of the signature's coordinates. A
coordinate keeps its earliest dart. Only ranks up to a limit that fills all coordinates with
high probability are looked at, so the work is about one hash a run and a fixed number of
darts a document; coordinates that stay empty are filled under a doubled limit. Two documents
agree on a coordinate with the probability of their (weighted) Jaccard similarity.

Documents with equal sets are joined first. Then documents that share a band of coordinates
are compared with the band's most typical one, and pairs that this neither joins nor rules out
with each other. Every comparison is the exact Jaccard similarity of the whole sets. So a group
of thousands of near copies costs a comparison or two for each copy and band.

Defined cases: null and wordless texts, and rows without an id, link with nothing; rows with
the same id are one document; further columns are ignored.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidings.llm.links import components
from tidings.llm.tables import small_batches, stored
from tidings.llm.words import Words, mix, word_blocks

_EMPTY = np.uint64(2**64 - 1)
_SHINGLE_BITS = np.uint64(44)
_PLANES = 4


def shingles(words: Words, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of each row: (row, 44-bit hash, occurrences), ordered by row."""
    hashes, whole = words.ngrams(gram)
    counts, rows = np.diff(words.bounds), words.rows
    for size in range(1, gram):
        short = np.flatnonzero(counts == size)
        if len(short):
            at = words.bounds[short]
            hashes[at], whole[at] = words.ngrams(size)[0][at], True
    keys = rows[whole].astype(np.uint64) << _SHINGLE_BITS | hashes[whole] >> (np.uint64(64) - _SHINGLE_BITS)
    keys, times = np.unique(keys, return_counts=True)
    return (keys >> _SHINGLE_BITS).astype(np.int64), keys & ((np.uint64(1) << _SHINGLE_BITS) - np.uint64(1)), times


def dart_signatures(rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """Signatures of n_rows weighted sets, given as parallel arrays ordered by row; whole-number weights.

    Every unit of an element's weight is a region of its own and throws its own darts, so a
    heavier element has all the darts of a lighter one and more.
    """
    if weights.size and weights.max() > 1:
        starts = np.cumsum(weights) - weights
        rows, elements = np.repeat(rows, weights), np.repeat(elements, weights)
        layer = np.arange(len(rows)) - np.repeat(starts, weights)
        elements = np.where(layer > 0, mix(elements + layer.astype(np.uint64) * np.uint64(0x5851F42D4C957F2D)), elements)
    signature = np.full(n_rows * size, _EMPTY)
    mass = np.bincount(rows, minlength=n_rows)
    limits = size * (np.log(size) + 3) / np.maximum(mass, 1)
    while len(rows):
        live_rows, live, rank, turn = rows, elements, np.zeros(len(rows)), 0
        while len(live):
            turn += 1
            dart = mix(live + np.uint64(turn * 0xD1342543DE82EF95 % 2**64))
            rank = rank - np.log(((dart >> np.uint64(11)) + np.uint64(1)).astype(np.float64) * 2.0**-53)
            near = rank < limits[live_rows]
            live_rows, live, rank, dart = live_rows[near], live[near], rank[near], mix(dart[near])
            packed = rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | dart >> np.uint64(32)
            np.minimum.at(signature, live_rows * size + (dart % np.uint64(size)).astype(np.int64), packed)
        open_rows = (signature.reshape(n_rows, size) == _EMPTY).any(axis=1)
        limits = limits * 2
        again = open_rows[rows]
        rows, elements = rows[again], elements[again]
    return signature.reshape(n_rows, size)


def bit_planes(signatures: np.ndarray) -> np.ndarray:
    """Four bits of every coordinate, as 64-bit words: all first bits, then all second bits and so on."""
    n, size = signatures.shape
    mixed = mix(signatures)
    planes = np.zeros((n, _PLANES, -(-size // 64) * 8), np.uint8)
    for i in range(_PLANES):
        planes[:, i, : -(-size // 8)] = np.packbits((mixed >> np.uint64(i) & np.uint64(1)).astype(bool), axis=1)
    return planes.reshape(n, -1).view(np.int64)


def _coordinates_apart(size: int) -> Column:
    """On how many of ``size`` coordinates the columns sketch and sketch_b differ; one in 16 differences goes unseen."""
    words = -(-size // 64)
    differ = lambda at: F.col("sketch")[at].bitwiseXOR(F.col("sketch_b")[at])
    return sum((F.bit_count(reduce(Column.bitwiseOR, [differ(plane * words + word) for plane in range(_PLANES)]))
                for word in range(words)), F.lit(0))


def _most_apart(size: int, similarity: float) -> float:
    """Seen differences that a pair of this similarity stays under but for a few cases in a million."""
    expected = (1 - similarity) * (1 - 2.0**-_PLANES)
    return size * expected + 4.5 * (size * expected * (1 - expected)) ** 0.5


def _signer(gram: int, bands: int, band_rows: int, weighted: bool):
    def sign(batches):
        for batch in batches:
            sizes, first, second, keys, sketches = [], [], [], [], []
            for words in word_blocks(batch.column(1)):
                n = len(words.bounds) - 1
                rows, elements, times = shingles(words, gram)
                weights = times if weighted else np.ones_like(times)
                signature = dart_signatures(rows, elements, weights, n, bands * band_rows)
                sketches.append(bit_planes(signature).ravel())
                key = np.tile(np.arange(1, bands + 1, dtype=np.uint64), n)
                for part in signature.reshape(n * bands, band_rows).T:
                    key = mix(key ^ part)
                counts = np.bincount(rows, minlength=n)
                edges = np.concatenate([[0], np.cumsum(counts)])
                units = elements * np.uint64(31) + weights.astype(np.uint64)
                for out, seed in ((first, 1), (second, 2)):
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(units ^ np.uint64(seed << 60)), dtype=np.uint64)])
                    out.append((total[edges[1:]] - total[edges[:-1]]).view(np.int64))
                sizes.append(counts)
                keys.append(key.view(np.int64))
            join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
            lists = lambda parts, each: pa.ListArray.from_arrays(
                pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * each), pa.array(join(parts)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(join(sizes)), pa.array(join(first)), pa.array(join(second)), lists(keys, bands),
                 lists(sketches, _PLANES * -(-bands * band_rows // 64))], ["doc", "n", "d1", "d2", "bands", "sketch"])

    return sign


def _sets(gram: int):
    """Each document's distinct runs as an array of 32-bit hashes."""

    def collect(batches):
        for batch in batches:
            for words in word_blocks(batch.column(1)):
                n = len(words.bounds) - 1
                rows, elements, _ = shingles(words, gram)
                keys = np.unique(rows.astype(np.uint64) << np.uint64(32) | elements >> np.uint64(12))
                edges = np.searchsorted(keys >> np.uint64(32), np.arange(n + 1)).astype(np.int32)
                values = pa.array(keys.astype(np.uint32).view(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first_row, n),
                                                  pa.ListArray.from_arrays(pa.array(edges), values)], ["doc", "grams"])

    return collect


def _compared(pairs: DataFrame, texts: DataFrame, gram: int) -> DataFrame:
    """The pairs (a, b) with the Jaccard distance of their whole sets."""
    pairs = stored(pairs, "candidates")
    wanted = stored(pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct(), "compared")
    kind = texts.schema["doc"].dataType.simpleString()
    sets = stored(texts.join(wanted, "doc", "left_semi").mapInArrow(_sets(gram), f"doc {kind}, grams array<int>")
                  .dropDuplicates(["doc"]), "shingles")
    shared = F.size(F.array_intersect("ga", "gb"))
    return stored(pairs.join(sets.toDF("a", "ga"), "a").join(sets.toDF("b", "gb"), "b").select(
        "a", "b", (1 - shared / (F.size("ga") + F.size("gb") - shared)).alias("distance")), "distances")


def _banded_groups(banded: DataFrame, signatures: DataFrame, texts: DataFrame, gram: int, similarity: float,
                   least_shared: int, size: int) -> DataFrame:
    """(node, component) of the documents that links of enough similarity within bands join.

    ``banded`` has (band, doc, n, fullness), ``signatures`` (doc, bands, sketch). All documents of a band are compared with
    its centre first, which joins nearly all of a large group of copies. An original shares more
    bands with its copies than they do among each other, so the centre is the document whose
    bands are the fullest. Pairs that are still apart are then compared too, unless the sizes
    of their sets, the number of bands they share, the coordinates on which they differ or, by
    the triangle inequality, their distances from the centre rule them out.
    """
    reach = 1 - similarity + 1e-9
    centers = banded.groupBy("band").agg(F.min(F.struct(-F.col("fullness"), "doc"))["doc"].alias("center"))
    placed = stored(banded.join(centers, "band").select(
        "band", "doc", "n", F.least("doc", "center").alias("a"), F.greatest("doc", "center").alias("b")), "placed")
    measured = _compared(placed.where("a != b").select("a", "b").distinct(), texts, gram)
    links = measured.where(F.col("distance") <= reach).select("a", "b")
    grouped = components(links, "a", "b")
    named = (placed.join(measured, ["a", "b"], "left").join(grouped, F.col("doc") == F.col("node"), "left")
             .select("band", "doc", "n", F.coalesce("distance", F.lit(0.0)).alias("far"),
                     F.coalesce("component", "doc").alias("part")))
    open_bands = named.groupBy("band").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x < y")
    apart = stored(named.where("far > 0").join(open_bands, "band", "left_semi").join(signatures, "doc"), "apart")
    right = apart.select([F.col(c).alias(f"{c}_b") for c in apart.columns])
    rest = apart.join(right, (F.col("band") == F.col("band_b")) & (F.col("doc") < F.col("doc_b")) & (F.col("part") != F.col("part_b"))
                      & (F.abs(F.col("far") - F.col("far_b")) <= reach)
                      & (F.least("n", "n_b") >= similarity * F.greatest("n", "n_b") - 1e-9)
                      & (_coordinates_apart(size) <= _most_apart(size, similarity))
                      & (F.size(F.array_intersect("bands", "bands_b")) >= least_shared)
                      & (F.element_at(F.array_intersect("bands", "bands_b"), 1) == F.col("band")))
    more = _compared(rest.select(F.col("doc").alias("a"), F.col("doc_b").alias("b")).distinct(), texts, gram)
    return components(links.unionByName(more.where(F.col("distance") <= reach).select("a", "b")), "a", "b")


def near_duplicate_groups(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", gram: int = 5,
                          similarity: float = 0.8, bands: int = 40, band_rows: int = 6, least_shared: int = 3,
                          weighted: bool = False) -> DataFrame:
    """Return (doc_id, component_id) per document: the smallest id reachable over links of enough similarity.

    With the defaults, two documents of similarity 0.8 share the three bands that a comparison
    asks for with a probability of 0.999, and documents of similarity 0.5 in one case of forty. ``weighted`` counts repeated runs as often as they occur when signatures are made.
    """
    texts = small_batches(documents).select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).where("doc is not null")
    kind = texts.schema["doc"].dataType.simpleString()
    signed = stored(texts.mapInArrow(_signer(gram, bands, band_rows, weighted),
                                     f"doc {kind}, n bigint, d1 bigint, d2 bigint, bands array<bigint>, sketch array<bigint>"), "signatures")
    worded = signed.where("n > 0")
    copies = worded.groupBy("n", "d1", "d2").agg(F.min("doc").alias("first"))
    own = [F.when(F.col("doc") == F.col("first"), F.col(c)).alias(c) for c in ("bands", "sketch")]
    members = stored(worded.join(copies, ["n", "d1", "d2"]).select("doc", "first", "n", *own), "copies")
    signatures = members.where("bands is not null").distinct()
    keys = signatures.select("doc", "n", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    banded = keys.join(shared, "band").withColumn("fullness", F.sum("size").over(W.partitionBy("doc")))
    grouped = _banded_groups(stored(banded, "bands"), signatures.select("doc", "bands", "sketch"), texts, gram, similarity,
                             least_shared, bands * band_rows)
    named = members.join(grouped, members["first"] == grouped["node"], "left").select(
        F.col("doc"), F.coalesce("component", "first").alias("component_id")).distinct()
    return (documents.select(F.col(doc_id).alias("doc")).join(named, "doc", "left")
            .select(F.col("doc").alias(doc_id), F.coalesce("component_id", "doc").alias("component_id")))
