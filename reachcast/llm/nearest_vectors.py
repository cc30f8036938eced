"""Nearest vectors by Euclidean distance, through one-bit codes with error bounds.

Vectors are centred, scaled to length 1 and randomly rotated; each keeps one bit per dimension,
its length, and how well the bits point its way. These give an estimate of its distance from a
query and a bound on the estimate's error. Only vectors whose bound can reach the nearest ones
are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachcast.operators.joins import bounded_broadcast
from reachcast.session import materialize

# Standard deviations that an estimate may err by; more compares more vectors in full.
ERROR_BOUND = 4.0
QUERIES_PER_BLOCK = 1000
# Blocks of queries that may be broadcast: about 60 MB at 64 dimensions.
BROADCAST_BLOCKS = 100
SEED = 20240521


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors of finite figures, not all zero, and of the most common length."""
    plain = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = plain.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite)
                        & F.exists("embedding", lambda x: x != 0))
    size = F.size("embedding")
    common = whole.groupBy(size.alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.where(size == (common["n"] if common else 0))


def _index(vectors: DataFrame, centre: np.ndarray, rotation: np.ndarray) -> DataFrame:
    """A row per block of vectors: packed codes and correction scalars beside the originals."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            own = batch.column("embedding").flatten().to_numpy().reshape(len(batch), -1)
            apart = own - centre
            length = np.linalg.norm(apart, axis=1)
            turned = apart @ rotation / np.where(length > 0, length, 1)[:, None]
            fit = np.abs(turned).sum(axis=1) / np.sqrt(own.shape[1])
            parts = (batch.column("vec_id").to_numpy().astype(np.int64), own,
                     np.packbits(turned > 0, axis=1), length, np.where(length > 0, fit, 1))
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts],
                                             names=["ids", "vectors", "codes", "lengths", "fits"])

    return vectors.mapInArrow(encode, "ids binary, vectors binary, codes binary, lengths binary, "
                                      "fits binary")


def _search(centre: np.ndarray, rotation: np.ndarray, k: int):
    size = len(centre)

    def nearest(ids, vectors, signs, lengths, fits, query_id, query):
        apart = query - centre
        own = np.linalg.norm(apart)
        estimate = signs @ (apart @ rotation) / np.sqrt(size) / fits
        error = ERROR_BOUND * own * np.sqrt(np.maximum(1 - fits ** 2, 0) / max(size - 1, 1)) / fits
        middle, slack = lengths ** 2 + own ** 2 - 2 * lengths * estimate, 2 * lengths * error
        other = ids != query_id
        highest = (middle + slack)[other]
        reach = np.partition(highest, k - 1)[k - 1] if len(highest) > k else np.inf
        near = np.flatnonzero(other & (middle - slack <= reach + 1e-9))
        distance = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], distance))[:k]
        return ids[near][best], distance[best]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                read = lambda name, kind: np.frombuffer(batch.column(name)[row].as_py(), kind)
                ids = read("ids", np.int64)
                vectors = read("vectors", float).reshape(len(ids), size)
                codes = read("codes", np.uint8).reshape(len(ids), -1)
                signs = np.unpackbits(codes, axis=1, count=size) * 2.0 - 1
                query_ids = batch.column("query_ids")[row].values.to_numpy()
                queries = batch.column("queries")[row].values.flatten().to_numpy()
                found = [nearest(ids, vectors, signs, read("lengths", float), read("fits", float), i, q)
                         for i, q in zip(query_ids, queries.reshape(len(query_ids), size))]
                counts = [len(f[0]) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, counts)),
                     *[pa.array(np.concatenate([f[n] for f in found])) for n in (0, 1)]],
                    names=["query_id", "vec_id", "score"])
    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of each query, nearest first; ties by smaller id.

    ``vectors`` has ``vec_id`` (an integer) and ``embedding``; ``is_query`` selects queries among
    them. All others are searched, in blocks. Vectors that are null, zero, of an unusual length
    or hold null or infinite figures take no part. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the exact distance. Repeated ids are separate vectors, but never
    neighbours of their own id.
    """
    usable = materialize(_usable(vectors), "vectors")
    if usable.isEmpty():
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                             F.lit(0.0).alias("score")).where("false")
    centre = usable.agg(Summarizer.mean(array_to_vector("embedding")).alias("mean")).first()["mean"].toArray()
    rotation = np.linalg.qr(np.random.default_rng(SEED).normal(size=(len(centre),) * 2))[0]
    queries = usable.where(is_query).distinct()
    blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    packed = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
              .groupBy("block").agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows"))
              .select("block", F.col("rows.vec_id").cast("array<long>").alias("query_ids"),
                      F.col("rows.embedding").alias("queries")))
    found = (_index(usable, centre, rotation)
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .join(bounded_broadcast(packed, BROADCAST_BLOCKS), "block").drop("block")
             .mapInArrow(_search(centre, rotation, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
