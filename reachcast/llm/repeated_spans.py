"""Remove passages that a document shares with an earlier one, wherever they start and end.

Fixed-block anchors find them. Every document is a reference through its non-overlapping
blocks of seven words, and a probe through the blocks at all its words. A shared passage of 13
words holds a whole reference block, whatever its place in the other document. So only
passages around a block that hits can be shared; these are hashed in full, compared, and
united to the longest exact repeats.

Hashes travel packed: a task groups those of a batch of documents by bucket, and a bucket
answers every batch with the places that have a partner elsewhere. What repeats within a
batch is settled there and sent once. So a passage that all documents hold reaches its bucket
once per batch, and a bucket's size follows from their number, which grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachcast.llm.text import MIX, batches_of_bytes, hash_words, split_words, text_key
from reachcast.session import materialize

WINDOW = 13
# Bytes of text whose hashes make up one bucket.
BUCKET_BYTES = 12 << 20
# Ranges of words are sent to every task up to this size; above it, texts are shuffled to them.
BROADCAST_BYTES = 64 << 20
# Order of documents without an id: after all others, and not before each other.
NO_ID = np.iinfo(np.int64).max
REQUEST = ("bucket long, batch long, hashes binary, owners binary, places binary, keys binary, "
           "starts binary")
BINARY = ["hashes", "owners", "places", "keys", "starts"]


def _planes(values: np.ndarray) -> bytes:
    """``values`` with their lowest bytes first, then the next: equal bytes compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _pack(places: np.ndarray) -> bytes:
    """Ascending places as the steps between them."""
    return _planes(np.diff(places, prepend=0).astype(np.uint32))


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(_from_planes(data, np.uint32).astype(np.int64))


class Batch:
    """Words of a batch of documents, one after the other."""

    def __init__(self, rows: pa.RecordBatch):
        self.words, self.counts = split_words(rows.column("text"), lower=False)
        self.ids = pc.fill_null(rows.column("doc_id").cast(pa.int64()), NO_ID).to_numpy()
        self.keys = rows.column("key").to_numpy()
        self.ends = np.cumsum(self.counts)
        self.starts = self.ends - self.counts
        self.owner = np.repeat(np.arange(len(self.counts)), self.counts)
        # Its contents name a batch, so a repeated task gives it the same name.
        parts = (self.keys.view(np.uint64) ^ self.ids.view(np.uint64) * MIX) * MIX
        self.name = int((parts * (2 * np.arange(len(parts)).astype(np.uint64) + 1)).sum()
                        .view(np.int64))

    def blocks(self, size: int) -> np.ndarray:
        """A 64-bit hash of every ``size`` consecutive words."""
        words = hash_words(self.words)
        n = max(0, len(words) - size + 1)
        mixed = np.full(n, size, np.uint64)
        for j in range(size):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + words[j:n + j]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
        return mixed ^ (mixed >> np.uint64(29))

    def whole(self, size: int) -> np.ndarray:
        """Whether ``size`` words from each word on belong to its document."""
        n = max(0, len(self.owner) - size + 1)
        return self.owner[:n] == self.owner[size - 1:]

    def requests(self, hashes: np.ndarray, kind: type, owners: np.ndarray | None, places: np.ndarray,
                 settled: np.ndarray, buckets: int) -> pa.RecordBatch:
        """A row per bucket with its hashes, cut to ``kind``, and one with the documents and
        settled places. The upper half of a hash chooses the bucket."""
        bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = [(b, self.name, _planes(hashes[own].astype(kind)), b"" if owners is None else _planes(owners[own]),
                 _pack(places[own]), None, None)
                for b in range(buckets) for own in [order[bounds[b]:bounds[b + 1]]] if len(own)]
        rows.append((-1 - self.name % buckets, self.name, None, self.ids.tobytes(), _pack(settled),
                     self.keys.tobytes(), self.starts.tobytes()))
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
             *[pa.array(c, pa.binary()) for c in columns[2:]]], names=["bucket", "batch", *BINARY])


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by ``keys``, the first one leading, and where a new first key begins."""
    order = np.lexsort(keys[::-1])
    own = keys[0][order]
    return order, np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))


def _probes(window: int, buckets: int) -> Callable:
    """Blocks at every word, one of each kind per batch. Those at places that are multiples of
    their size are the reference blocks."""
    size = (window + 1) // 2

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches_of_bytes(batches, "text"):
            batch = Batch(rows)
            places = np.flatnonzero(batch.whole(size))
            places = places[batch.counts[batch.owner[places]] >= window]
            hashes = batch.blocks(size)[places]
            settled = first = np.zeros(0, np.int64)
            if len(places):
                # A reference block, if there is one, stands for its kind.
                order, begin = _groups(hashes, places % size != 0)
                copies = np.diff(np.append(begin, len(order)))
                settled = np.sort(places[order[np.repeat(copies > 1, copies)]])
                first = np.sort(order[begin])
            # Every hit is checked in full, so half of a hash is enough within a bucket.
            yield batch.requests(hashes[first], np.uint32, None, places[first], settled, buckets)
    return send


def _passages(window: int, buckets: int) -> Callable:
    """All passages of ``window`` words around hits; of each kind, those of the first document
    of the batch."""
    reach = (window + 1) // 2 - 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches_of_bytes(batches, "text"):
            batch = Batch(rows)
            near = _covered(batch, rows, before=reach)
            whole = batch.whole(window)
            places = np.flatnonzero(whole & near[:len(whole)])
            hashes, ids = batch.blocks(window)[places], batch.ids[batch.owner[places]]
            settled = np.zeros(0, np.int64)
            if len(places):
                order, begin = _groups(hashes, ids)
                copies = np.diff(np.append(begin, len(order)))
                later = np.zeros(len(places), bool)
                later[order] = ids[order] > np.repeat(ids[order[begin]], copies)
                settled = places[later]
                hashes, ids, places = hashes[~later], ids[~later], places[~later]
            yield batch.requests(hashes, np.uint64, ids, places, settled, buckets)
    return send


def _covered(batch: Batch, rows: pa.RecordBatch, before: int = 0, after: int = 0) -> np.ndarray:
    """Words within the ranges of each document, which grow by ``before`` and ``after``."""
    steps = np.zeros(len(batch.owner) + 1, np.int64)
    for column, sign, change in (("first", 1, -before), ("last", -1, after + 1)):
        values = rows.column(column)
        sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy() // 4
        owner = np.repeat(np.arange(len(sizes)), sizes)
        flat = np.frombuffer(b"".join(v for v in values.to_pylist() if v), np.int32)
        place = np.clip(flat + batch.starts[owner] + change, batch.starts[owner], batch.ends[owner])
        np.add.at(steps, place, sign)
    return np.cumsum(steps[:-1]) > 0


def _answers(kind: type, chosen: Callable) -> Callable:
    """Answer a bucket: per batch, the places of the hashes that ``chosen`` picks, given all
    hashes with their owners and places."""
    def answer(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() < 0:
            return table
        read = lambda column, of: np.concatenate([_from_planes(v, of) for v in table.column(column).to_pylist()])
        places = [_unpack(v) for v in table.column("places").to_pylist()]
        hit = chosen(read("hashes", kind), read("owners", np.int64), np.concatenate(places))
        ends = np.cumsum([len(p) for p in places])
        found = [_pack(p[hit[end - len(p):end]]) for p, end in zip(places, ends)]
        empty = pa.nulls(len(table), pa.binary())
        return pa.table([table.column("bucket"), table.column("batch"), empty, empty,
                         pa.array(found, pa.binary()), empty, empty], names=table.column_names)
    return answer


def _shared_blocks(size: int) -> Callable:
    """Blocks of a kind that occurs twice, once as a reference."""
    def chosen(hashes: np.ndarray, _owners: np.ndarray, places: np.ndarray) -> np.ndarray:
        hit = np.zeros(len(hashes), bool)
        order, begin = _groups(hashes, places % size != 0)
        copies = np.diff(np.append(begin, len(order)))
        hit[order] = np.repeat((copies > 1) & (places[order[begin]] % size == 0), copies)
        return hit
    return chosen


def _later_passages(hashes: np.ndarray, ids: np.ndarray, _places: np.ndarray) -> np.ndarray:
    """Passages that a document with a smaller id has too."""
    hit = np.zeros(len(hashes), bool)
    order, begin = _groups(hashes, ids)
    hit[order] = ids[order] > np.repeat(ids[order[begin]], np.diff(np.append(begin, len(order))))
    return hit


def _by_document(table: pa.Table) -> pa.Table:
    """Ranges of all chosen places of a batch, one row per document that has any."""
    places = np.unique(np.concatenate([_unpack(v) for v in table.column("places").to_pylist()]))
    own = pc.index(pc.is_valid(table.column("keys")), pa.scalar(True)).as_py()
    ids, keys, starts = (np.frombuffer(table.column(c)[own].as_py(), np.int64)
                         for c in ("owners", "keys", "starts"))
    # Documents without words start where the next one does, which owns the place.
    owner = np.searchsorted(starts, places, "right") - 1
    new = np.ones(len(places), bool)
    new[1:] = (np.diff(places) > 1) | (np.diff(owner) > 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(places))[:len(first)] - 1
    documents, begin = np.unique(owner[first], return_index=True)
    cut = lambda at: [part.astype(np.int32).tobytes() for part in
                      np.split(places[at] - starts[owner[at]], begin[1:])] if len(begin) else []
    return pa.table([pa.array(ids[documents], mask=ids[documents] == NO_ID), pa.array(keys[documents]),
                     pa.array(cut(first), pa.binary()), pa.array(cut(last), pa.binary())],
                    names=["doc_id", "key", "first", "last"])


def _exchange(docs: DataFrame, send: Callable, answer: Callable, label: str) -> DataFrame:
    """Ranges of the places that buckets choose, per document."""
    asked = docs.mapInArrow(send, REQUEST)
    found = (asked.groupBy("bucket").applyInArrow(answer, REQUEST)
             .groupBy("batch").applyInArrow(_by_document, "doc_id long, key long, first binary, last binary"))
    # Rows that repeat both id and text have the same passages.
    return materialize(found.dropDuplicates(["doc_id", "key"]), label)


def _with_ranges(docs: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Documents with their ranges, which go to every task if they are small."""
    size = ranges.agg(F.sum(2 * F.octet_length("first") + 64)).first()[0] or 0
    side = ranges.withColumnsRenamed({"doc_id": "owner", "key": "owner_key"})
    side = F.broadcast(side) if size <= BROADCAST_BYTES else side
    return (docs.join(side, docs["doc_id"].eqNullSafe(side["owner"]) & (docs["key"] == side["owner_key"]), how)
            .select("doc_id", "text", "key", "first", "last"))


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Texts without the passages that a document with a smaller id has too.

    ``docs`` has ``doc_id`` (an integer) and ``text``. Words are what stands between ASCII
    white space. Every word goes that lies in ``window`` consecutive words which also stand
    together in a document with a smaller ``doc_id``; all texts are compared as they came.
    Returns per row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words
    joined by single spaces. Documents without an id come last and never lose words to each
    other, nor do rows that share an id. Null, empty and shorter texts lose nothing; null
    gives an empty ``kept``. Texts are compared whole, however long. Other columns are left
    out. Passages are told apart by 64-bit hashes.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                      F.coalesce(text_key(F.col("text")), F.lit(0)).alias("key"))
    size = own.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    hits = _exchange(own, _probes(window, buckets), _answers(np.uint32, _shared_blocks((window + 1) // 2)), "anchor-hits")
    repeated = _exchange(_with_ranges(own, hits, "inner"), _passages(window, buckets),
                         _answers(np.uint64, _later_passages), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches_of_bytes(batches, "text"):
            batch = Batch(rows)
            kept = ~_covered(batch, rows, after=window - 1)
            left = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], batch.ends])]
            texts = pc.binary_join(
                pa.ListArray.from_arrays(pa.array(left, pa.int32()), batch.words.filter(pa.array(kept))),
                pa.scalar(" ", batch.words.type))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(batch.counts, pa.int64()),
                 pa.array(batch.counts - np.diff(left), pa.int64()), texts.cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])

    return _with_ranges(own, repeated, "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")
