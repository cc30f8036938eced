"""Groups of near-duplicate documents: an exact set-similarity join on word shingles.

Two sets whose Jaccard similarity reaches a threshold share an element of their prefixes,
the few rarest elements of each. Only sets that share one are compared:

1. Documents with the same set become one node, so copies never meet each other.
2. Nodes of one size with the same prefix form a group, which meets other groups once per
   shared prefix element and its own members once.
3. Sizes filter the pairs of groups. Members are then compared by parity bits: each element
   flips one of 256 bits, so the bits that differ never outnumber the elements that do.
4. What passes is verified on the full sets.

Near-copies of one text form a dense group whose links number the square of its size. Links
are therefore sought twice: first only as many as connect what the bits let pass, then all
that would connect different components found so far. No pair of one component is listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachcast.llm.components import connected_components
from reachcast.llm.text import shingle_sets, small_batches, text_key, unused_name
from reachcast.operators.joins import bounded_broadcast
from reachcast.session import materialize

# Hash ranges whose shingles are counted, and how many of them travel together.
FREQUENCY_BITS = 24
SLICE = 1 << 14
PARITY_BITS = 256
# Members of a prefix element that one task compares with each other at once.
BLOCK = 1000
# Nodes whose names may be broadcast, at about 100 bytes each.
BROADCAST_NODES = 500_000


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How common the shingles of each of 16.8 million hash ranges are, in steps of an eighth
    of a doubling.

    Tasks count into arrays and send them compressed, slice by slice; each slice is added up in
    one task, array by array.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, np.uint32)
        for batch in small_batches(batches):
            for own in shingle_sets(batch.column("text"), words):
                np.add.at(total, _range(own), np.uint32(1))
        slices = total.reshape(-1, SLICE)
        used = np.flatnonzero(slices.any(axis=1))
        packed = [pa.compress(np.ascontiguousarray(slices[i].view(np.uint8).reshape(-1, 4).T),
                              codec="zstd", asbytes=True) for i in used]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(packed, pa.binary())],
                                         names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, packed in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                planes = pa.decompress(packed, 4 * SLICE, codec="zstd", asbytes=True)
                own = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T)
                total[i] = total.get(i, 0) + own.view(np.uint32)[:, 0].astype(np.int64)
        steps = [np.minimum(8 * np.log2(np.maximum(n, 1)), 255).astype(np.uint8).tobytes()
                 for n in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(steps, pa.binary())],
                                         names=["slice", "steps"])

    steps = np.zeros(((1 << FREQUENCY_BITS) // SLICE, SLICE), np.uint8)
    for row in (docs.select("text").mapInArrow(count, "slice long, counts binary")
                .repartition("slice").mapInArrow(add, "slice long, steps binary").collect()):
        steps[row["slice"]] = np.frombuffer(row["steps"], np.uint8)
    return steps.ravel()


def _range(elements: np.ndarray) -> np.ndarray:
    """The hash range of each element."""
    return (elements >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def _sketches(docs: DataFrame, words: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """Per document: its set's size and name, its group, and its prefix and parity bits."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            node, group, size, prefixes, bits, fine = [], [], [], [], [], []
            for own in shingle_sets(batch.column("text"), words):
                n = len(own)
                size.append(n)
                if not n:
                    for column in (node, group, prefixes, bits, fine):
                        column.append(None)
                    continue
                common = frequency[_range(own)]
                keep = n - -(-percent * n // 100) + 1
                prefix = own[np.lexsort((own, common))[:keep]]
                node.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                group.append(int.from_bytes(hashlib.blake2b(
                    prefix.tobytes() + n.to_bytes(8), digest_size=8).digest(), signed=True))
                prefixes.append(prefix.view(np.int64))
                bits.append(_parity(own, PARITY_BITS))
                fine.append(_parity(own, 1 << n.bit_length()) if n > PARITY_BITS else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(size, pa.int64()),
                 pa.array(node, pa.binary()), pa.array(group, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(bits, pa.binary()),
                 pa.array(fine, pa.binary())],
                names=["doc_id", "key", "n_shingles", "node", "set_group", "prefix", "bits", "fine"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key(F.col("text")).alias("key"), "text").mapInArrow(
        sketch, f"doc_id {id_type}, key long, n_shingles long, node binary, set_group long, "
                "prefix array<long>, bits binary, fine binary")


def _parity(elements: np.ndarray, size: int) -> bytes:
    """``size`` bits (a power of two), each flipped by every element that falls on it."""
    flips = np.bincount((elements % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def _members(sketches: DataFrame) -> DataFrame:
    """A row per node and prefix element that another node's prefix shares.

    Near-copies share nearly their whole prefixes, so many elements have the same members;
    one of them stands for all. Members of an element that more than ``BLOCK`` nodes share are
    dealt into blocks, and each meets the others block by block, so no task holds them all.
    """
    elements = sketches.where("node is not null").select(
        "node", "set_group", "n_shingles", F.posexplode("prefix").alias("at", "element"))
    name = F.xxhash64("node")
    shared = materialize(elements.groupBy("element")
                         .agg(F.min(name).alias("low"), F.max(name).alias("high"))
                         .where("low <> high").select("element"), "shared-elements")
    members = materialize(elements.join(bounded_broadcast(shared), "element")
                          .groupBy("element", "node", "set_group", "n_shingles")
                          .agg((F.min("at") == 0).alias("leads")), "prefix-members")
    same = ["nodes", "first_sum", "second_sum"]
    sums = materialize(members.groupBy("element").agg(
        F.count(F.lit(1)).alias("nodes"), F.bit_xor(name).alias("first_sum"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("second_sum")), "member-sums")
    chosen = sums.groupBy(*same).agg(F.min("element").alias("chosen"))
    runs = materialize(sums.join(chosen, same).select(
        "element", "chosen", F.ceil(F.col("nodes") / BLOCK).cast("int").alias("blocks")),
        "element-runs")
    block, other = F.col("block"), F.col("other")
    return (members.join(bounded_broadcast(runs), "element")
            .groupBy(F.col("chosen").alias("element"), "blocks", "node", "set_group", "n_shingles")
            .agg(F.max("leads").alias("leads"))
            .withColumn("block", F.pmod(name, F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("element", F.least(block, other).alias("first_block"),
                    F.greatest(block, other).alias("second_block"), "block", "node",
                    "set_group", "leads", "n_shingles"))


def _pairs_of_runs(table: pa.Table, percent: int, connect_only: bool) -> pa.RecordBatch:
    """Pairs of nodes in each run of one element that sizes and parity bits let pass."""
    column = lambda name: table.column(name).to_numpy()
    names = table.column("node").combine_chunks()
    codes = pa.chunked_array([*table.column("node").chunks, *table.column("root").chunks])
    node, root = np.split(codes.combine_chunks().dictionary_encode().indices.to_numpy().copy(), 2)
    size, group, leads, block = (column(c) for c in ("n_shingles", "set_group", "leads", "block"))
    split = column("first_block") != column("second_block")
    run = np.cumsum(np.concatenate([[True], _new_run(table)[1:]]))
    bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64)
    bits = bits.reshape(len(node), -1)
    found: dict[tuple[int, int], tuple[int, int]] = {}
    first, lag = np.arange(len(run)), 0
    while True:
        lag += 1
        first = first[first + lag < len(run)]
        first = first[run[first] == run[first + lag]]
        if not len(first):
            break
        a, b = first, first + lag
        least = -(-percent * (size[a] + size[b]) // (100 + percent))  # shared, to be similar
        ok = (root[a] != root[b]) & (size[a] >= least) & (size[b] >= least)
        ok &= (group[a] != group[b]) | leads[a]
        ok &= ~split[a] | (block[a] != block[b])
        a, b, least = a[ok], b[ok], least[ok]
        apart = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
        ok = apart <= size[a] + size[b] - 2 * least
        for x, y in zip(a[ok], b[ok]):
            if connect_only:
                low, high = sorted((root[x], root[y]))
                if low == high:
                    continue
                root[root == high] = low
            found[min(node[x], node[y]), max(node[x], node[y])] = (x, y)
    rows = np.array(list(found.values()), np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([names.take(pa.array(rows[:, 0])),
                                       names.take(pa.array(rows[:, 1]))], names=["a", "b"])


def _new_run(table: pa.Table) -> np.ndarray:
    keys = [table.column(c).to_numpy() for c in ("element", "first_block", "second_block")]
    return np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)])


def _candidates(members: DataFrame, sketches: DataFrame, percent: int,
                connect_only: bool) -> DataFrame:
    """Pairs of nodes with different roots that may be similar; see ``_pairs_of_runs``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            whole = int(np.flatnonzero(_new_run(table))[-1]) if len(table) else 0
            if whole:
                yield _pairs_of_runs(table.slice(0, whole), percent, connect_only)
            rest = table.slice(whole)
        if rest is not None and len(rest):
            yield _pairs_of_runs(rest, percent, connect_only)

    run = ["element", "first_block", "second_block"]
    # Bits are the bulk of a row: only runs that still hold two roots get them.
    undecided = (members.groupBy(*run).agg(F.min("root").alias("low"), F.max("root").alias("high"))
                 .where("low <> high").select(*run))
    bits = sketches.where("node is not null").select("node", "bits").dropDuplicates(["node"])
    return (members.join(undecided, run).join(bits, "node").repartition(*run)
            .sortWithinPartitions(*run, "n_shingles", "node")
            .mapInArrow(search, "a binary, b binary")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _screened(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs that finer parity bits let pass. A long set flips all of its few common bits
    at random; with as many bits as elements, unlike sets show."""
    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y, n in zip(*[batch.column(c).to_pylist() for c in ("fine_a", "fine_b", "sizes")]):
                if x is None or y is None:
                    keep.append(True)
                    continue
                width = min(len(x), len(y))  # more bits fold onto fewer
                x, y = (np.bitwise_xor.reduce(np.frombuffer(v, np.uint8).reshape(-1, width)) for v in (x, y))
                least = -(-percent * n // (100 + percent))
                keep.append(int(np.bitwise_count(x ^ y).sum()) <= n - 2 * least)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    known = sketches.where("node is not null").groupBy("node").agg(
        F.max("fine").alias("fine"), F.max("n_shingles").alias("n"))
    side = lambda c: known.select(F.col("node").alias(c), F.col("fine").alias(f"fine_{c}"),
                                  F.col("n").alias(f"n_{c}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", "fine_a", "fine_b", (F.col("n_a") + F.col("n_b")).alias("sizes"))
            .mapInArrow(screen, "a binary, b binary"))


def _verified(pairs: DataFrame, docs: DataFrame, sketches: DataFrame, words: int,
              percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough.

    One document stands for each node. Its text, which is shorter than its set, goes straight
    to the pairs that need it: twice per pair in all.
    """
    pairs = materialize(_screened(pairs, sketches, percent), "screened-pairs")
    asked = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    nodes = bounded_broadcast(asked.select("node").distinct(), BROADCAST_NODES)
    chosen = (sketches.join(nodes, "node")
              .groupBy("node").agg(F.min(F.struct("doc_id", "key")).alias("one"))
              .select("node", F.col("one.doc_id").alias("_id"), F.col("one.key").alias("_key")))
    asked = bounded_broadcast(materialize(asked.join(chosen, "node"), "compared"), BROADCAST_NODES)
    text_of = lambda side: F.max(F.when(F.col("node") == F.col(side), F.col("text"))).alias(f"text_{side}")
    texts = (docs.select("doc_id", "text")
             .join(asked, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key(F.col("text")) == F.col("_key")))
             .groupBy("a", "b").agg(text_of("a"), text_of("b")))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 50):
            keep = []
            for x, y in zip(*[shingle_sets(batch.column(f"text_{side}"), words) for side in "ab"]):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return texts.mapInArrow(similar, "a binary, b binary")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows of ``similar_documents`` with ``root``, which no two groups share.

    Documents without shingles have a root of null.
    """
    sketches = materialize(_sketches(docs, words, percent, _frequencies(docs, words)), "sketches")
    members = materialize(_members(sketches), "compared-members")
    pairs = materialize(_candidates(members.withColumn("root", F.col("node")), sketches, percent, True),
                        "first-pairs")
    links = materialize(_verified(pairs, docs, sketches, words, percent), "first-links")
    roots = materialize(connected_components(links), "first-components")
    rooted = (members.join(bounded_broadcast(roots, BROADCAST_NODES), "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    pairs = materialize(_candidates(rooted, sketches, percent, False).join(pairs, ["a", "b"], "left_anti"),
                        "second-pairs")
    links = links.union(_verified(pairs, docs, sketches, words, percent))
    roots = materialize(connected_components(links), "components")
    nodes = (sketches.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("low"))
             .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    lowest = nodes.groupBy("root").agg(F.min("low").alias("component_id"))
    # Written before the join: Spark then splits a set that very many documents have.
    named = materialize(nodes.join(lowest, "root").select("node", "root", "component_id"),
                        "named-nodes")
    return sketches.join(named, "node", "left").select(
        "doc_id", "key", "n_shingles", "root",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each document with the group of documents it is linked to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs of
    characters other than ASCII white space, with A-Z lower-cased; a document's set holds its
    distinct ``words``-word shingles, or all its words as one if it has fewer. Documents are
    linked when their sets' intersection is at least ``percent`` % of their union. Returns
    ``doc_id``, ``key`` (the text's hash), ``n_shingles`` and ``component_id``: the smallest
    id reachable by links, itself included. Null, empty and blank texts have no shingles and
    no links. Repeated rows give repeated results; an id of null is linked like others but
    names no component unless it has no other id.
    """
    return _grouped(docs, words, percent).drop("root")


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of ``similar_documents``: its smallest id.

    Documents without words stay, and so do unlike texts that share an id or have none. Columns
    stay as they are.
    """
    found = _grouped(docs, words, percent)
    own_id, own_key = unused_name(docs, "own_id"), unused_name(docs, "own_key")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    stays = (found.where("n_shingles > 0").groupBy("root").agg(F.min(order).alias("one"))
             .select(F.col("one.doc_id").alias(own_id), F.col("one.key").alias(own_key))
             .union(found.where("n_shingles = 0").select("doc_id", "key")).distinct())
    return (docs.join(stays, docs["doc_id"].eqNullSafe(stays[own_id])
                      & (text_key(docs["text"]) == stays[own_key]))
            .dropDuplicates([own_id, own_key]).select(*[docs[c] for c in docs.columns]))
