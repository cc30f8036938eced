"""Words and identities of documents, shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIX = np.uint64(0x9E3779B97F4A7C15)
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
# Texts whose words a task holds at once.
TEXTS_AT_ONCE = 1000


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Texts of ASCII alone take the faster ``lower``."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def stripped(text: Column) -> Column:
    """``text`` without the white space around it, line ends and tabs included."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def text_key(text: Column) -> Column:
    """Tells apart rows that share a document id; never null."""
    return F.xxhash64(text, F.lit(1))


def small_batches(batches: Iterator[pa.RecordBatch],
                  size: int = TEXTS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size``."""
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.slice(start, size)


def batches_of_bytes(batches: Iterator[pa.RecordBatch], column: str,
                     size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts in ``column`` have ``size`` bytes together, or
    one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy())
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, flat, and how many each text has; lower-cased
    (A-Z) unless ``lower`` is false.

    Null and empty texts have none.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    # Trimmed first: that copies a slice of an array, which ``ascii_lower`` would read wrongly.
    texts = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words, counts = lists.flatten(), np.diff(lists.offsets.to_numpy())
    blank = pc.equal(words, "").to_numpy(zero_copy_only=False)
    if blank.any():
        before = np.concatenate([[0], np.cumsum(blank)])
        ends = np.concatenate([[0], np.cumsum(counts)])
        counts = counts - (before[ends[1:]] - before[ends[:-1]])
        words = words.filter(pa.array(~blank))
    return words, counts


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word, equal in every process; each distinct word is hashed once."""
    if not len(words):
        return np.zeros(0, np.uint64)
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    return pd.util.hash_array(distinct, categorize=False)[coded.indices.to_numpy()]


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's set of ``size``-word shingles as sorted 64-bit hashes.

    A text with fewer words, but not none, has its whole word sequence as one shingle.
    """
    words, counts = split_words(texts)
    hashes, ends, sets = hash_words(words), np.cumsum(counts), []
    for end, n in zip(ends, counts):
        own = hashes[end - n:end]
        width = min(size, n)
        if n == 0:
            sets.append(own)
            continue
        mixed = np.full(n - width + 1, width, np.uint64)
        for j in range(width):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + own[j:n - width + 1 + j]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
        sets.append(np.unique(mixed ^ (mixed >> np.uint64(29))))
    return sets
