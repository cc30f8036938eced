"""Find stretches of a text that repeat with a period, such as a phrase said ten times over.

A run is a stretch of words in which words one period apart are equal, as long as it can be
made. Candidates come from internal pattern matching. Blocks of 8, 16, 32 ... words on a
grid ask where they occur again within the window behind them; any run holds a block whose
next copy lies one period on. The questions go to a wavelet tree over the suffix array of the
words (the first position at or after a given one, among suffixes that begin with the block).
Where a block occurs many times in one window, its copies form an arithmetic progression, and
the ends of that progression's stretch give the candidate periods.

The texts of a batch are handled together: a word counts as different in every text, so no
match crosses from one text into another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reachcast.llm.text import MIX, batches_of_bytes, split_words

FIRST_BLOCK = 8
# Any run holds a block of FIRST_BLOCK words on the grid and its copy if it is this long.
LEAST_LENGTH = 3 * FIRST_BLOCK
LEAST_REPEATS = 3
# Words whose suffixes are sorted at once; a longer text is sorted alone.
WORDS_AT_ONCE = 1 << 19


class Repeats:
    """Equal blocks of a sequence of words: names of all blocks of 1, 2, 4 ... words, and the
    suffix array with its wavelet tree."""

    def __init__(self, words: np.ndarray):
        n = self.size = len(words)
        names = np.unique(words, return_inverse=True)[1]
        self.names, width = [names.astype(np.int32)], 1
        while names.max() < n - 1:  # until every block occurs once
            following = np.full(n, -1)
            following[:n - width] = names[width:]
            names = np.unique(names * np.int64(n + 1) + following + 1, return_inverse=True)[1]
            self.names.append(names.astype(np.int32))
            width *= 2
        self.suffixes = np.empty(n, np.int32)
        self.suffixes[names] = np.arange(n)
        # One level per bit, highest first: how many zeros come before each place.
        self.zeros, left = [], self.suffixes
        for bit in reversed(range(max(1, int(n - 1).bit_length()))):
            zero = (left >> bit) & 1 == 0
            self.zeros.append((bit, np.concatenate([[0], np.cumsum(zero)]).astype(np.int32)))
            left = np.concatenate([left[zero], left[~zero]])

    def interval(self, level: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the suffix array of all copies of the blocks of 2^``level`` words."""
        ordered = self.names[level][self.suffixes]
        own = self.names[level][at]
        return np.searchsorted(ordered, own, "left"), np.searchsorted(ordered, own, "right")

    def count_before(self, low: np.ndarray, high: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How many suffixes in ``low`` to ``high`` start before ``position``."""
        found = np.where(position >= self.size, high - low, 0)
        inside = position < self.size
        for bit, zeros in self.zeros:
            zero_low, zero_high = zeros[low], zeros[high]
            one = (position >> bit) & 1 == 1
            found = found + np.where(inside & one, zero_high - zero_low, 0)
            low = np.where(one, zeros[-1] + low - zero_low, zero_low)
            high = np.where(one, zeros[-1] + high - zero_high, zero_high)
        return found

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The ``n``-th smallest start (from 0) among the suffixes in ``low`` to ``high``."""
        start = np.zeros(len(low), np.int64)
        for bit, zeros in self.zeros:
            zero_low, zero_high = zeros[low], zeros[high]
            one = n >= zero_high - zero_low
            n = np.where(one, n - (zero_high - zero_low), n)
            start |= one.astype(np.int64) << bit
            low = np.where(one, zeros[-1] + low - zero_low, zero_low)
            high = np.where(one, zeros[-1] + high - zero_high, zero_high)
        return start

    def stretch(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the stretch around ``at`` that has ``period``."""
        end, start = at + period, at.copy()
        for level in reversed(range(len(self.names))):
            names, width = self.names[level], 1 << level
            inside = end < self.size
            same = inside & (names[np.where(inside, end - period, 0)] == names[np.where(inside, end, 0)])
            end = np.where(same, end + width, end)
            back = start - width
            inside = back >= 0
            other = np.where(inside, back + period, 0)
            inside &= other < self.size
            same = inside & (names[np.where(inside, back, 0)] == names[np.where(inside, other, 0)])
            start = np.where(same, back, start)
        return start, end


def runs_of(words: np.ndarray, least_length: int = LEAST_LENGTH,
            least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Start, length and smallest period of every run in ``words``, one row each, in order of
    start and period."""
    none = np.zeros((0, 3), np.int64)
    if len(words) < least_length:
        return none
    text, found = Repeats(words), []
    for level in range(FIRST_BLOCK.bit_length() - 1, len(text.names) - 1):
        width = 1 << level
        block = np.arange(0, len(words) - width + 1, width)
        low, high = text.interval(level, block)
        again = high - low > 1
        block, low, high = block[again], low[again], high[again]
        if not len(block):
            break  # longer blocks have no copies either
        if width == FIRST_BLOCK:  # short periods: the very next copy
            after = text.count_before(low, high, block + 1)
            near = after < high - low
            found.append((block[near], text.nth(low[near], high[near], after[near]) - block[near]))
        before = text.count_before(low, high, block + width)
        copies = text.count_before(low, high, block + 2 * width) - before
        for n in (1, 2):
            some = copies >= n
            copy = text.nth(low[some], high[some], before[some] + n - 1)
            found.append((block[some], copy - block[some]))
        many = copies > 2
        if many.any():
            at, (low, high, before) = block[many], (x[many] for x in (low, high, before))
            first, second = text.nth(low, high, before), text.nth(low, high, before + 1)
            own, theirs = (text.stretch(x, second - first) for x in (at, first))
            found += [(at, b - a) for a, b in zip(own, theirs)]
    if not found:
        return none
    at, period = (np.concatenate(parts).astype(np.int64) for parts in zip(*found))
    possible = (period > 0) & (at + period < len(words))
    at, period = at[possible], period[possible]
    start, end = text.stretch(at, period)
    long = end - start >= np.maximum(least_length, least_repeats * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))  # of equal stretches, the smallest period counts
    start, end, period = start[order], end[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    runs = np.stack([start, end - start, period], axis=1)[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeating(codes: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """Texts in which some block of ``FIRST_BLOCK`` words on the grid occurs again; only these
    can hold runs. Blocks are compared by hash, so a few texts may be named in vain."""
    n = len(codes) - FIRST_BLOCK + 1
    if n <= 0:
        return np.zeros(texts, bool)
    mixed = text_of[:n].astype(np.uint64)
    for j in range(FIRST_BLOCK):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + codes[j:n + j].astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
    grid, ordered = mixed[::FIRST_BLOCK], np.sort(mixed)
    place = np.searchsorted(ordered, grid)
    again = (place + 1 < n) & (ordered[np.minimum(place + 1, n - 1)] == grid)
    return np.bincount(text_of[:n:FIRST_BLOCK][again], minlength=texts) > 0


def _runs_by_text(codes: np.ndarray, counts: np.ndarray, least_length: int,
                  least_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of the texts of a batch, and the text of each; starts count from the batch's
    first word."""
    ends = np.cumsum(counts)
    starts = ends - counts
    text_of = np.repeat(np.arange(len(counts)), counts)
    chosen = np.flatnonzero(_repeating(codes, text_of, len(counts)) & (counts >= least_length))
    found, own, first = [np.zeros((0, 3), np.int64)], [np.zeros(0, np.int64)], 0
    while first < len(chosen):
        total = np.cumsum(counts[chosen[first:]])
        last = first + max(1, int(np.searchsorted(total, WORDS_AT_ONCE, "right")))
        group = chosen[first:last]
        place = np.concatenate([np.arange(starts[t], ends[t]) for t in group])
        words = codes[place].astype(np.int64) + text_of[place] * np.int64(codes.max() + 1)
        runs = runs_of(words, least_length, least_repeats)
        runs[:, 0] = place[runs[:, 0]]
        found.append(runs)
        own.append(text_of[runs[:, 0]])
        first = last
    return np.concatenate(found), np.concatenate(own)


def find_periodic_runs(docs: DataFrame, least_length: int = LEAST_LENGTH,
                       least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Periodic runs of every text, and the text with each run cut to its first period.

    ``docs`` has ``doc_id`` and ``text``. Words are what stands between ASCII white space.
    A run has ``least_length`` words (24 or more) and ``least_repeats`` periods (3 or more);
    its period is its smallest one, and no neighbouring word extends it. Returns per row:
    ``doc_id``, ``runs`` (start, counted from 0, length and period, in this order) and
    ``collapsed``, the remaining words joined by single spaces. Texts are handled whole,
    however long. Null and empty texts have no runs and an empty ``collapsed``. Repeated rows
    each give a row; other columns are left out.
    """
    if least_length < LEAST_LENGTH or least_repeats < LEAST_REPEATS:
        raise ValueError(f"runs need {LEAST_LENGTH} words and {LEAST_REPEATS} periods at least")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of_bytes(batches, "text"):
            words, counts = split_words(batch.column("text"), lower=False)
            codes = words.dictionary_encode().indices.to_numpy() if len(words) else np.zeros(0, int)
            runs, text_of = _runs_by_text(codes, counts, least_length, least_repeats)
            starts = np.cumsum(counts) - counts
            steps = np.zeros(len(words) + 1, np.int64)
            np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
            np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(steps[:-1]) == 0
            ends = np.concatenate([[0], np.cumsum(counts)])
            left = np.concatenate([[0], np.cumsum(kept)])[ends]
            texts = pc.binary_join(
                pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))),
                pa.scalar(" ", words.type))
            runs[:, 0] -= starts[text_of]
            offsets = np.concatenate([[0], np.cumsum(np.bincount(text_of, minlength=len(counts)))])
            fields = [pa.field(name, pa.int64()) for name in ("start", "length", "period")]
            listed = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()),
                pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], fields=fields))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), listed, texts.cast(pa.string())],
                                             names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
              "collapsed string")
