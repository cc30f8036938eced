"""Count tokens of a unigram vocabulary without tokenizing every word.

A text's pre-tokens (words with their leading space) repeat a lot and share beginnings. Each
batch's distinct pre-tokens are visited in the order of a depth-first walk through their trie;
the best score and token count of every prefix on the current path stay on a stack, so each
shared prefix is computed once. Only the counts at the ends of pre-tokens are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Log-probability of each byte of a letter that no piece covers.
BYTE_SCORE = -20.0


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probability of each ordinary piece of a SentencePiece vocabulary file.

    Pieces are listed by falling frequency, so Zipf's law gives a piece's probability from
    its place; no text is needed to estimate it.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / n for n in range(1, len(pieces) + 1)))
    return {piece: -math.log(n) - total for n, piece in enumerate(pieces, start=1)}


def count_pieces(pretokens: list[str], scores: dict[str, float]) -> list[int]:
    """How many tokens the likeliest segmentation of each distinct pre-token has.

    Segmentations of the same score take the one with fewer tokens.
    """
    longest = max(map(len, scores), default=1)
    order = sorted(range(len(pretokens)), key=pretokens.__getitem__)
    counts, best, path = [0] * len(pretokens), [(0.0, 0)], ""
    for place in order:
        word = pretokens[place]
        shared = 0
        for a, b in zip(path, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            before = best[end - 1]
            top = (before[0] + BYTE_SCORE * size, before[1] - size)
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    before = best[start]
                    found = (before[0] + score, before[1] - 1)
                    if found > top:
                        top = found
            best.append(top)
        counts[place], path = -best[-1][1], word
    return counts


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_pretokens`` and ``n_tokens`` of every row of ``docs``.

    Pre-tokens are runs of characters other than ASCII white space. Null, empty and blank
    texts have no tokens. A letter outside the vocabulary counts as its UTF-8 bytes. Documents
    stay where they are read: there is no shuffle, and a task holds one batch at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            lists = pc.ascii_split_whitespace(texts)
            coded = lists.flatten().dictionary_encode()
            words = coded.dictionary.to_pylist()
            tokens = np.array([0 if not w else n for w, n in zip(
                words, count_pieces([SPACE + w for w in words], shared.value))], np.int64)
            index = coded.indices.to_numpy()
            ends = lists.offsets.to_numpy()
            sums = [np.concatenate([[0], np.cumsum(values[index])])
                    for values in (np.array([w != "" for w in words], np.int64), tokens)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums]],
                names=["doc_id", "n_pretokens", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        count, f"doc_id {id_type}, n_pretokens long, n_tokens long")
