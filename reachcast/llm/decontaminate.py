"""Find documents that repeat passages of benchmark items, by winnowing.

Every window of ``window`` consecutive words has ``window - gram + 1`` grams of ``gram``
words. The smallest gram hash of each window is its fingerprint, so a window shared by a
document and an item has the same fingerprint in both: joining fingerprints misses no
shared window. Each match is then extended and compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachcast.llm.text import ascii_lower, text_key
from reachcast.session import materialize

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Fingerprints broadcast at once; a row holds about 25 words.
FINGERPRINTS_PER_PASS = 500_000


def _fingerprint(gram: int, per_window: int) -> tuple[Column, Column]:
    """Of the window at word ``at`` of ``hashes``: its smallest gram hash, and where that is.

    A gram's hash mixes its words' hashes by shifts, so that no higher-order function runs
    for every word. Its low 8 bits make room for the gram's place in the window.
    """
    word = lambda n: F.get("hashes", F.col("at") + n)
    packed = []
    for n in range(per_window):
        mixed = reduce(Column.bitwiseXOR, [F.shiftleft(word(n + j), j) if j else word(n)
                                           for j in range(gram)])
        packed.append(mixed.bitwiseAND(F.lit(-256)).bitwiseOR(F.lit(n)))
    smallest = F.least(*packed) if per_window > 1 else packed[0]
    return F.shiftright(smallest, 8), F.col("at") + smallest.bitwiseAND(F.lit(255)).cast("int")


def _item_fingerprints(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Fingerprints of all items: gram length, hash, and the words around the gram.

    ``context`` holds every item word that a window over the gram can cover, ``lead`` says
    how many come before it, and ``span`` is the window's length. An item shorter than a
    window is one window, found by its first gram.
    """
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                              F.filter(F.split(ascii_lower(F.col("text")), SEPARATORS),
                                       lambda x: x != "").alias("words"))
             .where(F.size("words") > 0).distinct()
             .withColumn("hashes", F.transform("words", lambda x: F.xxhash64(x))))
    per_window = window - gram + 1
    fingerprint, place = _fingerprint(gram, per_window)
    start = F.greatest(F.col("place") - (per_window - 1), F.lit(0))
    long = (items.where(F.size("words") >= window)
            .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - window)))
            .select("item_id", "words", fingerprint.alias("fingerprint"), place.alias("place"))
            .select(F.lit(gram).alias("gram"), "fingerprint", "item_id",
                    F.slice("words", start + 1, F.col("place") - start + window).alias("context"),
                    (F.col("place") - start).alias("lead"), F.lit(window).alias("span")))
    short = items.where(F.size("words") < window).withColumn("at", F.lit(0))
    widths = [short.where(F.size("words") == n if n < gram else F.size("words") >= gram)
              .select(F.lit(-n).alias("gram"), _fingerprint(n, 1)[0].alias("fingerprint"),
                      "item_id", F.col("words").alias("context"), F.lit(0).alias("lead"),
                      F.size("words").alias("span"))
              for n in range(1, gram + 1)]
    return reduce(DataFrame.unionByName, [long.distinct(), *widths])


def _matches(docs: DataFrame, fingerprints: DataFrame, gram: int, per_window: int) -> DataFrame:
    """One row per document, and one per match of a fingerprint with its shared words.

    ``hit`` lists the positions of the document's words inside windows that match in full.
    """
    words = docs.select("doc_id", text_key(F.col("text")).alias("key"),
                        F.split(ascii_lower(F.col("text")), SEPARATORS).alias("words"))
    # Splitting leaves an empty word where a text begins or ends with a separator.
    size = F.coalesce(F.size("words"), F.lit(0))
    edge = lambda at: F.coalesce((F.get("words", at) == "").cast("int"), F.lit(0))
    n_words = (F.when(size < 1, 0).when(size == 1, 1 - edge(F.lit(0)))
               .otherwise(size - edge(F.lit(0)) - edge(size - 1)))
    # explode_outer, since explode adds a filter that repeats the array's whole expression.
    at = F.col("at")
    fingerprint, place = _fingerprint(gram, per_window)
    spread = (words.withColumn("n_words", n_words.cast("long"))
              .withColumn("hashes", F.transform("words", lambda x: F.xxhash64(x)))
              .select("doc_id", "key", "n_words", "words", "hashes",
                      F.posexplode_outer("hashes").alias("at", "own"))
              .select("doc_id", "key", "n_words", "words", "at",
                      fingerprint.alias("fingerprint"), place.alias("place")))
    matched = (spread.join(F.broadcast(fingerprints), "fingerprint", "left")
               .where(F.col("item_id").isNotNull() | at.isNull() | (at == 0))
               .withColumn("start", F.col("place") - F.col("lead"))
               # A slice is cut where the match is found. A higher-order function would run in
               # a later step, to which every match would bring all words of its document.
               .withColumn("nearby", F.slice(
                   "words", F.greatest(F.col("start"), F.lit(0)) + 1,
                   F.array_size("context") + F.least(F.col("start"), F.lit(0))))
               # Neighbouring windows share a fingerprint: extend each match once.
               .select("doc_id", "key", "n_words", "item_id", "start", "span", "context",
                       "nearby").distinct())
    before = F.least(F.col("start"), F.lit(0))
    same = F.transform("context", lambda x, i: F.coalesce(F.get("nearby", i + before) == x,
                                                          F.lit(False)))
    whole = F.filter(F.sequence(F.lit(0), F.size("context") - F.col("span")),
                     lambda p: F.forall(F.sequence(p, p + F.col("span") - 1),
                                        lambda q: F.get("same", q)))
    hit = F.array_distinct(F.flatten(F.transform(whole, lambda p: F.sequence(
        F.col("start") + p, F.col("start") + p + F.col("span") - 1))))
    return (matched.withColumn("same", same)
            .select("doc_id", "key", "n_words", "item_id", hit.alias("hit"))
            .withColumn("item_id", F.when(F.size("hit") > 0, F.col("item_id"))))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                      gram: int = 5) -> DataFrame:
    """For each document, the words that lie in a passage of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Words are runs of digits, letters (A-Z lower-cased) and characters
    beyond ASCII. A passage is any ``window`` consecutive words of an item, or a shorter item
    as a whole. Returns ``doc_id``, ``key`` (the text's hash), ``n_words``, ``hit_words``
    (sorted word positions) and ``item_ids`` (sorted). Null and empty texts have no words;
    rows that repeat both id and text are one document; an empty benchmark hits nothing.

    Documents are scanned once for every 500,000 fingerprints of the benchmark, which are
    broadcast, and never shuffled; item lengths below ``window`` add a scan each for the gram
    lengths that occur.
    """
    fingerprints = materialize(_item_fingerprints(benchmark, window, gram), "fingerprints")
    sizes = {r["gram"]: r["count"] for r in fingerprints.groupBy("gram").count().collect()}
    sizes.setdefault(gram, 0)
    found = []
    for width, count in sorted(sizes.items(), reverse=True):
        passes = -(-count // FINGERPRINTS_PER_PASS) or 1
        for n in range(passes):
            part = fingerprints.where(
                (F.col("gram") == width)
                # Items that share a phrase share its fingerprint, so items are dealt out too.
                & (F.pmod(F.xxhash64("fingerprint", "item_id"), F.lit(passes)) == n)).drop("gram")
            rows = _matches(docs, part, abs(width), window - gram + 1 if width > 0 else 1)
            # Written one by one, so that only one pass's fingerprints are in memory.
            found.append(materialize(rows, "benchmark-matches") if passes > 1 else rows)
    document = ["doc_id", "key", "n_words"]
    return (reduce(DataFrame.unionByName, found)
            .select(*document, "item_id", F.explode_outer("hit").alias("word"))
            .groupBy(*document)
            .agg(F.sort_array(F.collect_set("word")).alias("hit_words"),
                 F.array_sort(F.collect_set("item_id")).alias("item_ids")))


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """At least a twentieth of the words lie in benchmark passages."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``is_contaminated`` names; columns stay as they are."""
    found = (benchmark_overlap(docs, benchmark)
             .where(is_contaminated(F.col("n_words"), F.size("hit_words")))
             .select(F.col("doc_id").alias("_id"), F.col("key").alias("_key")))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"])
                     & (text_key(docs["text"]) == found["_key"]), "left_anti")
