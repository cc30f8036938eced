"""Which labelled documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachcast.operators.joins import bounded_broadcast

FOLDS = 5


def fold(doc_id: Column) -> Column:
    """A document's fold, 0 to 4, by its id; fold 0 is held out. An id of null is too."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(FOLDS)), F.lit(0)).cast("int")


def training_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``doc_id``, ``text``, ``label`` and ``fold`` of every labelled document that isn't held out."""
    known = (labels.where(F.col(label).isin(0, 1) & (fold(F.col("doc_id")) > 0))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    return (docs.select("doc_id", "text").join(bounded_broadcast(known), "doc_id")
            .select("doc_id", "text", "label", fold(F.col("doc_id")).alias("fold")))
