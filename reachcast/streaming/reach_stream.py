"""Keeping country reach current as hub values arrive.

Country reach of a (period, country) pair depends only on that pair's rows, because
period and country are keys at every level of the cascade. So when new rows arrive,
only the pairs they touch are recomputed and those pairs' rows are replaced in the stored
result; other pairs keep theirs. The stream merges new rows into the stored state of their
pairs (``reach_state``), so no batch reads older rows again. Late rows simply touch their
own period again; nothing is dropped for lateness.

The stored result is partitioned by period and country, and a replacement overwrites
exactly the touched partitions (dynamic partition overwrite), which makes every step
safe to repeat: a replayed micro-batch rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reachcast.plans import reach as R
from reachcast.sources.hub import normalize_hub
from reachcast.sources.schemas import HUB_RESULTS
from reachcast.streaming.reach_state import PAIR, ReachState, StoredReachState

# Hub extracts land in a folder as files named like this.
HUB_FILE_GLOB = "hub_results*.parquet"
RESULT_COLUMNS = PAIR + R.COUNT_COLUMNS


def upsert_pairs(counts: DataFrame, result_path: str) -> None:
    """Replace the stored rows of the pairs in ``counts`` (insert new pairs)."""
    (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PAIR).parquet(result_path))


def read_by_pair(spark: SparkSession, path: str) -> DataFrame:
    """A table partitioned by ``PAIR``, whose values stay text: a country may be ``007``."""
    found = spark.read.parquet(path).schema
    return spark.read.schema(StructType([StructField(f.name, StringType()) if f.name in PAIR else f
                                         for f in found])).parquet(path)


def read_result(spark: SparkSession, result_path: str) -> DataFrame:
    return read_by_pair(spark, result_path).select(*RESULT_COLUMNS)


def incremental_refresh(inputs: R.ReachInputs, rows: DataFrame, state: StoredReachState, step: int,
                        result_path: str) -> None:
    """Merge new ``rows`` into the stored state of the pairs they touch, as its version of
    ``step``, and replace those pairs' results. Only what is stored already needs merging: the
    state of the first rows is stored as it is."""
    new, old = ReachState.of_rows(inputs, rows), state.before(step, rows)
    if old:
        new = new.union(old).merged(len(inputs.bracket_weights.brackets))
    run = state.write(new, step).run(inputs, stored=True)
    upsert_pairs(run.country_counts.select(*RESULT_COLUMNS), result_path)


def start_country_stream(spark: SparkSession, source_dir: str, agelist: DataFrame,
                         agemap: DataFrame, work_dir: str, files_per_batch: int | None = None,
                         available_now: bool = True, file_glob: str = HUB_FILE_GLOB):
    """Start a stream over the hub files in ``source_dir`` (those whose names match
    ``file_glob``; each new extract dropped there, a file or a folder of files, is picked up once) keeping country
    reach in ``work_dir/result``.

    Each micro-batch is merged into the state of the pairs it touches, stored in
    ``work_dir/state``, and those pairs' results are replaced. Progress is kept in
    ``work_dir/checkpoint``; a restarted stream resumes after the last committed batch, and
    a batch that ran but was not committed is repeated with the same outcome.
    """
    state = StoredReachState(spark, f"{work_dir}/state")
    result_path = f"{work_dir}/result"
    reader = (spark.readStream.schema(HUB_RESULTS)
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(f"{source_dir}/{file_glob}")

    def process(batch: DataFrame, epoch_id: int) -> None:
        rows = normalize_hub(batch)
        inputs = R.ReachInputs(hub=rows, agelist=agelist, agemap=agemap)
        incremental_refresh(inputs, rows, state, epoch_id, result_path)

    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), result_path


def run_country_stream(spark: SparkSession, source_dir: str, agelist: DataFrame,
                       agemap: DataFrame, work_dir: str, files_per_batch: int | None = None,
                       file_glob: str = HUB_FILE_GLOB) -> DataFrame:
    """Process every hub file now in ``source_dir`` and return the stored result."""
    query, result_path = start_country_stream(spark, source_dir, agelist, agemap, work_dir,
                                              files_per_batch, file_glob=file_glob)
    query.awaitTermination()
    return read_result(spark, result_path)


def rows_since(hub: DataFrame, cutoff: str) -> DataFrame:
    return hub.filter(F.col("submitted_at") >= F.lit(cutoff).cast("timestamp_ntz"))


def rows_before(hub: DataFrame, cutoff: str) -> DataFrame:
    return hub.filter(F.col("submitted_at") < F.lit(cutoff).cast("timestamp_ntz"))
