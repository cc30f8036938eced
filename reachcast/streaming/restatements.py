"""How country reach was restated as deliveries of hub rows arrived.

Reported values reach the hub in batches, some long after their fiscal year and some twice.
Each batch restates the reach of the years and countries it has new rows for. Every
restatement is kept, so a reader can see what was known when.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachcast.operators.demographics import deal_out
from reachcast.operators.joins import bounded_broadcast
from reachcast.plans import reach as R
from reachcast.session import materialize, read_steps
from reachcast.streaming.reach_state import PAIR, PROGRAM, ReachState, StoredReachState

COLUMNS = ["batch_time", *PAIR, *R.COUNT_COLUMNS, "previous_total"]


def restate_reach(inputs: R.ReachInputs, deliveries: DataFrame, work_dir: str,
                  batches_per_step: int | None = None) -> DataFrame:
    """Take in all deliveries after the last finished one and return every restatement.

    ``deliveries`` name the batch (``batch_time``) in which each ``row_id`` of the hub
    arrived. A row counts from its earliest batch on. There is one restatement per batch,
    period and country with newly arrived valid rows: the reach of all rows arrived so far,
    and the total of the restatement before it.

    Batches are taken in by order of time, up to ``batches_per_step`` at once (by default
    all that wait). Each step stores its restatements and the state of the pairs it touched
    below ``work_dir``, and its last batch when both are complete. After a stop, the next
    call goes on from there; a batch delivered again changes nothing. So any division into
    steps and calls gives the same rows.
    """
    spark = deliveries.sparkSession
    state = StoredReachState(spark, f"{work_dir}/state")
    progress, results = f"{work_dir}/progress", f"{work_dir}/restatements"
    arrivals = materialize(deliveries.groupBy("row_id").agg(F.min("batch_time").alias("batch_time")),
                           "first-arrivals")
    finished = read_steps(spark, progress, 2 ** 31 - 1)
    last = finished.agg(F.max("step").alias("step"), F.max("batch_time").alias("batch_time")).first() \
        if finished else None
    step = last["step"] + 1 if last else 0
    waiting = arrivals.where(F.col("batch_time") > F.lit(last["batch_time"])) if last else arrivals
    # One value per delivery batch, however many rows it has.
    times = [r[0] for r in waiting.select("batch_time").distinct().orderBy("batch_time").collect()]
    size = batches_per_step or max(1, len(times))
    for start in range(0, len(times), size):
        own = times[start:start + size]
        new = waiting.where(F.col("batch_time").between(F.lit(own[0]), F.lit(own[-1])))
        _take_in(inputs, inputs.hub.join(new, "row_id"), state, results, step)
        (spark.createDataFrame([(own[-1],)], "batch_time timestamp_ntz")
         .write.mode("overwrite").parquet(f"{progress}/step={step}"))
        step += 1
    stored = read_steps(spark, results, step)
    if stored is None:
        return (inputs.hub.select(F.lit(None).cast("timestamp_ntz").alias("batch_time"), *PAIR,
                                  *[F.lit(0).cast("long").alias(c) for c in COLUMNS[3:]])
                .where("false"))
    return stored.select(*COLUMNS)


def _take_in(inputs: R.ReachInputs, rows: DataFrame, state: StoredReachState, results: str,
             step: int) -> None:
    """Store the restatements of newly arrived ``rows`` and the state after them."""
    spark = rows.sparkSession
    new = ReachState.of_rows(inputs, rows, [*PAIR, "batch_time"]).map(
        lambda table: materialize(table, "arrived"))
    old = state.before(step, new.household)
    known = new.map(lambda table: table.withColumnRenamed("batch_time", "arrived"))
    if old:
        known = known.union(old.map(
            lambda table: table.withColumn("arrived", F.lit(None).cast("timestamp_ntz"))))
    # Only valid rows have cells. What arrived up to a restatement's batch counts for it, so
    # a pair's state is repeated once per batch that restates it, after it is dealt out by
    # programme, so the repeated rows don't travel.
    restated = bounded_broadcast(materialize(new.cells.select(*PAIR, "batch_time").distinct(),
                                             "restated-pairs"))
    so_far = F.col("arrived").isNull() | (F.col("arrived") <= F.col("batch_time"))
    counts = (known.map(lambda table: deal_out(table, [*PAIR, PROGRAM])
                        .join(restated, PAIR).where(so_far).drop("arrived"))
              .run(inputs, dims=("batch_time",)).country_counts.select(*COLUMNS[:-1]))
    earlier = read_steps(spark, results, step)
    if earlier:
        before = earlier.groupBy(*PAIR).agg(F.max_by("total", "batch_time").alias("last_total"))
        counts = counts.join(before, PAIR, "left")
    else:
        counts = counts.withColumn("last_total", F.lit(None).cast("long"))
    in_order = Window.partitionBy(*PAIR).orderBy("batch_time")
    (counts.withColumn("previous_total", F.coalesce(F.lag("total").over(in_order), "last_total"))
     .select(*COLUMNS).write.mode("overwrite").parquet(f"{results}/step={step}"))
    state.write(known.merged(len(inputs.bracket_weights.brackets)), step)
