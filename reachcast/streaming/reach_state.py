"""Stored reach state into which newly arrived hub rows merge.

Reach needs only two things of the rows behind it: per project the sum or the maximum of
their people in each age bracket, and per programme its latest household figures. Both merge:
sums add up, maxima and latest rows are compared. So the state of a (period, country) pair
is stored after every step that touched it, and the next step reads that state and its own
new rows, never the older rows again.

A step writes a new version of the pairs it touched and leaves older ones alone. Repeating
a step reads the versions before it and overwrites its own, so it gives the same state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast.operators import cascade as C
from reachcast.operators.demographics import latest_household_rows
from reachcast.plans import reach as R
from reachcast.session import read_steps

PAIR = ["period", "country"]
PROGRAM = "ivs_program_code"


@dataclass
class ReachState:
    """Mergeable reach of (period, country) pairs, or of finer groups of rows.

    ``cells`` hold sums or maxima of people per project, with an entry per age bracket,
    ``household`` the latest household figures per programme.
    """
    cells: DataFrame
    household: DataFrame

    @classmethod
    def of_rows(cls, inputs: R.ReachInputs, rows: DataFrame, keys: list[str] = PAIR) -> "ReachState":
        """The state that ``rows`` alone give, per ``keys``."""
        flagged = inputs.flagged(rows).withColumn("shift", F.lit(0))
        valid = flagged.filter(F.col("invalid_reason").isNull())
        columns = dict.fromkeys([*keys, PROGRAM, *R.HOUSEHOLD_INPUT_COLUMNS])
        return cls(R.spread_extremes(valid, keys, inputs.bracket_weights),
                   latest_household_rows(flagged.select(*columns), [*keys, PROGRAM]))

    def union(self, other: "ReachState") -> "ReachState":
        return ReachState(self.cells.unionByName(other.cells),
                          self.household.unionByName(other.household))

    def map(self, change) -> "ReachState":
        """The state with ``change`` applied to both of its tables."""
        return ReachState(change(self.cells), change(self.household))

    def merged(self, brackets: int) -> "ReachState":
        """One row per pair and project, and per pair and programme."""
        cells = C.roll_up(self.cells, [*PAIR, *C.PROJECT_KEYS], brackets)
        household = self.household.groupBy(*PAIR, PROGRAM).agg(
            F.max_by("last", "last_row_id").alias("last"),
            F.max("last_row_id").alias("last_row_id"), F.max("spn_flag").alias("spn_flag"))
        return ReachState(cells, household)

    def run(self, inputs: R.ReachInputs, dims: tuple[str, ...] = (), stored: bool = False) -> R.ReachRun:
        """The reach cascade over this state; ``stored`` tells that its cells are written and
        have one row per project."""
        return R.ReachRun(self.cells, inputs.bracket_weights, dims=dims,
                          shared_extremes=self.cells, shared_household=self.household,
                          rolled_up=stored)


@dataclass
class StoredReachState:
    """Versions of the state in ``folder``, one per step and touched pair."""
    spark: SparkSession
    folder: str

    def write(self, state: ReachState, step: int) -> ReachState:
        """Store ``state`` as the version of ``step`` and read it back."""
        for name in ("cells", "household"):
            getattr(state, name).write.mode("overwrite").parquet(f"{self.folder}/{name}/step={step}")
        return ReachState(*[self.spark.read.parquet(f"{self.folder}/{name}/step={step}")
                            for name in ("cells", "household")])

    def before(self, step: int, touched: DataFrame) -> ReachState | None:
        """State of the ``touched`` pairs as the last earlier step left it; None if there is
        no earlier step."""
        stored = [read_steps(self.spark, f"{self.folder}/{name}", step)
                  for name in ("cells", "household")]
        if None in stored:
            return None
        # Every row counts for its programme's household figures, so these name all pairs.
        versions = (stored[1].join(touched.select(*PAIR).distinct(), PAIR, "left_semi")
                    .groupBy(*PAIR).agg(F.max("step").alias("step")))
        return ReachState(*[table.join(versions, [*PAIR, "step"]).drop("step") for table in stored])
