"""Snapshots of a result table kept as changes instead of full copies.

Most rows of a snapshot equal those of the one before, but for their audit dates. So the
history stores how often a row's content occurs only when that changes, and the audit dates
once per snapshot, with the few rows that have others. An unchanged refresh adds one row of
dates, and every snapshot can be rebuilt exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast.session import materialize, read_steps

AUDIT_DATES = ["insert_date", "update_date"]
ALL_STEPS = 2 ** 31 - 1


@dataclass
class SnapshotHistory:
    """The history in ``folder`` of snapshots with columns ``content`` and ``AUDIT_DATES``.

    Each extension is a step with its own folders. Its dates are written last: a step without
    them isn't read, and the next extension replaces it.
    """
    spark: SparkSession
    folder: str
    content: list[str]

    def _stored(self, name: str) -> DataFrame | None:
        dates = read_steps(self.spark, f"{self.folder}/dates", ALL_STEPS)
        steps = dates.agg(F.max("step")).first()[0] + 1 if dates else 0
        return read_steps(self.spark, f"{self.folder}/{name}", steps)

    def _copies(self, at=None) -> DataFrame:
        """Content and copies of the snapshot archived at ``at`` (by default the newest)."""
        changes = self._stored("changes")
        if at is not None:
            changes = changes.where(F.col("since") <= F.lit(at))
        return (changes.groupBy(*self.content).agg(F.max_by("n_copies", "since").alias("n_copies"))
                .where("n_copies > 0"))

    def extend(self, archive: DataFrame) -> None:
        """Add the snapshots of ``archive`` that are newer than all stored ones, oldest first.

        All are compared in one aggregation, with the newest stored snapshot before them.
        """
        stored = self._stored("dates")
        last = stored.agg(F.max("archive_date"), F.max("step")).first() if stored else (None, -1)
        new = archive if last[0] is None else archive.where(F.col("archive_date") > F.lit(last[0]))
        # One value per snapshot, however many rows it has.
        dates = [r[0] for r in new.select("archive_date").distinct().orderBy("archive_date").collect()]
        if not dates:
            return
        step, of_dates = last[1] + 1, F.array(*[F.lit(d) for d in dates])
        counts = materialize(new.groupBy("archive_date", *self.content, *AUDIT_DATES)
                             .agg(F.count(F.lit(1)).alias("n_copies")), "snapshot-rows")
        copies = counts.select(*self.content, "n_copies",
                               F.array_position(of_dates, F.col("archive_date")).cast("int").alias("number"))
        if stored:
            copies = copies.unionByName(self._copies().withColumn("number", F.lit(0)))
        by_number = (copies.groupBy(*self.content, "number").agg(F.sum("n_copies").alias("n"))
                     .groupBy(*self.content)
                     .agg(F.map_from_entries(F.collect_list(F.struct("number", "n"))).alias("held")))
        copies_at = lambda i: F.coalesce(F.try_element_at("held", i), F.lit(0))
        changed = F.filter(F.sequence(F.lit(1), F.lit(len(dates))), lambda i: copies_at(i) != copies_at(i - 1))
        changes = (by_number.withColumn("number", F.explode(changed))
                   .select(*self.content, F.get(of_dates, F.col("number") - 1).alias("since"),
                           copies_at(F.col("number")).alias("n_copies")))
        usual = (counts.groupBy("archive_date", *AUDIT_DATES).agg(F.sum("n_copies").alias("n"))
                 .groupBy("archive_date").agg(F.max_by(F.struct(*AUDIT_DATES), F.struct("n", *AUDIT_DATES))
                                              .alias("usual")))
        others = counts.join(F.broadcast(usual), "archive_date").where(
            ~F.struct(*AUDIT_DATES).eqNullSafe(F.col("usual"))).drop("usual")
        for name, rows in (("changes", changes), ("other_dates", others),
                           ("dates", usual.select("archive_date", "usual.*"))):
            rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/step={step}")

    def changes(self) -> DataFrame:
        """One row per content and longest run of snapshots that hold it equally often.

        ``valid_from`` is the run's first snapshot and ``valid_to`` the first one after it, null
        if the run is still going on.
        """
        steps = self._stored("changes").groupBy(*self.content).agg(
            F.array_sort(F.collect_list(F.struct("since", "n_copies"))).alias("steps"))
        runs = F.transform("steps", lambda s, i: F.struct(
            s["since"].alias("valid_from"), F.get("steps", i + 1)["since"].alias("valid_to"),
            s["n_copies"].alias("n_copies")))
        return (steps.select(*self.content, F.explode(runs).alias("run")).where("run.n_copies > 0")
                .select("run.*", *self.content))

    def snapshot(self, archive_date) -> DataFrame:
        """Every row of one snapshot, repeated rows and audit dates included."""
        of_date = lambda name: self._stored(name).where(F.col("archive_date") == F.lit(archive_date))
        others = of_date("other_dates").select(*self.content, *AUDIT_DATES, "n_copies")
        dates = of_date("dates").select(*AUDIT_DATES).first()
        usual = (self._copies(archive_date)
                 .unionByName(others.select(*self.content, (-F.col("n_copies")).alias("n_copies")))
                 .groupBy(*self.content).agg(F.sum("n_copies").alias("n_copies"))
                 .withColumns({c: F.lit(dates[c]) for c in AUDIT_DATES}))
        return (usual.unionByName(others).where("n_copies > 0")
                .withColumn("copy", F.explode(F.sequence(F.lit(1), "n_copies")))
                .select(*self.content, *AUDIT_DATES))
