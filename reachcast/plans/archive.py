"""Publishing result tables: validate, stage, archive, replace, prune; and restore.

A live result table is replaced wholesale on every refresh. Before it is replaced,
its current rows are appended to an archive table partitioned by ``archive_date``, and
only the newest snapshots are kept. Any snapshot can be put back as the live table.

Tables are catalog tables, so dropping an old snapshot drops one partition and
replacing the live table gives the staged one its name. File tables have no transactions, so the
order of steps is what keeps a failure recoverable: new rows are validated and staged
before the live table is touched, the live rows are archived before they are replaced,
and pruning comes last.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from reachcast.functions.labels import audit_timestamp
from reachcast.operators.joins import bounded_broadcast
from reachcast.session import materialize
from reachcast.sources.schemas import AGG_RESULT_CONTRACT, contract_schema

DEFAULT_KEEP = 10
REPORT_COUNTS = ["girls", "boys", "women", "men"]


class ValidationError(ValueError):
    """New rows break the table contract; nothing was changed."""


def broken_rules(df: DataFrame, contract=AGG_RESULT_CONTRACT) -> Column:
    """The rules each row of ``df`` breaks: missing required values and text over length."""
    checks = []
    present = set(df.columns)
    for name, _dtype, max_len, required in contract:
        if name not in present:
            continue
        if required:
            checks.append(F.when(F.col(name).isNull(),
                                 F.struct(F.lit("null_value").alias("rule"),
                                          F.lit(name).alias("column_name"))))
        if max_len is not None:
            checks.append(F.when(F.length(F.col(name)) > max_len,
                                 F.struct(F.lit("too_long").alias("rule"),
                                          F.lit(name).alias("column_name"))))
    return F.array_compact(F.array(*checks))


def contract_violations(df: DataFrame, contract=AGG_RESULT_CONTRACT,
                        key: str | None = None) -> DataFrame:
    """One row per (row, broken rule)."""
    ids = [key] if key else []
    return (df.select(*ids, F.explode(broken_rules(df, contract)).alias("v"))
            .select(*ids, "v.rule", "v.column_name"))


def conform(df: DataFrame, contract=AGG_RESULT_CONTRACT) -> DataFrame:
    """Select the contract's columns in order with their types; absent ones are null."""
    cols = []
    for name, dtype, _max_len, _required in contract:
        if name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def snapshot_dates(archive: DataFrame) -> DataFrame:
    """Distinct archive dates numbered from 1, newest first, with their row counts."""
    counts = archive.groupBy("archive_date").agg(F.count(F.lit(1)).alias("row_count"))
    newest_first = Window.orderBy(F.col("archive_date").desc())
    return counts.select(F.row_number().over(newest_first).cast("int").alias("snapshot_no"),
                         "archive_date", "row_count")


def newest_dates(archive: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` newest distinct archive dates (at most ``keep`` rows)."""
    return (archive.select("archive_date").distinct()
            .orderBy(F.col("archive_date").desc()).limit(keep))


def keep_newest(archive: DataFrame, keep: int = DEFAULT_KEEP) -> DataFrame:
    """Archive rows of the ``keep`` newest snapshots; a broadcast semi-join, since at
    most ``keep`` dates are kept."""
    kept = bounded_broadcast(newest_dates(archive, keep), row_bound=keep)
    return archive.join(kept, on="archive_date", how="left_semi")


def newest_snapshot(archive: DataFrame) -> DataFrame:
    """Rows of the newest snapshot, without ``archive_date``."""
    return keep_newest(archive, 1).drop("archive_date")


def nth_snapshot(archive: DataFrame, n: int) -> DataFrame:
    """Rows of the ``n``-th newest snapshot (1 = newest), with ``archive_date``."""
    chosen = snapshot_dates(archive).filter(F.col("snapshot_no") == n).select("archive_date")
    return archive.join(bounded_broadcast(chosen, row_bound=1), on="archive_date",
                        how="left_semi")


def snapshot_changes(archive: DataFrame, keys: list[str], amounts: list[str],
                     newer: int = 1, older: int = 2) -> DataFrame:
    """Values that differ between two snapshots, numbered from 1, newest first.

    ``keys`` identify a value, null equal to null; rows that share them are added up, nulls
    as 0. ``change`` is 'added' or 'removed' for a value of one snapshot only and 'changed'
    if one of its ``amounts`` differs. ``old_`` and ``new_`` columns hold the sums, null
    where a snapshot lacks the value. A snapshot that doesn't exist has no values. Both
    snapshots go through one aggregation, so nothing is joined.
    """
    chosen = snapshot_dates(archive).where(F.col("snapshot_no").isin(newer, older))
    rows = archive.join(bounded_broadcast(chosen, row_bound=2), "archive_date")
    sides = {"new": F.col("snapshot_no") == newer, "old": F.col("snapshot_no") == older}
    sums = rows.groupBy(*keys).agg(*[
        F.sum(F.when(of_side, F.coalesce(F.col(a), F.lit(0)))).cast("decimal(38,2)").alias(f"{side}_{a}")
        for side, of_side in sides.items() for a in amounts])
    in_old, in_new = (F.col(f"{side}_{amounts[0]}").isNotNull() for side in ("old", "new"))
    differs = reduce(lambda x, y: x | y, [F.col(f"old_{a}") != F.col(f"new_{a}") for a in amounts])
    change = (F.when(~in_old, "added").when(~in_new, "removed").when(differs, "changed"))
    return (sums.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*keys, "change", *[f"{side}_{a}" for a in amounts for side in ("old", "new")]))


def stamped(df: DataFrame, now: dt.datetime, column: str = "archive_date") -> DataFrame:
    """``df`` with ``column`` = ``now`` truncated to the second, placed first."""
    return df.select(audit_timestamp(now).alias(column), *[c for c in df.columns if c != column])


def restamped(df: DataFrame, now: dt.datetime) -> DataFrame:
    """Both audit dates set to ``now`` truncated to the second."""
    ts = audit_timestamp(now)
    return df.withColumns({"insert_date": ts, "update_date": ts})


def _ts_literal(value: dt.datetime) -> str:
    return value.strftime("%Y-%m-%d %H:%M:%S.%f")


@dataclass
class ResultStore:
    """A live result table and its archive, as two catalog tables."""
    spark: SparkSession
    live_table: str
    archive_table: str
    staging_table: str

    @classmethod
    def create(cls, spark: SparkSession, prefix: str = "results") -> "ResultStore":
        """A store with fresh table names (for one run, or for tests)."""
        return cls.named(spark, f"{prefix}_{uuid.uuid4().hex[:12]}")

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "ResultStore":
        """The lasting store of that name; publishing creates its tables when they are
        missing, and archives what is live when they are there."""
        return cls(spark, f"{name}_live", f"{name}_archive", f"{name}_staged")

    @property
    def rejected_table(self) -> str:
        return f"{self.staging_table}_rejected"

    @property
    def former_table(self) -> str:
        """Name of the rows that were live before, until new ones are staged over them."""
        return f"{self.live_table}_former"

    # --- reading
    def live(self) -> DataFrame:
        return self.spark.table(self.live_table)

    def archive(self) -> DataFrame:
        return self.spark.table(self.archive_table)

    # --- writing
    def load(self, live: DataFrame | None = None, archive: DataFrame | None = None) -> "ResultStore":
        """Create the tables from existing rows."""
        if live is not None:
            live.write.mode("overwrite").saveAsTable(self.live_table)
        if archive is not None:
            (archive.write.mode("overwrite").partitionBy("archive_date")
             .saveAsTable(self.archive_table))
        return self

    def drop_snapshot(self, date: dt.datetime) -> None:
        """Drop the archived snapshot of that date, if there is one."""
        if self.spark.catalog.tableExists(self.archive_table):
            self.spark.sql(f"ALTER TABLE {self.archive_table} DROP IF EXISTS PARTITION "
                           f"(archive_date = TIMESTAMP_NTZ '{_ts_literal(date)}')")

    def archive_live(self, now: dt.datetime) -> None:
        """Append every live row to the archive under one timestamp."""
        rows = stamped(self.live(), now)
        if self.spark.catalog.tableExists(self.archive_table):
            rows.select(*self.archive().columns).write.insertInto(self.archive_table)
        else:
            rows.write.partitionBy("archive_date").saveAsTable(self.archive_table)

    def prune(self, keep: int = DEFAULT_KEEP) -> None:
        """Drop every snapshot but the ``keep`` newest, one partition at a time.

        Only the list of snapshot dates (a handful of values) reaches the driver.
        """
        if not self.spark.catalog.tableExists(self.archive_table):
            return
        dated = snapshot_dates(self.archive()).filter(F.col("snapshot_no") > keep)
        for row in dated.select("archive_date").collect():
            self.drop_snapshot(row["archive_date"])

    def stage(self, rows: DataFrame) -> DataFrame:
        """Write new rows to the staging table so a failed publish can be retried."""
        exists = self.spark.catalog.tableExists
        if exists(self.former_table) and not exists(self.staging_table):
            self._rename(self.former_table, self.staging_table)
        rows.write.mode("overwrite").saveAsTable(self.staging_table)
        return self.spark.table(self.staging_table)

    def stage_valid(self, new_rows: DataFrame, now: dt.datetime,
                    contract=AGG_RESULT_CONTRACT) -> DataFrame:
        """Stage new rows in the shape of the contract; fails if one of them breaks it.

        Broken rows are counted as they are written, so a table without any isn't read again."""
        rows = restamped(conform(new_rows, contract), now)
        written = Observation()
        broken = F.count_if(F.size(broken_rules(rows, contract)) > 0).alias("broken")
        staged = self.stage(rows.observe(written, broken))
        violations = contract_violations(staged, contract)
        if written.get.get("broken") != 0 and not violations.isEmpty():
            raise ValidationError("new rows break the result table contract")
        return staged

    def set_aside_invalid(self, rows: DataFrame, contract=AGG_RESULT_CONTRACT) -> DataFrame:
        """Add rows that break the contract to the table of rejected rows, each with its
        broken rules; returns the other rows."""
        checked = materialize(rows.withColumn("broken_rules", broken_rules(rows, contract)),
                              "checked-results")
        (checked.filter(F.size("broken_rules") > 0)
         .write.mode("append").saveAsTable(self.rejected_table))
        return checked.filter(F.size("broken_rules") == 0).drop("broken_rules")

    def replace_live(self, rows: DataFrame) -> None:
        """Replace the live rows, keeping the table's definition."""
        if self.spark.catalog.tableExists(self.live_table):
            rows.select(*self.live().columns).write.insertInto(self.live_table, overwrite=True)
        else:
            rows.write.saveAsTable(self.live_table)

    def _rename(self, table: str, name: str) -> None:
        self.spark.sql(f"ALTER TABLE {table} RENAME TO {name}")

    def _definition(self, table: str) -> tuple:
        columns = self.spark.sql(f"DESCRIBE TABLE {table}").collect()
        return self.spark.catalog.getTable(table).tableType, [tuple(c) for c in columns]

    def staged_to_live(self) -> None:
        """Replace the live rows by the staged ones. Repeated after a stop, this finishes the step.

        The tables change names, so the new rows aren't written a second time; the old ones make
        room when new rows are staged. A live table that is defined in another way than the
        staging table (say, partitioned or with comments) stays and gets a copy of the rows.
        """
        exists = self.spark.catalog.tableExists
        if not exists(self.staging_table):
            return  # it is the live table already
        if exists(self.live_table):
            if (exists(self.former_table)
                    or self._definition(self.live_table) != self._definition(self.staging_table)):
                self.replace_live(self.spark.table(self.staging_table))
                return
            self._rename(self.live_table, self.former_table)
        self._rename(self.staging_table, self.live_table)

    def publish(self, new_rows: DataFrame, now: dt.datetime, keep: int = DEFAULT_KEEP,
                contract=AGG_RESULT_CONTRACT) -> DataFrame:
        """Stage, validate, archive the live rows, replace them, then prune.

        The new rows are written to the staging table first, so the (possibly long)
        computation behind them runs once and a failed publish can be retried from
        the staged copy. Raises ``ValidationError`` before the live table or the
        archive is touched if a staged row breaks the contract. Returns the archive
        after publishing.
        """
        self.stage_valid(new_rows, now, contract)
        if self.spark.catalog.tableExists(self.live_table):
            self.archive_live(now)
        self.staged_to_live()
        self.prune(keep)
        if not self.spark.catalog.tableExists(self.archive_table):
            return self.spark.createDataFrame([], contract_schema(contract, with_archive_date=True))
        return self.archive()

    def restore(self, n: int = 1, now: dt.datetime | None = None) -> DataFrame:
        """Make the ``n``-th newest snapshot the live table, with its original audit
        dates. With ``now`` the current live rows are archived first. Fails, changing
        nothing, if there is no such snapshot."""
        chosen = nth_snapshot(self.archive(), n)
        if chosen.isEmpty():
            raise ValueError(f"there is no snapshot number {n}")
        # Stage first: the chosen rows must not be read while the live table is rewritten.
        staged = self.stage(chosen.drop("archive_date"))
        if now is not None and self.spark.catalog.tableExists(self.live_table):
            self.archive_live(now)
        self.replace_live(staged)
        return self.live()


@dataclass
class Refresh:
    """Replaces several live result tables together, and resumes after a stop.

    ``stores`` and ``contracts`` go by name. A log table under a fixed name records each
    finished step with the date of the new snapshots. Once all new rows are staged, a
    refresh that stops is finished by the next one, from the staged rows.
    """
    stores: dict[str, ResultStore]
    contracts: dict[str, list]
    log_table: str
    STEPS = ("staged", "archived", "replaced", "pruned")

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.stores.values())).spark

    def unfinished(self) -> tuple[dt.datetime, int] | None:
        """Snapshot date of a refresh that stopped, and how many of its steps are done."""
        if not self.spark.catalog.tableExists(self.log_table):
            return None
        last = (self.spark.table(self.log_table).groupBy("snapshot_date")
                .agg(F.max("steps_done").alias("steps_done")).orderBy(F.desc("snapshot_date")).first())
        return None if last is None or last["steps_done"] == len(self.STEPS) else tuple(last)

    def _record(self, date: dt.datetime, steps_done: int) -> None:
        (self.spark.createDataFrame([(date, steps_done, self.STEPS[steps_done - 1])],
                                    "snapshot_date timestamp_ntz, steps_done int, step string")
         .write.mode("append").saveAsTable(self.log_table))

    def _snapshot_date(self, now: dt.datetime) -> dt.datetime:
        """``now`` to the second, or the second after the newest snapshot if that is later."""
        dates = [now.replace(microsecond=0)]
        for store in self.stores.values():
            if self.spark.catalog.tableExists(store.archive_table):
                newest = store.archive().agg(F.max("archive_date")).first()[0]
                dates += [newest.replace(microsecond=0) + dt.timedelta(seconds=1)] if newest else []
        return max(dates)

    def publish(self, new_rows, now: dt.datetime, keep: int = DEFAULT_KEEP) -> None:
        """Finish a stopped refresh, or publish what ``new_rows()`` returns: the new rows of
        each table by name. They are staged and validated before a live table changes; then
        the live rows are archived, replaced, and old snapshots dropped, each step for all
        tables before the next."""
        stopped = self.unfinished()
        if stopped is None:
            for name, rows in new_rows().items():
                self.stores[name].stage_valid(rows, now, self.contracts[name])
            stopped = self._snapshot_date(now), 1
            self._record(*stopped)
        date, done = stopped
        for number, step in enumerate((self._archive, self._replace, self._prune), start=2):
            if number > done:
                step(date, keep)
                self._record(date, number)

    def _archive(self, date: dt.datetime, keep: int) -> None:
        for store in self.stores.values():
            if self.spark.catalog.tableExists(store.live_table):
                store.drop_snapshot(date)  # what a stopped attempt at this step left
                store.archive_live(date)

    def _replace(self, date: dt.datetime, keep: int) -> None:
        for store in self.stores.values():
            store.staged_to_live()

    def _prune(self, date: dt.datetime, keep: int) -> None:
        for store in self.stores.values():
            store.prune(keep)

    def report(self) -> DataFrame:
        """Rows and sums per table, snapshot (0 is the live table, 1 the newest archived
        one) and batch number."""
        parts = []
        for name, store in self.stores.items():
            live = store.live().withColumn("snapshot_no", F.lit(0))
            tables = [live]
            if self.spark.catalog.tableExists(store.archive_table):
                numbers = snapshot_dates(store.archive()).drop("row_count")
                tables.append(store.archive().join(F.broadcast(numbers), "archive_date"))
            parts += [t.select(F.lit(name).alias("table_name"), "snapshot_no", "batch_id",
                               *REPORT_COUNTS, "total") for t in tables]
        return (reduce(DataFrame.unionByName, parts).groupBy("table_name", "snapshot_no", "batch_id")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in REPORT_COUNTS],
                     F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,2)").alias("total")))
