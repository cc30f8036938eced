"""The history of snapshots gives back every snapshot and grows only by what changes."""

import datetime as dt

from pyspark.sql import functions as F

from reachcast.plans.history import AUDIT_DATES, SnapshotHistory
from reachcast.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_round_trip_in_one_or_more_steps(spark, odd_dir, scratch):
    archive = read_table(spark, odd_dir, "indicator_archive").cache()
    content = [c for c in archive.columns if c not in ("archive_date", *AUDIT_DATES)]
    dates = sorted(r[0] for r in archive.select("archive_date").distinct().collect())
    whole = SnapshotHistory(spark, f"{scratch}/whole", content)
    whole.extend(archive)
    steps = SnapshotHistory(spark, f"{scratch}/steps", content)
    for date in (dates[0], dates[4], dates[4], dates[-1]):
        steps.extend(archive.where(F.col("archive_date") <= F.lit(date)))
    assert _rows(steps.changes()) == _rows(whole.changes())
    for date in (dates[0], dates[5], dates[-1]):
        own = archive.where(F.col("archive_date") == F.lit(date)).select(*content, *AUDIT_DATES)
        assert _rows(steps.snapshot(date)) == _rows(own)

    before = _rows(steps.changes())
    later = dates[-1] + dt.timedelta(days=14)
    same = (archive.where(F.col("archive_date") == F.lit(dates[-1]))
            .withColumns({c: F.lit(later) for c in ("archive_date", *AUDIT_DATES)}))
    steps.extend(same)
    assert _rows(steps.changes()) == before
    assert _rows(steps.snapshot(later)) == _rows(same.select(*content, *AUDIT_DATES))
