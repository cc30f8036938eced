"""Publishing, pruning, restoring and republishing result tables round-trip."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from reachcast import jobs
from reachcast.plans import archive as A
from reachcast.plans.results import reload_staged
from reachcast.sources.tables import read_table

NOW = dt.datetime(2030, 1, 2, 3, 4, 5, 678901)
NOW_SECOND = dt.datetime(2030, 1, 2, 3, 4, 5)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def archive(spark, odd_dir):
    return read_table(spark, odd_dir, "result_archive").cache()


def test_list_snapshots_newest_first(spark, archive):
    listed = A.snapshot_dates(archive).orderBy("snapshot_no").collect()
    dates = [r["archive_date"] for r in listed]
    assert dates == sorted(dates, reverse=True)
    assert [r["snapshot_no"] for r in listed] == list(range(1, len(listed) + 1))
    assert sum(r["row_count"] for r in listed) == archive.count()


def test_publish_archives_replaces_and_prunes(spark, archive):
    store = A.ResultStore.create(spark, "t").load(live=A.newest_snapshot(archive), archive=archive)
    live_before = _rows(store.live())
    new_rows = A.nth_snapshot(archive, 2).drop("archive_date")
    after = store.publish(new_rows, NOW)
    dates = sorted({r["archive_date"] for r in after.select("archive_date").collect()}, reverse=True)
    assert len(dates) == 10 and dates[0] == NOW_SECOND
    stamped = after.filter(F.col("archive_date") == NOW_SECOND).drop("archive_date")
    assert _rows(stamped.select(*store.live().columns)) == live_before
    older = archive.filter(F.col("archive_date").isin(dates[1:]))
    kept = after.filter(F.col("archive_date") != NOW_SECOND)
    assert _rows(kept.select(*archive.columns)) == _rows(older)
    live = store.live()
    assert live.select("insert_date", "update_date").distinct().collect() == [(NOW_SECOND, NOW_SECOND)]
    assert _rows(live.drop("insert_date", "update_date")) == \
        _rows(new_rows.drop("insert_date", "update_date").select(*live.drop("insert_date", "update_date").columns))


def test_prune_twice_is_stable(spark, archive):
    store = A.ResultStore.create(spark, "t").load(archive=archive)
    store.prune(10)
    once = _rows(store.archive())
    store.prune(10)
    assert _rows(store.archive()) == once
    assert store.archive().select("archive_date").distinct().count() == 10


def test_restore_round_trip_and_missing_snapshot(spark, archive):
    store = A.ResultStore.create(spark, "t").load(live=A.newest_snapshot(archive), archive=archive)
    restored = store.restore(3)
    assert _rows(restored) == _rows(A.nth_snapshot(archive, 3).drop("archive_date")
                                    .select(*restored.columns))
    with pytest.raises(ValueError):
        store.restore(99)
    assert _rows(store.live()) == _rows(restored)


def test_invalid_rows_change_nothing(spark, archive):
    store = A.ResultStore.create(spark, "t").load(live=A.newest_snapshot(archive), archive=archive)
    before_live, before_archive = _rows(store.live()), store.archive().count()
    bad = A.newest_snapshot(archive).withColumn("result_type", F.lit(None).cast("string"))
    with pytest.raises(A.ValidationError):
        store.publish(bad, NOW)
    assert _rows(store.live()) == before_live
    assert store.archive().count() == before_archive


def test_reload_staged_parses_flags_and_restamps(spark):
    # Made-up staged rows for the test.
    staged = spark.createDataFrame(
        [(0, "single-year__Project_Reach", "True", 1.005, 1, 2, 3, 4),
         (1, "multi-year_sector_Country_Reach", "False", 2.0, 1, 2, 3, 4),
         (2, "single-year__Program_Meta_GHC", "TRUE", None, 1, 2, 3, 4),
         (3, "single-year__Program_Meta", "", 3.0, 1, 2, 3, 4)],
        "unnamed_0 long, result_type string, is_people string, total double, girls long, "
        "boys long, men long, women long")
    out = {r["result_type"]: r for r in reload_staged(staged, NOW).collect()}
    assert out["single-year__Project_Reach"]["batch_id"] == 111010
    assert out["multi-year_sector_Country_Reach"]["batch_id"] == 113120
    assert out["single-year__Program_Meta_GHC"]["batch_id"] == 122011
    assert [out[k]["is_people"] for k in sorted(out)] == [False, None, None, True]
    assert all(r["insert_date"] == NOW_SECOND and r["update_date"] == NOW_SECOND
               for r in out.values())
    assert "unnamed_0" not in reload_staged(staged, NOW).columns


def test_lasting_store_archives_what_it_published(spark, archive):
    first, second = (A.nth_snapshot(archive, n).drop("archive_date") for n in (3, 2))
    name = f"lasting_{uuid.uuid4().hex[:8]}"
    A.ResultStore.named(spark, name).publish(first, NOW)
    after = A.ResultStore.named(spark, name).publish(second, NOW + dt.timedelta(days=1))
    dates = ["archive_date", "insert_date", "update_date"]
    kept = after.drop(*dates)
    assert _rows(kept) == _rows(first.select(*kept.columns))


def test_restore_indicator_snapshot(spark, odd_dir):
    snapshots = read_table(spark, odd_dir, "indicator_archive")
    dates = sorted({r[0] for r in snapshots.select("archive_date").collect()}, reverse=True)
    restored = jobs.restore_indicator_snapshot(spark, odd_dir, n=2)
    expected = snapshots.filter(F.col("archive_date") == dates[1]).select(*restored.columns)
    assert _rows(restored) == _rows(expected)


def test_republish_staged_indicators(spark, odd_dir):
    staged = read_table(spark, odd_dir, "staged_indicators").collect()
    valid = [r for r in staged if None not in (r["result_type"], r["period"], r["year"])]
    live = jobs.republish_staged_indicators(spark, odd_dir, now=NOW).collect()
    cents = lambda v: None if v is None else round(float(v), 2)
    key = lambda r, flag: repr((r["result_type"], r["period"], r["year"], r["indicator_code"], flag,
                                *[r[c] or 0 for c in ("girls", "boys", "women", "men")],
                                *[cents(r[c]) for c in ("numerator", "denominator", "total")]))
    flags = {"True": True, "False": False}
    assert sorted(key(r, r["is_people"]) for r in live) == \
        sorted(key(r, flags.get(r["is_people"])) for r in valid)
    assert all(r["insert_date"] == NOW_SECOND and r["girls"] is not None for r in live)


def test_new_rows_are_stored_once(spark, archive):
    first, second = (A.nth_snapshot(archive, n).drop("archive_date").withColumn("country_id", F.lit(str(n)))
                     for n in (3, 2))
    store = A.ResultStore.create(spark, "once")
    for number, rows in ((3, first), (2, second), (3, first)):
        store.publish(rows, NOW + dt.timedelta(days=10 - number))
        tables = [t.name for t in spark.catalog.listTables() if t.name.startswith(store.live_table[:-5])
                  and t.name != store.archive_table]
        holders = [t for t in tables if spark.table(t).where(F.col("country_id") == str(number)).count()]
        assert holders == [store.live_table]
        assert store.live().count() == rows.count()


def test_live_table_with_comments_keeps_them(spark, archive):
    store = A.ResultStore.create(spark, "noted").load(live=A.newest_snapshot(archive))
    spark.sql(f"ALTER TABLE {store.live_table} ALTER COLUMN period COMMENT 'fiscal year'")
    new_rows = A.nth_snapshot(archive, 2)
    store.publish(new_rows.drop("archive_date"), NOW)
    comments = {r["col_name"]: r["comment"] for r in spark.sql(f"DESCRIBE {store.live_table}").collect()}
    assert comments["period"] == "fiscal year" and store.live().count() == new_rows.count()
