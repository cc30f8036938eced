"""A refresh replaces both result tables together and is finished after a stop."""

import datetime as dt
import uuid

import pytest

from reachcast import jobs
from reachcast.plans import archive as A
from reachcast.sources.tables import read_table

NOW = dt.datetime(2030, 1, 2, 3, 4, 5)


def _snapshot(spark, odd_dir, n):
    tables = {"agg_results": "result_archive", "indicator_results": "indicator_archive"}
    return {name: A.nth_snapshot(read_table(spark, odd_dir, table), n).drop("archive_date")
            for name, table in tables.items()}


def _report(refresh):
    return {(r["table_name"], r["snapshot_no"], r["batch_id"]): tuple(r)[3:]
            for r in refresh.report().collect()}


@pytest.mark.parametrize("step", ["_archive", "_replace", "_prune"])
def test_next_refresh_finishes_a_stopped_one(spark, odd_dir, monkeypatch, step):
    refresh = jobs.lasting_refresh(spark, f"stopped_{uuid.uuid4().hex[:8]}")
    refresh.publish(lambda: _snapshot(spark, odd_dir, 3), NOW)
    before = _report(refresh)

    whole = getattr(A.Refresh, step)

    def stops_half_way(self, date, keep):
        first = dict(list(self.stores.items())[:1])
        whole(A.Refresh(first, self.contracts, self.log_table), date, keep)
        raise ConnectionError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(A.Refresh, step, stops_half_way)
        with pytest.raises(ConnectionError):
            refresh.publish(lambda: _snapshot(spark, odd_dir, 2), NOW + dt.timedelta(days=1))
    # New rows aren't computed again: the staged ones are published.
    refresh.publish(lambda: pytest.fail("computed again"), NOW + dt.timedelta(days=2))
    after = _report(refresh)
    assert {k[0::2]: v for k, v in after.items() if k[1] == 1} == \
        {k[0::2]: v for k, v in before.items() if k[1] == 0}
    expected = jobs.lasting_refresh(spark, f"plain_{uuid.uuid4().hex[:8]}")
    expected.publish(lambda: _snapshot(spark, odd_dir, 2), NOW)
    assert {k: v for k, v in after.items() if k[1] == 0} == _report(expected)
    assert refresh.unfinished() is None and {k[1] for k in after} == {0, 1}


def test_invalid_rows_of_one_table_leave_both_alone(spark, odd_dir):
    refresh = jobs.lasting_refresh(spark, f"invalid_{uuid.uuid4().hex[:8]}")
    refresh.publish(lambda: _snapshot(spark, odd_dir, 2), NOW)
    before = _report(refresh)
    bad = _snapshot(spark, odd_dir, 1)
    bad["indicator_results"] = bad["indicator_results"].drop("period")
    with pytest.raises(A.ValidationError):
        refresh.publish(lambda: bad, NOW + dt.timedelta(days=1))
    assert _report(refresh) == before


def test_swapping_snapshots_swaps_added_and_removed(spark, odd_dir):
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    forward = jobs.snapshot_changes(spark, odd_dir).collect()
    back = jobs.snapshot_changes(spark, odd_dir, newer=2, older=1).collect()
    turned = [(*r[:7], swap[r["change"]], r["new_numerator"], r["old_numerator"], r["new_total"],
               r["old_total"]) for r in back]
    assert forward and sorted(map(repr, map(tuple, forward))) == sorted(map(repr, turned))
    oldest = jobs.snapshot_changes(spark, odd_dir, newer=12, older=13).collect()
    assert {r["change"] for r in oldest} == {"added"}


@pytest.mark.parametrize("rows", ["period = 'FY23'", "false"])
def test_valid_rows_are_not_read_again_once_staged(spark, odd_dir, monkeypatch, rows):
    new_rows = _snapshot(spark, odd_dir, 1)["agg_results"].where(rows)
    evaluated = []
    monkeypatch.setattr(type(new_rows), "isEmpty", lambda df: evaluated.append(df))
    store = A.ResultStore.create(spark, "checked")
    for _ in range(2):  # into a new staging table, and over an old one
        assert store.stage_valid(new_rows, NOW).count() == new_rows.count()
    assert not evaluated
