"""Zoned streams of the parent-indicator cascade agree with the zones they form."""

import pytest
from pyspark.sql import functions as F

from reachcast import jobs

ZONE = jobs.META_KEYS + ["overlap"]


@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
def test_streams_make_up_their_zones(spark, request, folder):
    base = request.getfixturevalue(folder)
    streams = jobs.meta_zone_streams(spark, base)
    zones = jobs.meta_zone(spark, base)
    assert set(streams.select("funding").distinct().toPandas()["funding"]) <= {"SPN", "PNS", "GNT"}
    per_zone = streams.groupBy(*ZONE).agg(F.max("total").alias("largest"),
                                          F.sum("total").alias("summed"),
                                          F.count(F.lit(1)).alias("n_streams"))
    cond = [zones[k].eqNullSafe(per_zone[k]) for k in ZONE]
    joined = zones.join(per_zone, on=cond, how="full")
    rows = joined.select(zones["p_np"].alias("p_np"), per_zone["p_np"].alias("stream_p_np"),
                         "total", "largest", "summed", "n_streams").collect()
    assert rows
    for r in rows:
        assert r["p_np"] is not None and r["stream_p_np"] is not None  # same zones on both sides
        if r["p_np"] == "non-people":
            assert r["total"] == r["summed"]  # things add up over the streams
        else:
            assert r["total"] >= r["largest"]  # people: the zone is the largest stream, per cell
            if r["n_streams"] == 1:
                assert r["total"] == r["largest"]
