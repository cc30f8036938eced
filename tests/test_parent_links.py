"""Suggested parent indicators against a comparison of every pair (all rows are invented)."""

import random

from builders import hub_frame

from reachcast.operators.parent_links import suggest_parent_links


def _expected(rows):
    words, links, counts = {}, {}, {}
    for row in rows:
        code = row["indicator_code"]
        words.setdefault(code, set()).update((row["indicator_statement"] or "").lower().split())
        links.setdefault(code, set()).update({row["meta_link"]} if "IVS" in (row["meta_link"] or "") else ())
        counts[code] = counts.get(code, 0) + 1
    out = []
    for code in (c for c in words if not links[c]):
        scored = [(-len(words[code] & words[c]) / len(words[code] | words[c]), c)
                  for c in words if links[c] and words[code] & words[c]]
        apart, other = min(scored, default=(None, None))
        out.append((code, other and min(links[other]), other, other and -apart, counts[code]))
    return sorted(out)


def _suggested(spark, rows):
    return sorted(map(tuple, suggest_parent_links(hub_frame(spark, rows)).collect()))


def _row(code, statement, link=None):
    return {"indicator_code": code, "indicator_statement": statement, "meta_link": link}


def test_matches_every_pair(spark):
    pick = random.Random(5)
    rare_to_common = [f"w{int(40 * pick.random() ** 2)}" for _ in range(400)]
    rows = []
    for i in range(240):
        statement = " ".join(pick.choices(rare_to_common, k=pick.randint(1, 12)))
        link = pick.choice([None, None, "n/a", "IVS-2", "IVS-1", "ivs-3"])
        rows.append(_row(f"I{pick.randint(0, 150):03}", statement, link))
    assert _suggested(spark, rows) == _expected(rows)


def test_odd_rows(spark):
    rows = [_row("L2", "Number of wells", "IVS-B"), _row("L1", "wells  NUMBER\tof of", "IVS-C"),
            _row("L1", "number of wells", "IVS-A"), _row("L3", None, "IVS-D"),
            _row("A", " Wells of number "), _row("A", None), _row("B", "unheard"),
            _row("C", None), _row("D", ""), _row("E", "wells, dug"), _row("F", "wells " + "x " * 50_000)]
    assert _suggested(spark, rows) == [
        ("A", "IVS-A", "L1", 1.0, 2), ("B", None, None, None, 1), ("C", None, None, None, 1),
        ("D", None, None, None, 1), ("E", None, None, None, 1), ("F", "IVS-A", "L1", 0.25, 1)]


def test_no_rows_or_no_parents(spark):
    assert _suggested(spark, []) == []
    assert _suggested(spark, [_row("A", "wells")]) == [("A", None, None, None, 1)]
