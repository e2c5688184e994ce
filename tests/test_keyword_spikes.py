"""Keyword bursts per hour equal a brute-force count over built Silver rows."""

from __future__ import annotations

import datetime
import re
from collections import Counter

from presslake.operators import keywords as K

STOP = ["the", "and"]


def _brute_force(rows, factor=3.0, min_count=3, trailing=24):
    hourly = Counter()
    for _, title, _, ts in rows:
        if title is None or ts is None:
            continue
        try:
            t = datetime.datetime.fromisoformat(ts)
        except ValueError:
            continue
        hour = t.replace(minute=0, second=0, microsecond=0)
        for w in re.findall(r"[a-z0-9_]{3,}", title.lower()):
            if w not in STOP:
                hourly[(w, hour)] += 1
    if not hourly:
        return Counter()
    first = min(h for _, h in hourly)
    out = Counter()
    for (w, h), n in hourly.items():
        if h < first + datetime.timedelta(hours=trailing) or n < min_count:
            continue
        before = sum(hourly.get((w, h - datetime.timedelta(hours=k)), 0) for k in range(1, trailing + 1))
        mean = before / trailing
        if n > factor * mean:
            out[(w, h, n, round(mean, 9))] += 1
    return out


def test_keyword_spikes_equal_brute_force(spark):
    rows = []
    # Steady word: four uses every hour for two days, never a burst.
    for h in range(48):
        ts = (datetime.datetime(2026, 3, 7) + datetime.timedelta(hours=h)).isoformat()
        rows += [(len(rows), "steady news and more", "A", ts) for _ in range(4)]
    # Burst: silent word, then eight uses in one hour, then three the hour after.
    rows += [(len(rows), "quake hits the coast", "B", "2026-03-08T14:10:00") for _ in range(8)]
    rows += [(len(rows), "quake aftershock", "B", "2026-03-08T15:59:59.5") for _ in range(3)]
    # Inside the first day: not reported even though silent before.
    rows += [(len(rows), "early word", "C", "2026-03-07T03:00:00") for _ in range(9)]
    # Odd rows: repeated line, null and unreadable times, null title, null source,
    # a time in a daylight-saving gap of some zones.
    rows += [(7, "quake quake quake", "B", "2026-03-08T02:30:00")] * 2
    rows += [(len(rows), "quake", "B", None), (len(rows) + 1, "quake", "B", "not a time"),
             (len(rows) + 2, None, "B", "2026-03-08T14:00:00"), (len(rows) + 3, "quake", None, "2026-03-08T14:20:00")]
    silver = spark.createDataFrame(rows, "line_id long, title string, source string, ingestion_timestamp string")
    got = Counter((r.word, r.hour, r.n, round(r.trailing_mean, 9))
                  for r in K.keyword_spikes(silver, STOP).collect())
    want = _brute_force(rows)
    assert got == want
    assert ("quake", datetime.datetime(2026, 3, 8, 14), 9, 0.25) in got
    assert not any(w in ("steady", "early") for w, *_ in got)


def test_keyword_spikes_of_rows_without_times_are_empty(spark):
    silver = spark.createDataFrame([(1, "quake quake quake", "B", None)],
                                   "line_id long, title string, source string, ingestion_timestamp string")
    assert K.keyword_spikes(silver, STOP).collect() == []
