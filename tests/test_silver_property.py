"""Silver equals a brute-force Python reading of its rules on random dirty feeds."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contrail.operators.cleaning import silver_flights
from tests.rows import BRONZE_SCHEMA, LOADED

INT_TEXT = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0b\f\r]*$")
TS_TEXT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def as_int(text):
    m = INT_TEXT.match(text) if text is not None else None
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def as_ts(text):
    if text is None or not TS_TEXT.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def trim(text):
    return None if text is None else text.strip(" ")


def code(text):
    return None if text is None else text.strip(" ").upper()


def desc_nulls_last(v):
    # Sort key piece: present values first, larger first.
    return (v is None, None if v is None else _neg(v))


def _neg(v):
    return -v.timestamp() if isinstance(v, dt.datetime) else -v


def asc_nulls_last(v):
    return (v is None, v or "")


def brute_silver(rows):
    cleaned = []
    for r in rows:
        fid, o, d, s, a, dl, stt, px, src = r
        cleaned.append({
            "flight_id": trim(fid), "origin": code(o), "dest": code(d),
            "sched": as_ts(s), "actual": as_ts(a), "delay": as_int(dl) or 0,
            "status": code(stt), "pax": as_int(px), "src": src,
            "raw": (o, d, stt, s),
        })
    groups = {}
    for c in cleaned:
        groups.setdefault(c["flight_id"], []).append(c)
    out = []
    for versions in groups.values():
        best = min(versions, key=lambda c: (
            desc_nulls_last(c["actual"]), desc_nulls_last(c["delay"]), desc_nulls_last(c["pax"]),
            asc_nulls_last(c["src"]), *[asc_nulls_last(x) for x in c["raw"]]))
        if all(best[k] not in (None, "") for k in ("flight_id", "origin", "dest")):
            out.append((best["flight_id"], best["origin"], best["dest"], best["sched"],
                        best["actual"], best["delay"], best["status"], best["pax"], best["src"]))
    return sorted(out, key=repr)


# Made-up field values, dirty on purpose.
ids = st.sampled_from(["F1", " F1", "F1 ", "f1", "F2", "F3", "", "  ", None])
codes = st.sampled_from(["AMS", " ams ", "AMS ", "CDG", "cdg", "", " ", None, "AMS\t"])
times = st.sampled_from(["2024-03-01 08:00:00", "2024-03-01 09:30:00", "2024-03-02 08:00:00",
                         " 2024-03-01 08:00:00", "2024-03-01T08:00:00", "2024-02-30 08:00:00",
                         "2024-3-01 08:00:00", "TBD", None])
numbers = st.sampled_from(["5", " 5 ", "12.7", "-3", "+7", "n/a", ".5", "", None, "99999999999",
                           "20", "20.0"])
statuses = st.sampled_from(["ON_TIME", " delayed", "CANCELLED", "Cancelled ", None, "DIVERTED"])
files = st.sampled_from(["a.csv", "b.csv", "c_resend.csv"])
row = st.tuples(ids, codes, codes, times, times, numbers, statuses, numbers, files)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=12))
def test_silver_matches_brute_force(spark, rows):
    bronze = spark.createDataFrame([r + (LOADED,) for r in rows], BRONZE_SCHEMA)
    got = silver_flights(bronze, LOADED).select(
        "flight_id", "origin", "dest", "scheduled_dep_ts", "actual_dep_ts", "delay_min", "status",
        "pax_count", "source_file").collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_silver(rows)
