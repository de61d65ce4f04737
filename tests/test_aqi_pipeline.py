"""Air-quality pipeline checked against a plain-Python reading of the Silver rule."""

import json
import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from aerolith.operators.arrival import with_arrival_units
from aerolith.plans import aqi, aqi_jobs
from aerolith.sources.tables import read_table

LATENESS_SECONDS = 24 * 3600


def _instant(text):
    if not isinstance(text, str):
        return None
    try:
        t = datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def brute_force_silver(rows):
    """Silver by the rule, one message at a time in arrival order."""
    parsed = []
    for r in rows:
        try:
            ev = json.loads(bytes(r["value"]).decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            ev = None
        if not isinstance(ev, dict):
            ev = {}
        e = {
            "event_id": ev.get("event_id") if isinstance(ev.get("event_id"), str) else None,
            "city": ev.get("city") if isinstance(ev.get("city"), str) else None,
            "ts": _instant(ev.get("timestamp_utc")),
            "us_aqi": _num(ev.get("us_aqi")),
            "pm2_5": _num(ev.get("pm2_5")),
            "pm10": _num(ev.get("pm10")),
        }
        ok = e["event_id"] is not None and e["city"] is not None and e["ts"] is not None
        for m in ("us_aqi", "pm2_5", "pm10"):
            v = e[m]
            ok = ok and v is not None and not math.isnan(v) and v >= 0
        arrival = (r["broker_ts"], r["partition"], r["offset"])
        parsed.append((arrival, ok, e))
    parsed.sort(key=lambda x: x[0])
    best, out, i = None, {}, 0
    while i < len(parsed):
        j = i
        while j < len(parsed) and parsed[j][0] == parsed[i][0]:
            j += 1
        group = [p for p in parsed[i:j] if p[1]]
        for _, _, e in group:
            late = best is not None and (best - e["ts"]).total_seconds() > LATENESS_SECONDS
            if not late and e["event_id"] not in out:
                out[e["event_id"]] = e
        for _, _, e in group:
            best = e["ts"] if best is None else max(best, e["ts"])
        i = j
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_silver_matches_rule(spark, request, which):
    root = request.getfixturevalue(which)
    rows = read_table(spark, root, "aqi_messages").collect()
    expected = brute_force_silver(rows)
    got = {r["event_id"]: r for r in aqi_jobs.silver(spark, root).collect()}
    assert set(got) == set(expected)
    for eid, e in expected.items():
        g = got[eid]
        assert g["timestamp_utc"] == e["ts"]
        assert g["us_aqi"] == e["us_aqi"] and g["pm2_5"] == e["pm2_5"]


@pytest.mark.parametrize("arrivals", ["as landed", "one far too early", "all at one instant"])
def test_lateness_units_are_even_and_change_nothing(spark, small, arrivals):
    valid = aqi.parse_messages(read_table(spark, small, "aqi_messages")).where(aqi.is_valid_event())
    valid = valid.dropDuplicates(["partition", "offset"])
    if arrivals == "one far too early":
        first = (F.col("partition") == 0) & (F.col("offset") == valid.where("partition = 0").agg(F.min("offset")).first()[0])
        valid = valid.withColumn("broker_ts", F.when(first, F.lit("1970-01-01").cast("timestamp")).otherwise(F.col("broker_ts")))
    elif arrivals == "all at one instant":
        valid = valid.withColumn("broker_ts", F.lit("2026-07-01").cast("timestamp"))
    target = 50
    units = with_arrival_units(valid, aqi.ARRIVAL_ORDER, target).groupBy("_unit").count().collect()
    assert len(units) > 5 and max(u["count"] for u in units) <= 2 * target
    keys = ["partition", "offset", "late", "watermark"]
    whole = aqi.flag_lateness(valid).select(*keys).collect()
    split = aqi.flag_lateness(valid, rows_per_unit=target).select(*keys).collect()
    assert sorted(whole) == sorted(split)


def test_no_row_moves_to_be_given_its_unit(spark, small):
    rows = read_table(spark, small, "aqi_messages")
    plan = with_arrival_units(rows, aqi.ARRIVAL_ORDER, 50)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "aqi_messages" in plan


def test_stream_metrics_balance(spark, odd):
    m = aqi_jobs.stream_metrics(spark, odd).first()
    parts = m.malformed + m.missing_key + m.bad_measure + m.late + m.duplicates + m.silver_rows
    assert m.messages == parts
    assert m.silver_rows == aqi_jobs.silver(spark, odd).count()
    assert m.fact_rows == aqi_jobs.fact(spark, odd).count()


def test_rejects_reasons(spark):
    # Made-up messages for the test.
    good = {"event_id": "e1", "city": "A", "latitude": 1.0, "longitude": 2.0,
            "timestamp_utc": "2026-06-01T00:00:00+00:00", "us_aqi": 10, "pm2_5": 1, "pm10": 2, "source": "s"}
    cases = [
        ("{not json", "malformed"),
        ("[1, 2]", "malformed"),
        (json.dumps({**good, "city": None}), "missing_key"),
        (json.dumps({**good, "pm10": -1}), "bad_measure"),
        (json.dumps(good).replace('"us_aqi": 10', '"us_aqi": NaN'), "bad_measure"),
        (json.dumps(good), None),
        (json.dumps(good) + " and more", "malformed"),
        (json.dumps(good) + json.dumps(good), "malformed"),
        (json.dumps({**good, "event_id": 5}), "missing_key"),
        (json.dumps({**good, "city": True}), "missing_key"),
        (json.dumps({**good, "city": {"name": "A"}}), "missing_key"),
        (json.dumps({**good, "timestamp_utc": "10:00"}), "missing_key"),
        (json.dumps({**good, "timestamp_utc": 2026}), "missing_key"),
        (json.dumps({**good, "us_aqi": "12"}), "bad_measure"),
        (json.dumps({**good, "pm10": "Infinity"}), "bad_measure"),
        ("{}", "missing_key"),
        ("null", "malformed"),
        ("", "malformed"),
    ]
    ts = datetime(2026, 6, 1)
    df = spark.createDataFrame(
        [("t", 0, i, ts, bytearray(v.encode())) for i, (v, _) in enumerate(cases)],
        "topic string, partition int, offset bigint, broker_ts timestamp, value binary",
    )
    got = {r["offset"]: r["reason"] for r in aqi.silver_rejects(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(cases) if reason}


def test_first_arrival_wins_and_late_dropped(spark):
    # Made-up events: a repeated id, and an event more than a day older than an earlier arrival.
    def ev(eid, ts, aqi_value):
        return json.dumps({"event_id": eid, "city": "A", "latitude": 1.0, "longitude": 2.0, "timestamp_utc": ts,
                           "us_aqi": aqi_value, "pm2_5": 1.0, "pm10": 1.0, "source": "s"}).encode()
    rows = [
        ("t", 0, 0, datetime(2026, 1, 1, 0, 0), ev("a", "2026-01-01T00:00:00+00:00", 5.0)),
        ("t", 0, 1, datetime(2026, 1, 10, 0, 0), ev("b", "2026-01-10T00:00:00+00:00", 6.0)),
        ("t", 0, 2, datetime(2026, 1, 10, 1, 0), ev("a", "2026-01-10T01:00:00+00:00", 7.0)),
        ("t", 0, 3, datetime(2026, 1, 10, 2, 0), ev("late", "2026-01-02T00:00:00+00:00", 8.0)),
    ]
    df = spark.createDataFrame([(a, b, c, d, bytearray(e)) for a, b, c, d, e in rows],
                               "topic string, partition int, offset bigint, broker_ts timestamp, value binary")
    silver = {r["event_id"]: r["us_aqi"] for r in aqi.silver_table(df).collect()}
    assert silver == {"a": 5.0, "b": 6.0}
    late = aqi.late_events(df).collect()
    assert [r["event_id"] for r in late] == ["late"]
    assert late[0]["watermark"] == datetime(2026, 1, 9, 1, 0)


def test_event_build_drops_incomplete(spark):
    stations = spark.createDataFrame([(0, "A", 1.0, 2.0), (1, "B", 3.0, 4.0)],
                                     "station_no int, city string, latitude double, longitude double")
    full = {"time": "2026-06-02T08:00", "us_aqi": 1, "pm2_5": 1, "pm10": 1, "carbon_monoxide": 1,
            "nitrogen_dioxide": 1, "sulphur_dioxide": 1, "ozone": 1}
    no_ozone = {k: v for k, v in full.items() if k != "ozone"}
    polls = spark.createDataFrame(
        [
            (datetime(2026, 6, 2, 8, 19, 1, 889399), json.dumps([{"current": full}, {"current": no_ozone}])),
            (datetime(2026, 6, 2, 9, 0), json.dumps([{"current": full}])),
            (datetime(2026, 6, 2, 10, 0), "[{"),
            (datetime(2026, 6, 2, 11, 0), json.dumps({"current": full})),
            (datetime(2026, 6, 2, 12, 0), json.dumps([5, {"current": full}])),
            (datetime(2026, 6, 2, 13, 0), json.dumps([{"current": full}, {"current": full}]) + " and more"),
        ],
        "polled_at timestamp, payload string",
    )
    from aerolith.plans import aqi_events

    events = aqi_events.build_events(polls, stations).collect()
    assert [(e.city, e.timestamp_utc, e.timestamp_ist) for e in events] == [
        ("A", "2026-06-02T08:19:01.889399+00:00", "2026-06-02T13:49:01.889399+05:30"),
        ("B", "2026-06-02T12:00:00.000000+00:00", "2026-06-02T17:30:00.000000+05:30"),
    ]
    rejects = sorted(
        ((r.reason, r.station_no, r.missing) for r in aqi_events.poll_rejects(polls, stations).collect()), key=str
    )
    assert rejects == [
        ("count_mismatch", None, None),
        ("incomplete", 0, "us_aqi,pm2_5,pm10,carbon_monoxide,nitrogen_dioxide,sulphur_dioxide,ozone"),
        ("incomplete", 1, "ozone"),
        ("malformed", None, None),
        ("malformed", None, None),
        ("malformed", None, None),
    ]


def test_star_has_no_orphans(spark, odd):
    o = aqi_jobs.orphan_counts(spark, odd).first()
    assert (o.orphan_location_records, o.orphan_date_records, o.orphan_source_records) == (0, 0, 0)
    assert aqi_jobs.duplicate_events(spark, odd).count() == 0


def test_percentiles_within_rank_bound(spark, small):
    silver = aqi_jobs.silver(spark, small)
    got = {r.city: r for r in aqi_jobs.city_percentiles_approx(spark, small).collect()}
    values = {}
    for r in silver.select("city", "us_aqi").collect():
        values.setdefault(r.city, []).append(r.us_aqi)
    for city, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[city][name]
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)
    assert {c: r.n for c, r in got.items()} == {c: len(v) for c, v in values.items()}


def test_city_summary_matches_duckdb(spark, small):
    duckdb = pytest.importorskip("duckdb")
    star = aqi.build_star(aqi_jobs.silver(spark, small))
    fact = star.fact.select("location_key", "us_aqi", "pm2_5", "pm10").toPandas()
    loc = star.dim_location.select("location_key", "city").toPandas()
    con = duckdb.connect()
    con.register("fact", fact)
    con.register("loc", loc)
    expected = con.sql(
        "select city, count(*) n, avg(us_aqi) a, max(us_aqi) m from fact join loc using (location_key) group by city"
    ).fetchall()
    got = {r.city: r for r in aqi_jobs.city_summary(spark, small).collect()}
    assert len(got) == len(expected)
    for city, n, a, m in expected:
        assert got[city].readings == n
        assert abs(got[city].avg_aqi - a) <= 0.005 + 1e-9
        assert got[city].max_aqi == m


def test_few_rows_are_judged_in_order_for_lateness(spark):
    # Made-up events, one a minute, of which every 40th is 23 to 27 hours old; each comes twice.
    start = datetime(2026, 7, 1)
    rows = [(start + timedelta(minutes=k), 0, k, start + timedelta(minutes=k - (k % 40 == 7) * (1380 + k % 240)), f"e{k}") for k in range(4000)]
    valid = spark.createDataFrame(rows * 2, "broker_ts timestamp, partition int, offset long, timestamp_utc timestamp, event_id string")
    for carried in (None, F.lit(start + timedelta(days=2))):
        whole = aqi.flag_lateness(valid, carried)
        on_time, flagged = aqi.split_lateness(valid, carried)
        assert sorted(on_time.collect()) == sorted(whole.where("not late").select(*valid.columns).collect())
        late = ["event_id", "timestamp_utc", "max_before", "watermark"]
        assert sorted(flagged.where("late").select(*late).collect()) == sorted(whole.where("late").select(*late).collect())
        assert flagged.where("late").count() > 0
        if carried is None:
            assert flagged.count() <= 200
        flagged.unpersist()


def test_rows_that_only_raise_the_maximum_are_narrow(spark, small):
    messages = spark.read.parquet(f"{small}/aqi_messages.parquet")
    _, flagged = aqi.split_lateness(aqi.parse_messages(messages).where(aqi.is_valid_event()).drop("value"))
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    flagged.unpersist()
    # Their other columns are one null together, not one each.
    assert plan.count("CASE WHEN _open#") == 1
