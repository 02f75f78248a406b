"""Plain-Python versions of the normalisers, record by record, to check the Spark jobs against.

They follow the documented rules directly over rows fetched with DuckDB, and share no code with
the library.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import duckdb

EPOCH = dt.datetime(1970, 1, 1)


def landing_rows(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(
        f"SELECT athlete_id, platform, dataset, request_date, fetched_at, seq, payload, error "
        f"FROM read_parquet('{folder}/landing.parquet')"
    )
    cols = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        row = dict(zip(cols, r))
        if row["fetched_at"] is not None and row["fetched_at"].tzinfo is not None:
            row["fetched_at"] = row["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(row)
    return out


def parse(payload):
    if payload is None:
        return None, False
    try:
        return json.loads(payload), True
    except ValueError:
        return None, False


def _arr(x):
    return x if isinstance(x, list) else None


def record_list(platform, dataset, v):
    if (platform, dataset) in (("garmin", "activities"), ("strava", "activities")):
        return _arr(v) or []
    if (platform, dataset) == ("suunto", "workouts"):
        if isinstance(v, dict) and isinstance(v.get("payload"), list):
            return v["payload"]
        return _arr(v) or []
    if (platform, dataset) == ("google_fit", "sessions"):
        return v.get("session") if isinstance(v, dict) and isinstance(v.get("session"), list) else []
    if platform == "google_fit":
        pts = []
        for b in (v.get("bucket") or []) if isinstance(v, dict) else []:
            for d in (b.get("dataset") or []) if isinstance(b, dict) else []:
                pts.extend((d.get("point") or []) if isinstance(d, dict) else [])
        return pts
    if platform == "garmin":
        return [v]
    return []


def records(rows, platform, datasets):
    for row in rows:
        if row["platform"] != platform or row["dataset"] not in datasets:
            continue
        if row["error"] is not None:
            continue
        v, ok = parse(row["payload"])
        if not ok:
            continue
        for pos, rec in enumerate(record_list(platform, row["dataset"], v)):
            yield row, pos, rec


def falsy(x):
    return x is None or x == 0 or x == "" or x is False


def or_(*vals):
    for v in vals[:-1]:
        if not falsy(v):
            return v
    return vals[-1]


def get(rec, *path):
    for p in path:
        if not isinstance(rec, dict):
            return None
        rec = rec.get(p)
    return rec


def num(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return float(x)
    try:
        return float(x)
    except (TypeError, ValueError):
        return None


def trunc(x):
    x = num(x)
    if x is None or math.isinf(x) or abs(x) >= 2**31:
        return None
    return int(x)


def id_text(x):
    if x is None:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    return str(x)


def ms_to_dt(ms):
    return EPOCH + dt.timedelta(milliseconds=int(ms))


# Sport names, as documented for each platform.
GARMIN = {"trail_running": "running", "treadmill_running": "running", "track_running": "running",
          "road_biking": "cycling", "mountain_biking": "cycling", "indoor_cycling": "cycling",
          "virtual_ride": "cycling", "lap_swimming": "swimming", "open_water_swimming": "swimming",
          "strength_training": "strength", "indoor_cardio": "crossfit", "fitness_equipment": "crossfit",
          "hiit": "crossfit"}
STRAVA = {"run": "running", "trailrun": "running", "virtualrun": "running", "ride": "cycling",
          "virtualride": "cycling", "mountainbikeride": "cycling", "gravelride": "cycling", "swim": "swimming",
          "weighttraining": "strength", "workout": "crossfit", "crossfit": "crossfit", "walk": "walking",
          "hike": "hiking"}
GFIT = {8: "running", 1: "cycling", 82: "swimming", 97: "strength", 116: "strength", 9: "crossfit",
        112: "crossfit", 7: "walking", 35: "hiking"}
SUUNTO = {1: "running", 11: "running", 2: "cycling", 3: "cycling", 5: "swimming", 23: "strength",
          63: "crossfit", 13: "hiking"}


def name_sport(x, vocab):
    if not isinstance(x, str) or x == "":
        return None
    k = x.lower()
    return vocab.get(k, k)


def code_sport(x, vocab):
    if x is None or isinstance(x, bool):
        return None
    try:
        c = int(x)
    except (TypeError, ValueError):
        return None
    return vocab.get(c, str(c))


def garmin_activities(rows):
    out = []
    for row, pos, r in records(rows, "garmin", {"activities"}):
        if get(r, "activityId") is None:
            continue
        day_text = or_(get(r, "startTimeLocal"), get(r, "startTimeGMT"))
        try:
            day = dt.date.fromisoformat(str(day_text)[:10]) if day_text else None
        except ValueError:
            day = None
        if day is None:
            continue
        local = get(r, "startTimeLocal")
        try:
            start = dt.datetime.fromisoformat(local) if isinstance(local, str) else None
        except ValueError:
            start = None
        speed = num(get(r, "averageSpeed"))
        out.append(dict(
            athlete_id=row["athlete_id"], id="garmin:" + id_text(get(r, "activityId")), date=day, start_time=start,
            sport_type=name_sport(get(r, "activityType", "typeKey"), GARMIN), title=get(r, "activityName"),
            duration_sec=trunc(get(r, "duration")), distance_m=num(get(r, "distance")),
            avg_hr=trunc(get(r, "averageHR")), max_hr=trunc(get(r, "maxHR")), calories=trunc(get(r, "calories")),
            avg_pace_sec_km=1000.0 / speed if speed and speed > 0 else None,
            training_load=num(get(r, "activityTrainingLoad")), vo2max_estimate=num(get(r, "vO2MaxValue")),
            fetched_at=row["fetched_at"], seq=row["seq"], pos=pos,
        ))
    return out


def _nonzero_trunc(x):
    v = num(x)
    return None if v is None or v == 0 else trunc(v)


def strava_activities(rows, as_of):
    out = []
    for row, pos, r in records(rows, "strava", {"activities"}):
        if get(r, "id") is None:
            continue
        start_text = or_(get(r, "start_date_local"), get(r, "start_date"))
        start = None
        if isinstance(start_text, str) and start_text:
            try:
                start = dt.datetime.fromisoformat(start_text.replace("Z", "+00:00")).replace(tzinfo=None)
            except ValueError:
                start = None
        speed = num(get(r, "average_speed"))
        out.append(dict(
            athlete_id=row["athlete_id"], id="strava:" + id_text(get(r, "id")),
            date=start.date() if start else as_of, start_time=start,
            sport_type=name_sport(or_(get(r, "sport_type"), get(r, "type")), STRAVA), title=get(r, "name"),
            duration_sec=trunc(or_(get(r, "moving_time"), get(r, "elapsed_time"))), distance_m=num(get(r, "distance")),
            avg_hr=_nonzero_trunc(get(r, "average_heartrate")), max_hr=_nonzero_trunc(get(r, "max_heartrate")),
            calories=_nonzero_trunc(get(r, "calories")),
            avg_pace_sec_km=1000.0 / speed if speed else None,
            training_load=num(get(r, "suffer_score")), vo2max_estimate=None,
            fetched_at=row["fetched_at"], seq=row["seq"], pos=pos,
        ))
    return out


def _hr(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool) and 0 < v < 6:
        return int(round(v * 60))
    return _nonzero_trunc(v)


def suunto_activities(rows):
    out = []
    for row, pos, r in records(rows, "suunto", {"workouts"}):
        ext = or_(get(r, "workoutKey"), get(r, "workoutId"), get(r, "id"))
        if falsy(ext):
            continue
        start = ms_to_dt(int(or_(get(r, "startTime"), get(r, "startTimeMillis"), 0)))
        tt, dist = num(get(r, "totalTime")), num(get(r, "totalDistance"))
        out.append(dict(
            athlete_id=row["athlete_id"], id="suunto:" + id_text(ext), date=start.date(), start_time=start,
            sport_type=code_sport(get(r, "activityId"), SUUNTO), title=or_(get(r, "workoutName"), get(r, "activityName")),
            duration_sec=trunc(tt), distance_m=dist,
            avg_hr=_hr(or_(get(r, "hravg"), get(r, "avgHr"))), max_hr=_hr(or_(get(r, "hrmax"), get(r, "maxHr"))),
            calories=_nonzero_trunc(get(r, "energyConsumption")),
            avg_pace_sec_km=1000.0 * tt / dist if tt and dist and tt > 0 else None,
            training_load=None, vo2max_estimate=None,
            fetched_at=row["fetched_at"], seq=row["seq"], pos=pos,
        ))
    return out


def _latest(items, key):
    best = {}
    for it in items:
        k = key(it)
        if k not in best or (it["fetched_at"], it["seq"], it["pos"]) > (best[k]["fetched_at"], best[k]["seq"], best[k]["pos"]):
            best[k] = it
    return best


def _points(rows, dataset):
    pts = []
    for row, pos, p in records(rows, "google_fit", {dataset}):
        s, e = get(p, "startTimeNanos"), get(p, "endTimeNanos")
        pts.append(dict(athlete_id=row["athlete_id"], dataset=dataset, fetched_at=row["fetched_at"], seq=row["seq"],
                        pos=pos, s=int(s) if s is not None else None, e=int(e) if e is not None else None, p=p))
    return list(_latest(pts, lambda x: (x["athlete_id"], x["dataset"], x["s"], x["e"])).values())


def _sessions(rows):
    ss = []
    for row, pos, s in records(rows, "google_fit", {"sessions"}):
        if get(s, "id") is None:
            continue
        ss.append(dict(athlete_id=row["athlete_id"], sid=id_text(get(s, "id")), fetched_at=row["fetched_at"],
                       seq=row["seq"], pos=pos, type=get(s, "activityType"),
                       start=int(get(s, "startTimeMillis") or 0), end=int(get(s, "endTimeMillis") or 0)))
    return list(_latest(ss, lambda x: (x["athlete_id"], x["sid"])).values())


def session_totals(rows):
    sessions = [s for s in _sessions(rows) if s["type"] != 72]
    pts = _points(rows, "distance") + _points(rows, "calories")
    out = {}
    for s in sessions:
        tot = {"distance": None, "calories": None}
        for p in pts:
            if p["athlete_id"] != s["athlete_id"] or p["s"] is None:
                continue
            if s["start"] * 1_000_000 <= p["s"] < s["end"] * 1_000_000:
                vals = [Decimal(str(v.get("fpVal"))) for v in (p["p"].get("value") or [])
                        if isinstance(v, dict) and v.get("fpVal") is not None]
                if vals:
                    tot[p["dataset"]] = (tot[p["dataset"]] or Decimal(0)) + sum(vals)
        out[(s["athlete_id"], s["sid"])] = tuple(None if t is None else float(t) for t in (tot["distance"], tot["calories"]))
    return out


def sleep_stage_minutes(rows):
    sessions = [s for s in _sessions(rows) if s["type"] == 72]
    segs = _points(rows, "sleep_segments")
    names = {1: "awake", 3: "awake", 4: "light", 5: "deep", 6: "rem"}
    out = {}
    for s in sessions:
        acc = {}
        for p in segs:
            if p["athlete_id"] != s["athlete_id"] or p["s"] is None:
                continue
            if s["start"] * 1_000_000 <= p["s"] < s["end"] * 1_000_000:
                ints = [v.get("intVal") for v in (p["p"].get("value") or []) if isinstance(v, dict) and v.get("intVal") is not None]
                stage = names.get(ints[0]) if ints else None
                if stage is None:
                    continue
                span = (p["e"] or 0) - p["s"]
                acc[stage] = acc.get(stage, 0) + (span // 60_000_000_000 if span > 0 else 0)
        out[(s["athlete_id"], s["sid"])] = (acc.get("awake"), acc.get("light"), acc.get("deep"), acc.get("rem"))
    return out


def _strict(x):
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None


def _minutes(x):
    v = _strict(x)
    return None if v is None else int(round(v / 60.0))


def garmin_sleep(rows):
    out = []
    for row, pos, r in records(rows, "garmin", {"sleep"}):
        dto = get(r, "dailySleepDTO")
        if not isinstance(dto, dict) or not dto or row["request_date"] is None:
            continue

        def ts(k):
            v = dto.get(k)
            return ms_to_dt(int(v)) if not falsy(v) else None

        out.append(dict(
            athlete_id=row["athlete_id"], id="garmin:" + row["request_date"].isoformat(), date=row["request_date"],
            sleep_start=ts("sleepStartTimestampGMT"), sleep_end=ts("sleepEndTimestampGMT"),
            duration_min=_minutes(dto.get("sleepTimeSeconds")), score=trunc(get(dto, "sleepScores", "overall", "value")),
            deep_min=_minutes(dto.get("deepSleepSeconds")), rem_min=_minutes(dto.get("remSleepSeconds")),
            light_min=_minutes(dto.get("lightSleepSeconds")), awake_min=_minutes(dto.get("awakeSleepSeconds")),
            fetched_at=row["fetched_at"], seq=row["seq"],
        ))
    return out


def google_fit_weight(rows):
    out = []
    for row, pos, p in records(rows, "google_fit", {"weight"}):
        vals = [v.get("fpVal") for v in (p.get("value") or []) if isinstance(v, dict) and v.get("fpVal") is not None]
        if not vals:
            continue
        day = (EPOCH + dt.timedelta(microseconds=int(get(p, "startTimeNanos") or 0) // 1000)).date()
        out.append(dict(athlete_id=row["athlete_id"], id="google_fit:" + day.isoformat(), date=day,
                        weight_kg=round(float(vals[-1]), 2), fetched_at=row["fetched_at"]))
    return out


HRV_SCORES = {"POOR": 25, "UNBALANCED": 50, "LOW": 50, "BALANCED": 80, "GOOD": 90}


def _latest_per_fetch(items):
    best = {}
    for it in items:
        k = (it["athlete_id"], it["request_date"], it["fetched_at"])
        if k not in best or it["seq"] > best[k]["seq"]:
            best[k] = it
    return best


def _levels(rec):
    day = rec[0] if isinstance(rec, list) and rec else rec
    entries = get(day, "bodyBatteryValuesArray") if isinstance(day, dict) else None
    out = []
    for e in entries or []:
        if isinstance(e, list) and len(e) >= 2 and _strict(e[1]) is not None:
            out.append(_strict(e[1]))
    return (trunc(out[0]), trunc(out[-1])) if out else (None, None)


def garmin_hrv(rows):
    hrv = _latest_per_fetch([dict(athlete_id=r["athlete_id"], request_date=r["request_date"], fetched_at=r["fetched_at"],
                                  seq=r["seq"], rec=rec) for r, _, rec in records(rows, "garmin", {"hrv"})])
    bb = _latest_per_fetch([dict(athlete_id=r["athlete_id"], request_date=r["request_date"], fetched_at=r["fetched_at"],
                                 seq=r["seq"], levels=_levels(rec)) for r, _, rec in records(rows, "garmin", {"body_battery"})])
    out = []
    for k in set(hrv) | set(bb):
        h = hrv.get(k, {}).get("rec")
        start, end = bb.get(k, {}).get("levels", (None, None))
        summary = get(h, "hrvSummary")
        if not ((isinstance(summary, dict) and summary) or start is not None or end is not None):
            continue
        if k[1] is None:
            continue
        status = get(h, "hrvSummary", "status")
        out.append(dict(athlete_id=k[0], id="garmin:" + k[1].isoformat(), date=k[1],
                        rmssd=num(get(h, "hrvSummary", "lastNightAvg")),
                        hrv_score=HRV_SCORES.get(status.upper()) if isinstance(status, str) else None,
                        body_battery_start=start, body_battery_end=end, fetched_at=k[2]))
    return out


def garmin_body_metrics(rows):
    def first(rec):
        lst = get(rec, "dateWeightList")
        return lst[0] if isinstance(lst, list) and lst else None

    weight = _latest_per_fetch([dict(athlete_id=r["athlete_id"], request_date=r["request_date"], fetched_at=r["fetched_at"],
                                     seq=r["seq"], w=first(rec)) for r, _, rec in records(rows, "garmin", {"weight"})])
    stress = _latest_per_fetch([dict(athlete_id=r["athlete_id"], request_date=r["request_date"], fetched_at=r["fetched_at"],
                                     seq=r["seq"], s=get(rec, "avgStressLevel")) for r, _, rec in records(rows, "garmin", {"stress"})])
    out = []
    for k in set(weight) | set(stress):
        w = weight.get(k, {}).get("w")
        grams = num(get(w, "weight"))
        kg = round(grams / 1000.0, 2) if grams else None
        bmi = num(get(w, "bmi"))
        s = trunc(stress.get(k, {}).get("s"))
        if kg is None and bmi is None and s is None or k[1] is None:
            continue
        out.append(dict(athlete_id=k[0], id="garmin:" + k[1].isoformat(), date=k[1], weight_kg=kg, bmi=bmi,
                        stress_avg=s, fetched_at=k[2]))
    return out


def google_fit_activities(rows):
    totals = session_totals(rows)
    out = []
    for row, pos, s in records(rows, "google_fit", {"sessions"}):
        if get(s, "id") is None or get(s, "activityType") == 72:
            continue
        start, end = int(get(s, "startTimeMillis") or 0), int(get(s, "endTimeMillis") or 0)
        st = ms_to_dt(start)
        dist, cal = totals.get((row["athlete_id"], id_text(get(s, "id"))), (None, None))
        out.append(dict(
            athlete_id=row["athlete_id"], id="google_fit:" + id_text(get(s, "id")), date=st.date(), start_time=st,
            sport_type=code_sport(get(s, "activityType"), GFIT), title=or_(get(s, "name"), get(s, "description")),
            duration_sec=int((end - start) / 1000) if end > start else None, distance_m=dist,
            avg_hr=None, max_hr=None, calories=trunc(cal), avg_pace_sec_km=None, training_load=None,
            vo2max_estimate=None, fetched_at=row["fetched_at"], seq=row["seq"], pos=pos,
        ))
    return out
