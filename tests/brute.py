"""Plain-Python statements of what each job returns, for checking the Spark jobs.

Every function here reads the stored tables with pyarrow and computes its
answer row by row with the standard library only, independently of the
library under test.  Rows are tuples in the job's column order; timestamps are
microseconds since the epoch, dates ISO text, arrays tuples.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq

FIELDS = [
    "category", "index", "unique_id", "title", "description", "follower_count",
    "tag_list", "is_image_or_video", "image_src", "downloaded", "save_location",
]
INTS = {"index", "downloaded"}
CLEANED = ["category", "site_index", "title", "description", "follower_count",
           "is_image_or_video", "image_src", "tags"]
SERVING = ["site_index", "category", "title", "description", "follower_count",
           "is_image_or_video", "image_src", "tags", "written_at"]
VALUES7 = ["category", "title", "description", "follower_count", "is_image_or_video", "image_src", "tags"]
STREAM = ["category", "site_index", "title", "description", "follower_count", "tag_list",
          "is_image_or_video", "image_src", "time_stamp"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(ts):
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_day(us):
    return (EPOCH + dt.timedelta(microseconds=us)).date().isoformat()


def load(tables_dir, name):
    rows = pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
    out = []
    for r in rows:
        fixed = {}
        for k, v in r.items():
            if isinstance(v, dt.datetime):
                v = micros(v)
            elif isinstance(v, dt.date):
                v = v.isoformat()
            elif isinstance(v, list):
                v = tuple(v)
            fixed[k] = v
        out.append(fixed)
    return out


# ------------------------------------------------------------------ JSON rules


def compact(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _not_json(constant):
    raise ValueError(constant)


def _loads(text):
    try:
        return True, json.loads(text, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return False, None


def is_int32(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31


def record_of(value):
    """(fields dict, corrupt) of one parsed JSON value, permissive reading."""
    if not isinstance(value, dict):
        return {f: None for f in FIELDS}, True
    corrupt = False
    rec = {}
    for f in FIELDS:
        v = value.get(f)
        if v is None:
            rec[f] = None
        elif f in INTS:
            if is_int32(v):
                rec[f] = v
            else:
                rec[f] = None
                corrupt = True
        else:
            rec[f] = v if isinstance(v, str) else compact(v)
    return rec, corrupt


def records_of_content(content):
    """[(fields, corrupt)] of a landed file's text."""
    out = []
    for line in (content or "").split("\n"):
        if line == "":
            continue
        ok, value = _loads(line)
        if not ok:
            out.append(({f: None for f in FIELDS}, True))
        elif isinstance(value, list):
            for element in value:
                out.append(record_of(element))
        else:
            out.append(record_of(value))
    return out


def record_of_payload(payload):
    """(fields, corrupt) of a message payload: only one JSON object gives fields."""
    if payload is None or payload == "":
        return {f: None for f in FIELDS}, True
    ok, value = _loads(payload)
    if not ok:
        return {f: None for f in FIELDS}, True
    return record_of(value)


def decode(value):
    return None if value is None else value.decode("utf-8", "replace")


def judge_body(body):
    """(reason or None, typed fields or None) by the API's rules."""
    if body is None:
        return "malformed", None
    ok, value = _loads(body)
    if not ok or not isinstance(value, dict):
        return "malformed", None
    if any(f not in value for f in FIELDS):
        return "missing", None
    if any(value[f] is None for f in FIELDS):
        return "null", None
    typed = {}
    for f in FIELDS:
        v = value[f]
        if f in INTS:
            if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
                v = int(v)
            if not is_int32(v):
                return "type", None
            typed[f] = v
        else:
            typed[f] = v if isinstance(v, str) else compact(v)
    return None, typed


def split(tag_list):
    return None if tag_list is None else tuple(tag_list.split(","))


def tag_set(tag_list):
    return None if tag_list is None else tuple(sorted(set(tag_list.split(","))))


def media(text):
    if text is None:
        return None
    return "video" if "video" in text else "image"


def strip(text):
    return None if text is None else re.sub(r"\{[^{}]*\}", "", text)


# ------------------------------------------------------------------ landed files


def landed(tables_dir):
    """All records: dicts with path, pos, ingest_date, landed_at, content, fields, corrupt."""
    out = []
    for f in load(tables_dir, "landed_files"):
        for pos, (rec, corrupt) in enumerate(records_of_content(f["content"])):
            out.append({"path": f["path"], "pos": pos, "ingest_date": f["ingest_date"],
                        "landed_at": f["landed_at"], "content": f["content"], **rec, "corrupt": corrupt})
    return out


def good(records):
    return [r for r in records if not r["corrupt"] and r["index"] is not None]


def _latest_key(r):
    return (r["landed_at"], r["path"], r["pos"])


def cleaned_row(r, written_at=None):
    row = (r["category"], r["index"], r["title"], r["description"], r["follower_count"],
           r["is_image_or_video"], r["image_src"], tag_set(r["tag_list"]))
    return row if written_at is None else row + (written_at,)


def latest_by_index(records):
    best = {}
    for r in records:
        k = r["index"]
        if k not in best or _latest_key(r) > _latest_key(best[k]):
            best[k] = r
    return best


def parse_landed_json(d):
    return [(r["path"], r["pos"], *[r[f] for f in FIELDS], r["corrupt"]) for r in landed(d)]


def quarantine_landed_records(d):
    out = []
    for r in landed(d):
        reason = "corrupt" if r["corrupt"] else ("null_key" if r["index"] is None else None)
        if reason:
            out.append((r["path"], r["pos"], r["ingest_date"], reason, r["content"]))
    return out


def split_tags(d):
    return [(r["path"], r["pos"], split(r["tag_list"])) for r in landed(d)]


def tags_to_set(d):
    return [(r["path"], r["pos"], tag_set(r["tag_list"])) for r in landed(d)]


def _earliest(records, key):
    best = {}
    for r in records:
        k = r[key]
        if k not in best or _latest_key(r) < _latest_key(best[k]):
            best[k] = r
    return best


def dedup_landed_by_unique_id(d):
    g = good(landed(d))
    keep = list(_earliest([r for r in g if r["unique_id"] is not None], "unique_id").values())
    keep += [r for r in g if r["unique_id"] is None]
    return [(r["path"], r["pos"], *[r[f] for f in FIELDS]) for r in keep]


def dedup_landed_by_index(d):
    keep = _earliest(good(landed(d)), "index").values()
    return [(r["index"], r["path"], r["pos"], *[r[f] for f in FIELDS if f != "index"]) for r in keep]


def _clean_day(d, select):
    g = [r for r in good(landed(d)) if select(r["ingest_date"])]
    return [cleaned_row(r) for r in latest_by_index(g).values()]


def clean_landed_day(d, day="2025-03-14"):
    return _clean_day(d, lambda x: x == day)


def clean_landed_prefix(d, prefix="2025-03-1"):
    return _clean_day(d, lambda x: x.startswith(prefix))


def write_daily_tables(d):
    g = good(landed(d))
    by_day = defaultdict(list)
    for r in g:
        by_day[r["ingest_date"]].append(r)
    out = []
    for day, rows in by_day.items():
        out += [(day, *cleaned_row(r)) for r in latest_by_index(rows).values()]
    return out


def _serving_rows(d):
    return {r["site_index"]: tuple(r[c] for c in SERVING) for r in load(d, "serving_posts")}


def _serving_of(r):
    return (r["index"], r["category"], r["title"], r["description"], r["follower_count"],
            r["is_image_or_video"], r["image_src"], tag_set(r["tag_list"]), r["landed_at"])


def merge_day_into_serving(d, day="2025-03-14"):
    table = _serving_rows(d)
    g = [r for r in good(landed(d)) if r["ingest_date"] == day]
    for k, r in latest_by_index(g).items():
        table[k] = _serving_of(r)
    return list(table.values())


def backfill_serving_all_days(d):
    table = _serving_rows(d)
    for k, r in latest_by_index(good(landed(d))).items():
        table[k] = _serving_of(r)
    return list(table.values())


def catch_up_missed_days(d, from_day="2025-03-20"):
    table = _serving_rows(d)
    g = good(landed(d))
    for day in sorted({r["ingest_date"] for r in g if r["ingest_date"] >= from_day}):
        for k, r in latest_by_index([r for r in g if r["ingest_date"] == day]).items():
            table[k] = _serving_of(r)
    return list(table.values())


def landed_quality_by_day(d):
    stats = defaultdict(lambda: [0, 0, 0, 0, 0, 0, 0])
    for f in load(d, "landed_files"):
        s = stats[f["ingest_date"]]
        s[0] += 1
        s[1] += f["size_bytes"]
        s[2] += f["content"] == ""
        for rec, corrupt in records_of_content(f["content"]):
            s[3] += 1
            if corrupt:
                s[5] += 1
            elif rec["index"] is None:
                s[6] += 1
            else:
                s[4] += 1
    return [(day, *s) for day, s in stats.items()]


def relanded_files_report(d):
    groups = defaultdict(list)
    for f in load(d, "landed_files"):
        if f["content"] != "":
            groups[f["content"]].append(f)
    out = []
    for files in groups.values():
        if len(files) > 1:
            first = min(files, key=lambda f: (f["landed_at"], f["path"]))
            out.append((first["path"], len(files), min(f["landed_at"] for f in files),
                        max(f["landed_at"] for f in files), tuple(sorted({f["ingest_date"] for f in files}))))
    return out


def planned_landed_cleaning(d, day="2025-03-14"):
    g = [r for r in good(landed(d)) if r["ingest_date"] == day]
    keep = list(_earliest([r for r in g if r["unique_id"] is not None], "unique_id").values())
    keep += [r for r in g if r["unique_id"] is None]
    rows = [(r["path"], r["pos"], r["category"], r["index"], strip(r["title"]), strip(r["description"]),
             r["follower_count"], r["is_image_or_video"], media(r["is_image_or_video"]), r["image_src"],
             split(r["tag_list"])) for r in keep]

    def nulls_last(v):
        return (v is None, v if v is not None else "")

    rows.sort(key=lambda x: (nulls_last(x[2]), nulls_last(x[8]), x[3], x[0], x[1]))
    return [(x[0], x[1], i + 1, *x[2:]) for i, x in enumerate(rows)]


def compact_landing_day(d, day="2025-03-14"):
    return [(f["path"], f["ingest_date"], f["landed_at"], f["content"])
            for f in load(d, "landed_files") if f["ingest_date"] == day]


def replay_landing_to_topic(d):
    return [(r["path"], r["pos"], "posts.raw", tuple(r[f] for f in FIELDS)) for r in good(landed(d))]


def stream_landing_folder(d):
    return [(r["path"], r["pos"], *cleaned_row(r)) for r in good(landed(d))]


# ------------------------------------------------------------------ requests


def ingest_requests(d):
    out = []
    for r in load(d, "post_requests"):
        reason, typed = judge_body(r["body"])
        if reason is None:
            out.append((r["request_id"], *[typed[f] for f in FIELDS]))
    return out


def rejected_requests(d):
    out = []
    for r in load(d, "post_requests"):
        reason, _ = judge_body(r["body"])
        if reason is not None:
            out.append((r["request_id"], reason))
    return out


def rejection_reason_counts(d):
    reqs = load(d, "post_requests")
    counts = Counter(judge_body(r["body"])[0] or "accepted" for r in reqs)
    return [(k, v, v / len(reqs)) for k, v in counts.items()]


def ingest_requests_and_land(d):
    out = []
    for r in load(d, "post_requests"):
        reason, typed = judge_body(r["body"])
        if reason is None:
            out.append((r["request_id"], utc_day(r["received_at"]), *[typed[f] for f in FIELDS]))
    return out


# ------------------------------------------------------------------ posts


def _post(r):
    return tuple(r[f] for f in FIELDS)


def read_source_table(d):
    return [_post(r) for r in load(d, "posts")]


def page_source_rows(d, offset=20, n=10):
    rows = sorted(load(d, "posts"), key=lambda r: r["index"])
    return [_post(r) for r in rows[offset:offset + n]]


def sample_source_with_replacement(d, seed=100, draws=1000):
    rows = sorted(load(d, "posts"), key=lambda r: r["index"])
    out = []
    for i in range(draws):
        m = int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:12], 16)
        out.append((i, *_post(rows[m % len(rows)])))
    return out


def dedup_posts_by_unique_id(d):
    rows = load(d, "posts")
    best = {}
    for r in rows:
        if r["unique_id"] is not None and (r["unique_id"] not in best or r["index"] < best[r["unique_id"]]["index"]):
            best[r["unique_id"]] = r
    return [_post(r) for r in best.values()] + [_post(r) for r in rows if r["unique_id"] is None]


COPY_COLUMNS = ["category", "title", "description", "follower_count", "tag_list",
                "is_image_or_video", "image_src", "downloaded", "save_location"]


def duplicate_unique_id_report(d):
    groups = defaultdict(list)
    for r in load(d, "posts"):
        if r["unique_id"] is not None:
            groups[r["unique_id"]].append(r)
    out = []
    for uid, rows in groups.items():
        if len(rows) > 1:
            differing = tuple(c for c in COPY_COLUMNS if len({r[c] for r in rows}) > 1)
            idx = tuple(sorted(r["index"] for r in rows))
            out.append((uid, len(rows), idx[0], idx, differing))
    return out


def strip_braces_text(d):
    return [(r["index"], strip(r["title"]), strip(r["description"])) for r in load(d, "posts")]


def classify_media_type(d):
    return [(r["index"], r["is_image_or_video"], media(r["is_image_or_video"])) for r in load(d, "posts")]


def encode_source_json(d):
    return [(r["index"], _post(r)) for r in load(d, "posts")]


def publish_source_to_topic(d):
    return [(r["index"], "posts.raw", None, _post(r)) for r in load(d, "posts")]


def load_source_to_serving(d):
    return [(r["index"], r["category"], r["title"], r["description"], r["follower_count"],
             r["is_image_or_video"], r["image_src"], tag_set(r["tag_list"])) for r in load(d, "posts")]


def _diff(left, right, statuses):
    out = []
    for k in set(left) | set(right):
        if k not in right:
            out.append((k, statuses[0], ()))
        elif k not in left:
            out.append((k, statuses[1], ()))
        else:
            changed = tuple(c for i, c in enumerate(VALUES7) if left[k][i] != right[k][i])
            if changed:
                out.append((k, statuses[2], changed))
    return out


def source_serving_diff(d):
    left = {r[0]: r[1:] for r in load_source_to_serving(d)}
    right = {r["site_index"]: tuple(r[c] for c in VALUES7) for r in load(d, "serving_posts")}
    return _diff(left, right, ("missing", "orphan", "changed"))


# ------------------------------------------------------------------ topic


def _messages(d):
    return load(d, "topic_messages")


def decode_topic_messages(d):
    return [(m["topic"], m["partition"], m["offset"], decode(m["value"])) for m in _messages(d)]


def _message_records(d):
    out = []
    for m in _messages(d):
        payload = decode(m["value"])
        rec, corrupt = record_of_payload(payload)
        out.append({**m, "payload": payload, **rec, "corrupt": corrupt})
    return out


def flatten_messages_with_time(d):
    return [(m["topic"], m["partition"], m["offset"], m["timestamp"], *[m[f] for f in FIELDS])
            for m in _message_records(d)]


def validate_topic_payloads(d):
    out = []
    for m in _messages(d):
        payload = decode(m["value"])
        reason = "malformed" if payload in (None, "") else judge_body(payload)[0]
        out.append((m["topic"], m["partition"], m["offset"], reason is None, reason))
    return out


def read_topic_from_time(d, start="2025-03-15T00:00:00+00:00"):
    s = micros(dt.datetime.fromisoformat(start))
    msgs = _messages(d)
    resume = {}
    for m in msgs:
        if m["timestamp"] >= s:
            k = (m["topic"], m["partition"])
            resume[k] = min(resume.get(k, m["offset"]), m["offset"])
    return [(m["key"], m["value"], m["topic"], m["partition"], m["offset"], m["timestamp"], m["timestampType"])
            for m in msgs if (m["topic"], m["partition"]) in resume and m["offset"] >= resume[(m["topic"], m["partition"])]]


def topic_offset_ranges(d):
    groups = defaultdict(list)
    for m in _messages(d):
        groups[(m["topic"], m["partition"])].append(m)
    out = []
    for (t, p), ms in groups.items():
        lo, hi = min(m["offset"] for m in ms), max(m["offset"] for m in ms)
        out.append((t, p, lo, hi, len(ms), hi - lo + 1 - len(ms),
                    min(m["timestamp"] for m in ms), max(m["timestamp"] for m in ms)))
    return out


def late_message_report(d):
    groups = defaultdict(list)
    for m in _messages(d):
        groups[(m["topic"], m["partition"])].append(m)
    out = []
    for (t, p), ms in groups.items():
        ms.sort(key=lambda m: m["offset"])
        best = None
        for m in ms:
            if best is not None and m["timestamp"] < best:
                out.append((t, p, m["offset"], m["timestamp"], best - m["timestamp"]))
            best = m["timestamp"] if best is None else max(best, m["timestamp"])
    return out


def repeated_payloads_report(d):
    groups = defaultdict(list)
    for m in _messages(d):
        if m["value"] is not None:
            groups[m["value"]].append(m)
    out = []
    for value, ms in groups.items():
        if len(ms) > 1:
            first = min(ms, key=lambda m: (m["timestamp"], m["partition"], m["offset"]))
            out.append((hashlib.sha256(value).hexdigest(), len(ms), len({m["partition"] for m in ms}),
                        min(m["timestamp"] for m in ms), max(m["timestamp"] for m in ms),
                        first["partition"], first["offset"]))
    return out


def unknown_fields_report(d):
    stats = {}
    for m in _messages(d):
        payload = decode(m["value"])
        if payload is None:
            continue
        ok, value = _loads(payload)
        if not ok or not isinstance(value, dict):
            continue
        for name in set(value) - set(FIELDS):
            n, lo, hi = stats.get(name, (0, m["timestamp"], m["timestamp"]))
            stats[name] = (n + 1, min(lo, m["timestamp"]), max(hi, m["timestamp"]))
    return [(k, *v) for k, v in stats.items()]


def _good_messages(d):
    return [m for m in _message_records(d) if not m["corrupt"] and m["index"] is not None]


def _topic_latest(d):
    best = {}
    for m in _good_messages(d):
        key = (m["timestamp"], m["partition"], m["offset"])
        if m["index"] not in best or key > best[m["index"]][0]:
            best[m["index"]] = (key, m)
    return {k: m for k, (_, m) in best.items()}


def rebuild_serving_from_topic(d):
    return [(m["category"], m["index"], m["title"], m["description"], m["follower_count"],
             m["is_image_or_video"], m["image_src"], tag_set(m["tag_list"]), m["timestamp"])
            for m in _topic_latest(d).values()]


def stream_upsert_serving(d):
    table = _serving_rows(d)
    for k, m in _topic_latest(d).items():
        if k not in table or m["timestamp"] >= table[k][-1]:
            table[k] = (k, m["category"], m["title"], m["description"], m["follower_count"],
                        m["is_image_or_video"], m["image_src"], tag_set(m["tag_list"]), m["timestamp"])
    return list(table.values())


def stream_clean_append(d):
    return [(m["category"], m["index"], m["title"], m["description"], m["follower_count"], m["tag_list"],
             m["is_image_or_video"], m["image_src"], m["timestamp"]) for m in _message_records(d)]


def stream_quarantine_bad_messages(d):
    out = []
    for m in _message_records(d):
        reason = "corrupt" if m["corrupt"] else ("null_key" if m["index"] is None else None)
        if reason:
            out.append((m["topic"], m["partition"], m["offset"], m["timestamp"], reason, m["payload"]))
    return out


def land_messages_by_date(d):
    return [(utc_day(m["timestamp"]), hashlib.sha256(f"{m['topic']}:{m['partition']}:{m['offset']}".encode()).hexdigest(),
             m["topic"], m["partition"], m["offset"], m["timestamp"], decode(m["value"])) for m in _messages(d)]


# ------------------------------------------------------------------ serving and stream tables


def _shown(r):
    return tuple(r[c] for c in SERVING if c != "written_at")


def preview_serving(d, n=10):
    return [_shown(r) for r in sorted(load(d, "serving_posts"), key=lambda r: r["site_index"])[:n]]


def preview_serving_narrow(d, n=10):
    return [(r["site_index"], r["category"], r["title"])
            for r in sorted(load(d, "serving_posts"), key=lambda r: r["site_index"])[:n]]


def select_serving_narrow(d):
    return [(r["site_index"], r["category"], r["title"]) for r in load(d, "serving_posts")]


def page_serving_rows(d, offset=20, n=10):
    return [_shown(r) for r in sorted(load(d, "serving_posts"), key=lambda r: r["site_index"])[offset:offset + n]]


def _nulls_last(v):
    return (v is None, v if v is not None else "")


def sort_by_category(d, n=100):
    rows = sorted(load(d, "serving_posts"), key=lambda r: (_nulls_last(r["category"]), r["site_index"]))[:n]
    return [(i + 1, r["site_index"], r["category"], r["title"]) for i, r in enumerate(rows)]


def sort_by_media_type(d, n=100):
    rows = sorted(load(d, "serving_posts"), key=lambda r: (_nulls_last(media(r["is_image_or_video"])), r["site_index"]))[:n]
    return [(i + 1, r["site_index"], r["is_image_or_video"], media(r["is_image_or_video"])) for i, r in enumerate(rows)]


def _stream_rows(d):
    return [tuple(r[c] for c in STREAM) for r in load(d, "stream_posts")]


def dedup_stream_table(d):
    return list(set(_stream_rows(d)))


def _text_key(v):
    # NULL lowest, then code point order.
    return (0, "") if v is None else (1, v)


def latest_per_key_stream_table(d):
    best = {}
    order = ["time_stamp", "title", "description", "follower_count", "tag_list", "category",
             "is_image_or_video", "image_src"]
    for row in set(_stream_rows(d)):
        r = dict(zip(STREAM, row))
        if r["site_index"] is None:
            continue
        key = tuple(_text_key(r[c]) for c in order)
        if r["site_index"] not in best or key > best[r["site_index"]][0]:
            best[r["site_index"]] = (key, row)
    return [row for _, row in best.values()]


def _stream_as_serving(d):
    out = {}
    for row in latest_per_key_stream_table(d):
        r = dict(zip(STREAM, row))
        out[r["site_index"]] = (r["category"], r["title"], r["description"], r["follower_count"],
                                r["is_image_or_video"], r["image_src"], tag_set(r["tag_list"]), r["time_stamp"])
    return out


def reconcile_batch_stream(d):
    left = {r["site_index"]: tuple(r[c] for c in VALUES7) for r in load(d, "serving_posts")}
    right = {k: v[:7] for k, v in _stream_as_serving(d).items()}
    return _diff(left, right, ("batch_only", "stream_only", "differ"))


def combined_serving_view(d):
    batch = {r["site_index"]: r for r in load(d, "serving_posts")}
    live = _stream_as_serving(d)
    out = []
    for k in set(batch) | set(live):
        b = batch.get(k)
        s = live.get(k)
        if s is None or (b is not None and b["written_at"] > s[7]):
            out.append((k, *[b[c] for c in VALUES7], b["written_at"], "batch"))
        else:
            out.append((k, *s[:7], s[7], "stream"))
    return out


def stream_table_repeats_by_day(d):
    by_day = defaultdict(list)
    for row in _stream_rows(d):
        by_day[utc_day(row[-1])].append(row)
    out = []
    for day, rows in by_day.items():
        distinct = len(set(rows))
        out.append((day, len(rows), distinct, len(rows) - distinct, sum(1 for r in rows if r[1] is None),
                    len({r[1] for r in rows if r[1] is not None})))
    return out


def sample_bounds(n, f=0.1):
    return n * f - (4 * math.sqrt(n * f) + 1), n * f + (4 * math.sqrt(n * f) + 1)



def stream_ingest_requests(d):
    return ingest_requests(d)


def read_serving_table(d):
    return [tuple(r[c] for c in SERVING) for r in load(d, "serving_posts")]


def trace_posts_across_layers(d):
    layers = [
        [r["index"] for r in load(d, "posts")],
        [r[1 + FIELDS.index("index")] for r in ingest_requests(d)],
        [m["index"] for m in _good_messages(d)],
        [r["index"] for r in good(landed(d))],
        [r["site_index"] for r in load(d, "serving_posts")],
        [r["site_index"] for r in load(d, "stream_posts")],
    ]
    source, requests, messages, records, serving, stream = map(Counter, layers)
    keys = set().union(*layers) - {None}
    return [(k, source[k] > 0, requests[k], messages[k], records[k], serving[k] > 0, stream[k]) for k in keys]


def merge_into_buckets(d):
    table, out = {k: None for k in _serving_rows(d)}, []
    everything = landed(d)
    days = sorted({r["ingest_date"] for r in load(d, "landed_files")})
    for version, day in enumerate(days, 1):
        keys = {r["index"] for r in good(everything) if r["ingest_date"] == day}
        new = keys - table.keys()
        table.update(dict.fromkeys(keys))
        out.append((version, day, len(new), len(keys) - len(new), len(table)))
    return out


def push_serving_changes(d):
    held, out = _serving_rows(d), []
    for row in backfill_serving_all_days(d):
        if row[0] not in held:
            out.append((*row, "insert"))
        elif tuple(row[1:-1]) != tuple(held[row[0]][1:-1]):
            out.append((*row, "update"))
    return out


def post_version_history(d):
    posts = {}
    for m in _good_messages(d):
        posts.setdefault(m["index"], []).append(m)
    out = []
    for index, messages in posts.items():
        versions = []
        for m in sorted(messages, key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
            content = (m["category"], m["title"], m["description"], m["follower_count"], m["is_image_or_video"], m["image_src"], tag_set(m["tag_list"]))
            if not versions or versions[-1][0] != content:
                versions.append([content, m["timestamp"], 0])
            versions[-1][2] += 1
        for n, (content, start, count) in enumerate(versions, 1):
            out.append((index, n, *content, start, versions[n][1] if n < len(versions) else None, count))
    return out


def stream_post_counts_by_hour(d):
    seen = {}
    for m in _good_messages(d):
        seen.setdefault((m["timestamp"] // 3_600_000_000 * 3_600_000_000, m["category"]), []).append(m["index"])
    return [(hour, category, len(indexes), len(set(indexes))) for (hour, category), indexes in seen.items()]


def match_requests_to_messages(d):
    sent = defaultdict(list)
    for m in load(d, "api_messages"):
        sent[m["request_id"]].append(m["timestamp"])
    out = []
    for r in load(d, "post_requests"):
        reason, fields = judge_body(r["body"])
        if reason is None and not any(abs(t - r["received_at"]) <= 3_600_000_000 for t in sent[r["request_id"]]):
            out.append((r["request_id"], r["received_at"], *[fields[f] for f in FIELDS]))
    return out


def _words(text):
    runs = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text or "")
    return [w.lower() for w in runs.split()]


def search_posts(d):
    posts = [(r["site_index"], Counter(_words(r["title"]) + _words(r["description"]))) for r in load(d, "serving_posts")]
    holders = defaultdict(list)
    for at, (_, words) in enumerate(posts):
        for word in words:
            holders[word].append(at)
    mean = sum(words.total() for _, words in posts) / max(1, len(posts))
    out = []
    for search in {t for r in load(d, "serving_posts") for t in r["tags"] or () if t is not None}:
        scores = defaultdict(float)
        for word in set(_words(search)):
            n = len(holders[word])
            for at in holders[word]:
                f, length = posts[at][1][word], posts[at][1].total()
                scores[posts[at][0]] += math.log(1 + (len(posts) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)
        best = sorted((-round(score, 6), key) for key, score in scores.items())[:10]
        out += [(search, rank, key, -score) for rank, (score, key) in enumerate(best, 1)]
    return out


def page_serving_deep(d, n=10):
    keys = sorted(r["site_index"] for r in load(d, "serving_posts"))
    pages = [keys[at : at + n] for at in range(0, len(keys), n)]
    return [(number, page[0], page[-1], len(page)) for number, page in enumerate(pages, 1)]


def tag_reach(d):
    held = defaultdict(lambda: defaultdict(set))
    for m in _good_messages(d):
        for tag in set(split(m["tag_list"]) or ()) - {""}:
            held[tag][m["timestamp"] // 86_400_000_000].add(m["index"])
    out = []
    for tag, days in held.items():
        for day in days:
            over = lambda first, last: set().union(*[days.get(day + k, ()) for k in range(first, last + 1)])
            spans = over(0, 0), over(-6, 0), over(-27, 0), over(-6, 0) & over(-13, -7)
            out.append((tag, utc_day(day * 86_400_000_000), *[float(len(s)) for s in spans]))
    return out


def _post_named(value):
    """The key a record's index gives, as the API reads it."""
    index = value.get("index") if isinstance(value, dict) else None
    if isinstance(index, str) and re.fullmatch(r"-?[0-9]+", index):
        index = int(index)
    return index if is_int32(index) else None


def erase_posts(d):
    erased, removed = {r["site_index"] for r in load(d, "erasure_requests")}, Counter()
    for file in load(d, "landed_files"):
        for line in (file["content"] or "").split("\n"):
            value = _loads(line)[1]
            for record in value if isinstance(value, list) else [value]:
                removed[file["path"], _post_named(record)] += 1
    for table in ("serving_posts", "stream_posts"):
        removed.update((table, r["site_index"]) for r in load(d, table))
    return [(place, key, n) for (place, key), n in removed.items() if key in erased]
