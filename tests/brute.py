"""Brute-force, row-by-row statements of the detection semantics, for tests."""

from collections import defaultdict

from masked import masked

EXCLUDED = ("unable to upload to api", "friendly_reason:")


def distinct_rows(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["event_id"], r)
    return list(seen.values())


def accepted(rows):
    out = []
    for r in distinct_rows(rows):
        m = r["message"]
        if not m or "ERROR" not in m or any(p in m.lower() for p in EXCLUDED):
            continue
        out.append(r)
    return out


def release(r):
    v = (r["release_id"] or "").strip(" ").lower()
    return v or "unknown"


def event_time(r):
    return r["ts"] if r["ts"] is not None else r["ingested_at"]


def registry(spark, rows):
    by_fp = defaultdict(list)
    forms = masked(spark, [r["message"] for r in accepted(rows)])
    for r in accepted(rows):
        clean, fp, hits = forms[r["message"]]
        by_fp[fp].append((event_time(r), r["event_id"], r, clean, hits))
    out = {}
    for fp, evs in by_fp.items():
        evs.sort(key=lambda e: (e[0], e[1]))
        t, eid, r, clean, hits = evs[0]
        out[fp] = dict(first_seen=t, last_seen=max(e[0] for e in evs), occurrence_count=len(evs),
                       sample_message=r["message"][:1024], sanitized_message=clean[:1024],
                       release_id=release(r), first_event_id=eid,
                       first_group=r["log_group"] or "", rules=hits, sanitized=clean)
    return out
