"""Brute-force reference of the response rules, in plain Python.

Written from the stated rules with ``json.loads``, independent of the Spark
code, to check the jobs that turn landed responses into rows.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

from citysnap.feeds import FEEDS, Feed

SECTIONS = [f.section for f in FEEDS]
KNOWN_KEYS = {"AREA_NM", "AREA_CD", *SECTIONS}


class Number(float):
    """A JSON number that keeps its written form."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def utc(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def status(body, fetch_error):
    if fetch_error is not None:
        return "fetch_error", None
    if body is None or len(body) == 0:
        return "empty", None
    try:
        doc = json.loads(body, parse_int=Number, parse_float=Number)
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict) or not isinstance(doc.get("CITYDATA"), dict):
        return "no_envelope", None
    return "ok", doc["CITYDATA"]


def is_empty(v):
    if v is None or v is False:
        return True
    if isinstance(v, (str, list, dict)) and len(v) == 0:
        return True
    return isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0


def section_records(city, name):
    """(records or None when rejected, reason)."""
    if name not in city or is_empty(city[name]):
        return [], None
    v = city[name]
    if isinstance(v, dict):
        return [v], None
    if isinstance(v, list):
        if all(isinstance(e, dict) for e in v):
            return v, None
        return None, "bad_element"
    return None, "scalar"


def leaf_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, Number):
        return v.text
    return json.dumps(v, ensure_ascii=False)


def flatten(rec, prefix=""):
    out = {}
    for k, v in rec.items():
        if isinstance(v, dict) and v:
            out.update(flatten(v, f"{prefix}{k}_"))
        else:
            out[f"{prefix}{k}"] = leaf_text(v)
    return out


def canon(value):
    """JSON arrays and objects compare as JSON, not as text."""
    if isinstance(value, str) and value[:1] in "[{":
        try:
            return json.dumps(json.loads(value), sort_keys=True, ensure_ascii=False)
        except ValueError:
            return value
    return value


def responses(con):
    return con.execute(
        "SELECT AREA_CD, CreateAt, landed_at, body, fetch_error FROM responses"
    ).fetchall()


def classify(con):
    return Counter(
        (a, utc(c), utc(l), status(b, e)[0]) for a, c, l, b, e in responses(con)
    )


def accepted(con):
    for a, c, l, b, e in responses(con):
        st, city = status(b, e)
        if st == "ok":
            yield a, utc(c), utc(l), city


def new_rows(con, feed: Feed):
    rows = []
    for area, created, landed, city in accepted(con):
        recs, _ = section_records(city, feed.section)
        for pos, rec in enumerate(recs or []):
            flat = flatten(rec)
            row = tuple(
                area if c == "AREA_CD" else created if c == "CreateAt" else flat.get(c)
                for c in feed.columns
            )
            rows.append((row, pos, landed))
    return rows


def history(con, feed: Feed):
    cols = ", ".join(f'"{c}"' for c in feed.columns)
    return [tuple(utc(v) for v in r) for r in con.execute(f"SELECT {cols} FROM {feed.table}").fetchall()]


def _hour(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() // 3600)


def _nulls_first(row):
    return tuple((0, "") if v is None else (1, v) for v in row)


def merged(con, feed: Feed, with_history=True):
    idx = {c: i for i, c in enumerate(feed.columns)}
    groups = defaultdict(list)
    items = [(r, 0, -1, dt.datetime.min) for r in (history(con, feed) if with_history else [])]
    items += [(r, 1, pos, landed) for r, pos, landed in new_rows(con, feed)]
    for row, flag, pos, landed in items:
        created = row[idx["CreateAt"]]
        area = row[idx["AREA_CD"]]
        key = tuple(row[idx[k]] for k in feed.keys) + (_hour(created),)
        sort = (created, area is None, area or "", flag, pos, landed, _nulls_first(row))
        groups[key].append((sort, row))
    return Counter(min(g)[1] for g in groups.values())


def section_counts(con):
    out = Counter()
    for area, created, landed, city in accepted(con):
        for s in SECTIONS:
            recs, _ = section_records(city, s)
            out[(area, created, landed, s, None if recs is None else len(recs))] += 1
    return out


def rejected(con):
    out = Counter()
    for area, created, landed, city in accepted(con):
        for s in SECTIONS:
            recs, reason = section_records(city, s)
            if recs is None:
                out[(area, created, landed, s, reason)] += 1
    return out


def envelopes(con):
    out = Counter()
    for area, created, landed, city in accepted(con):
        name = city.get("AREA_NM")
        present = tuple(sorted(s for s in SECTIONS if s in city and not is_empty(city[s])))
        unknown = tuple(sorted(k for k in city if k not in KNOWN_KEYS))
        out[(area, created, landed, name if isinstance(name, str) else None, present, unknown)] += 1
    return out


def _paths(rec, prefix=""):
    for k, v in rec.items():
        if isinstance(v, dict) and v:
            yield from _paths(v, f"{prefix}{k}.")
        else:
            yield f"{prefix}{k}", v


def _type(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    return {str: "string", list: "array", dict: "object"}[type(v)]


def field_stats(con):
    stats = {}
    for _, created, _, city in accepted(con):
        for s in SECTIONS:
            recs, _ = section_records(city, s)
            for rec in recs or []:
                for path, v in _paths(rec):
                    st = stats.setdefault((s, path), [0, created, created, set()])
                    st[0] += 1
                    st[1] = min(st[1], created)
                    st[2] = max(st[2], created)
                    if _type(v):
                        st[3].add(_type(v))
    return stats


def field_inventory(con):
    declared = {(f.section, ".".join(f.path(c))) for f in FEEDS for c in f.columns}
    return Counter(
        (s, p, n, (s, p) in declared, first, last)
        for (s, p), (n, first, last, _) in field_stats(con).items()
    )


def type_drift(con):
    return Counter(
        (s, p, tuple(sorted(types)))
        for (s, p), (_, _, _, types) in field_stats(con).items()
        if len(types) >= 2
    )
