"""Plain-Python versions of the ingest jobs, written for clarity, used as test oracles."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq

KNOWN = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
]


def load(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


class Whole(int):
    """A JSON number that remembers how it was written."""


class Fraction(float):
    """As :class:`Whole`, for numbers with a fraction or an exponent."""


def _spelled(kind):
    def number(literal):
        value = kind(literal)
        value.literal = literal
        return value

    return number


def parse(text):
    return json.loads(text, parse_int=_spelled(Whole), parse_float=_spelled(Fraction))


def as_array(body):
    if body is None:
        return None
    try:
        v = parse(body)
    except ValueError:
        return None
    return v if isinstance(v, list) else None


def decode(pages):
    out = []
    for p in pages:
        arr = as_array(p["body"]) if p["http_status"] == 200 else None
        if arr is None:
            continue
        for i, rec in enumerate(arr):
            out.append((p["fetch_id"], p["run_id"], p["page"], i, rec))
    return out


def walk_runs(pages):
    """Per run: (succeeded, capped, first_empty, last_read, read pages {page: final row})."""
    by_run = defaultdict(list)
    for p in pages:
        by_run[p["run_id"]].append(p)
    result = {}
    for run, rows in by_run.items():
        finals = {}
        for r in sorted(rows, key=lambda r: r["fetched_at"]):
            finals[r["page"]] = r
        cap = max((r["max_pages"] for r in rows if r["max_pages"] is not None), default=None)
        empties = [pg for pg, r in finals.items() if as_array(r["body"]) == []]
        first_empty = min(empties) if empties else None
        end = min((pg for pg in empties if finals[pg]["http_status"] == 200), default=None)
        read, page, ok, capped = {}, 1, True, False
        while True:
            if cap is not None and page > cap:
                capped = end is None or end > cap
                break
            r = finals.get(page)
            if page == end:
                break
            if r is None or r["http_status"] != 200 or as_array(r["body"]) is None:
                ok = False
                break
            read[page] = r
            page += 1
        result[run] = (ok, capped, first_empty, read)
    return result


def scan(pages):
    out = []
    for run, (ok, _, _, read) in walk_runs(pages).items():
        if not ok:
            continue
        for page in sorted(read):
            for i, rec in enumerate(as_array(read[page]["body"])):
                out.append((run, page, i, rec))
    return out


def flatten(rec: dict) -> dict:
    out = {}
    for k, v in rec.items():
        if isinstance(v, dict):
            for kk, vv in flatten(v).items():
                out[f"{k}_{kk}"] = vv
        else:
            out[k] = v
    return out


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return v.literal
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return v
