"""A slow, independent pure-Python model of the ingest rules, for tests."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import Counter

import duckdb

REQUEST = re.compile(r"(.+) (.+) (.+)")
FIELDS = ["remote_addr", "remote_user", "time", "request", "status", "body_bytes_sent",
          "http_referer", "http_user_agent", "http_x_forwarded_for"]
SNAP = ["site", "remote_addr", "remote_user", "time", "status", "body_bytes_sent",
        "http_referer", "http_user_agent", "http_x_forwarded_for", "method", "path", "protocol"]
ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})")
INT = re.compile(r"[+-]?\d+")


def parse(line: str):
    """The nine values of a line, or None if it is damaged."""
    if line == "":
        return None
    try:
        rows = list(csv.reader([line], strict=True))
    except csv.Error:
        return None
    if len(rows) != 1 or len(rows[0]) != 9:
        return None
    v = [x if x != "" else None for x in rows[0]]
    t, s, b = v[2], v[4], v[5]
    if t is not None:
        if not ISO.fullmatch(t):
            return None
        v[2] = dt.datetime.fromisoformat(t.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
    if s is not None:
        if not INT.fullmatch(s) or not -32768 <= int(s) <= 32767:
            return None
        v[4] = int(s)
    if b is not None:
        if not INT.fullmatch(b) or not -2**31 <= int(b) < 2**31:
            return None
        v[5] = int(b)
    return v


def split(request):
    if request is None:
        return (None, None, None)
    m = REQUEST.search(request)
    return m.groups() if m else ("", "", "")


def load_lines(folder):
    con = duckdb.connect()
    return con.sql(f"SELECT site, file_name, line_no, line FROM '{folder}/log_lines.parquet'").fetchall()


def load_snapshot(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    cols = ", ".join(SNAP)
    return [tuple(r) for r in con.sql(f"SELECT {cols} FROM '{folder}/log_snapshot.parquet'").fetchall()]


def accepted(lines):
    """Rows ``(site, file, line_no, values)`` of files without damaged lines."""
    parsed = [(s, f, n, parse(l)) for s, f, n, l in lines]
    bad = {f for s, f, n, v in parsed if v is None}
    return [(s, f, n, v) for s, f, n, v in parsed if f not in bad], sorted(bad)


def snapshot_row(site, v):
    addr, user, t, req, status, size, ref, agent, xff = v
    return (site, addr, user, t, status, size, ref, agent, xff) + tuple(split(req))


def marks(snapshot):
    out = {}
    for r in snapshot:
        if r[3] is not None:
            out[r[0]] = max(out.get(r[0], r[3]), r[3])
        else:
            out.setdefault(r[0], None)
    return out


def incremental(snapshot, lines):
    acc, _ = accepted(lines)
    m = marks(snapshot)
    new = [snapshot_row(s, v) for s, f, n, v in acc
           if m.get(s) is not None and v[2] is not None and v[2] > m[s]]
    return Counter(set(snapshot) | set(new))


def norm(rows):
    out = Counter()
    for r in rows:
        out[tuple((x.astimezone(dt.timezone.utc).replace(tzinfo=None)
                   if isinstance(x, dt.datetime) and x.tzinfo else x) for x in r)] += 1
    return out
