"""A plain-Python statement of the CSV reading and profiling rules, used to check the Spark jobs.

Bodies are parsed with the standard library's ``csv`` module; types,
statistics, top values and correlations follow the rules directly, row by
row, with no shared code.
"""

from __future__ import annotations

import csv
import io
import math
import re
from collections import Counter

NULL_TOKENS = {"", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None", "NaN", "nan",
               "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
BOOLS = {"True", "TRUE", "true", "False", "FALSE", "false"}
INT = re.compile(r"[+-]?[0-9]+")
NUM = re.compile(r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))")


def parse(body: str):
    """``(names, records)`` or ``None`` when the body is rejected."""
    if body.startswith("﻿"):
        body = body[1:]
    try:
        rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r != []]
        closed = [r for r in csv.reader(io.StringIO(body + "\n\x01", newline="")) if r != []]
    except csv.Error:
        return None
    if closed[-1:] != [["\x01"]]:  # a last field that is still open takes in what is appended
        return None
    if not rows:
        return None
    header, data = rows[0], rows[1:]
    if any(len(r) > len(header) for r in data):
        return None
    names, seen = [], Counter()
    named = [h if h != "" else f"Unnamed: {i}" for i, h in enumerate(header)]
    for h in named:
        names.append(h if seen[h] == 0 else f"{h}.{seen[h]}")
        seen[h] += 1
    return names, [r + [None] * (len(names) - len(r)) for r in data]


def nulled(v):
    return None if v is None or v in NULL_TOKENS else v


def dtype(values: list, n_rows: int) -> str:
    vals = [v for v in values if v is not None]
    if not vals:
        return "object" if n_rows == 0 else "float64"
    if all(INT.fullmatch(v) for v in vals):
        return "int64" if len(vals) == n_rows else "float64"
    if all(NUM.fullmatch(v) for v in vals):
        return "float64"
    if all(v in BOOLS for v in vals):
        return "bool" if len(vals) == n_rows else "object"
    return "object"


def role(t: str):
    return {"int64": "numeric", "float64": "numeric", "object": "categorical"}.get(t)


def finite(x):
    return x if x is not None and math.isfinite(x) else None


def quantile(sorted_vals: list[float], p: float):
    h = (len(sorted_vals) - 1) * p
    lo, hi = math.floor(h), math.ceil(h)
    a, b = sorted_vals[lo], sorted_vals[hi]
    if h == lo:
        return a
    return a + (h - lo) * (b - a)


def describe(xs: list[float]):
    n = len(xs)
    if n == 0:
        return (0, None, None, None, None, None, None, None)
    mean = sum(xs) / n
    if n > 1 and all(math.isfinite(x) for x in xs):
        std = math.sqrt(sum((x - mean) ** 2 for x in xs) / (n - 1))
    else:
        std = None
    s = sorted(xs)
    qs = [quantile(s, p) for p in (0.25, 0.5, 0.75)]
    return (n, finite(mean), finite(std), finite(s[0]), *[finite(q) for q in qs], finite(s[-1]))


def pearson(pairs: list[tuple[float, float]]) -> float:
    pairs = [(a, b) for a, b in pairs if a is not None and b is not None and math.isfinite(a) and math.isfinite(b)]
    if len(pairs) < 2:
        return 0.0
    ma = sum(a for a, _ in pairs) / len(pairs)
    mb = sum(b for _, b in pairs) / len(pairs)
    sxy = sum((a - ma) * (b - mb) for a, b in pairs)
    sxx = sum((a - ma) ** 2 for a, _ in pairs)
    syy = sum((b - mb) ** 2 for _, b in pairs)
    if sxx <= 0 or syy <= 0:
        return 0.0
    return max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))


def profile(bodies):
    """Expected rows of each CSV query for ``(upload_id, file_key, body)`` triples."""
    out = {k: [] for k in ("csv_scan", "csv_null_tokens", "csv_infer_types", "csv_body_shapes",
                           "csv_preview_quality", "csv_numeric_stats", "csv_top_values", "csv_correlations",
                           "csv_preview_head", "csv_rejected_bodies", "csv_value_counts",
                           "csv_column_null_counts")}
    for uid, key, body in bodies:
        parsed = parse(body)
        if parsed is None:
            out["csv_rejected_bodies"].append((uid,))
            continue
        names, data = parsed
        n = len(data)
        out["csv_body_shapes"].append((uid, key, n, len(names)))
        cols = []
        for pos, name in enumerate(names):
            raw = [r[pos] for r in data]
            vals = [nulled(v) for v in raw]
            cols.append(vals)
            for rec, (v, nv) in enumerate(zip(raw, vals), start=1):
                out["csv_scan"].append((uid, key, rec, pos, name, v))
                out["csv_null_tokens"].append((uid, key, rec, pos, name, nv))
                if rec <= 50:
                    out["csv_preview_head"].append((uid, rec, pos, name, nv))
        types = [dtype(c, n) for c in cols]
        for pos, c in enumerate(cols):
            if n:
                nulls_here = sum(v is None for v in c)
                out["csv_column_null_counts"].append((uid, pos, names[pos], nulls_here, n - nulls_here))
        for pos, (name, t) in enumerate(zip(names, types)):
            out["csv_infer_types"].append((uid, pos, name, t, role(t)))
        nulls = sum(v is None for c in cols for v in c)
        out["csv_preview_quality"].append((uid, key, n, len(names), nulls, len(set(types))))
        numeric = [pos for pos, t in enumerate(types) if role(t) == "numeric"]
        as_num = {pos: [None if v is None else float(v) for v in cols[pos]] for pos in numeric}
        for pos in numeric:
            xs = [x for x in as_num[pos] if x is not None]
            out["csv_numeric_stats"].append((uid, pos, names[pos], *describe(xs)))
        for pos, t in enumerate(types):
            if t != "object":
                continue
            vals = [v for v in cols[pos] if v is not None]
            if vals and all(v in BOOLS for v in vals):
                vals = ["True" if v in ("True", "TRUE", "true") else "False" for v in vals]
            for v, c in Counter(vals).items():
                out["csv_value_counts"].append((uid, pos, names[pos], v, c))
            ranked = sorted(Counter(vals).items(), key=lambda kv: (-kv[1], kv[0]))[:5]
            for rank, (v, c) in enumerate(ranked, start=1):
                out["csv_top_values"].append((uid, pos, names[pos], rank, v, c))
        if len(numeric) >= 2:
            for a in numeric:
                for b in numeric:
                    r = pearson(list(zip(as_num[a], as_num[b])))
                    out["csv_correlations"].append((uid, a, b, names[a], names[b], r))
    return out
