"""Jobs without SQL statements, checked against brute-force Python over the same tables."""

import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from quotelake.jobs import fetchlog, history, table
from tests.compare import assert_rows_equal, rows_of

SNAP = ["longName", "sector", "marketCap", "volume", "quoteType", "regularMarketPrice", "open", "dayLow", "dayHigh"]


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _distinct_calls(folder):
    seen = {}
    for r in _rows(folder, "fetch_responses"):
        seen.setdefault(r["response_id"], r)
    return list(seen.values())


def _pairs(text):
    """Independent parse: Python's json with ordered pairs; None unless an object."""
    try:
        pairs = json.loads(text, object_pairs_hook=lambda p: ("obj", p))
    except ValueError:
        return None
    return pairs[1] if isinstance(pairs, tuple) and pairs[0] == "obj" else None


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_payload_unpivot_keys_and_text_values(spark, folder):
    got = rows_of(fetchlog.payload_unpivot(spark, folder))
    want = []
    for r in _distinct_calls(folder):
        if r["payload"] is None:
            continue
        pairs = _pairs(r["payload"])
        if pairs is None:
            continue
        for i, (k, v) in enumerate(pairs):
            want.append((r["response_id"], r["symbol"], i, k, v if isinstance(v, str) or v is None else "<non-text>"))
    by_key = {(w[0], w[2]): w for w in want}
    assert len(got) == len(want)
    for g in got:
        w = by_key[(g[0], g[2])]
        assert g[:4] == w[:4]
        if w[4] != "<non-text>":
            assert g[4] == w[4]
        else:
            assert g[4] is not None


def test_attribute_pivot_last_occurrence_wins(spark, folder):
    got = rows_of(fetchlog.attribute_pivot(spark, folder))
    want = []
    for r in _distinct_calls(folder):
        pairs = _pairs(r["payload"]) if r["payload"] is not None else None
        if not pairs:
            continue
        last = {}
        for k, v in pairs:
            last[k] = v
        vals = []
        for n in SNAP:
            v = last.get(n)
            vals.append(v if v is None or isinstance(v, str) else "<num>")
        want.append((r["response_id"], r["symbol"], *vals))
    want_by = {w[0]: w for w in want}
    assert len(got) == len(want)
    for g in got:
        w = want_by[g[0]]
        for a, b in zip(g, w):
            if b == "<num>":
                float(a)
            else:
                assert a == b, (g, w)


def _number(v):
    """Brute-force number reading of one attribute value."""
    import re

    if isinstance(v, bool) or v is None or isinstance(v, tuple):
        return None
    if isinstance(v, (int, float)):
        f = float(v)
        return None if math.isnan(f) else f
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
        return float(v)
    if re.fullmatch(r"\+?Infinity", v):
        return math.inf
    if v == "-Infinity":
        return -math.inf
    return None


def test_coerce_numeric_matches_brute_force_reading(spark, folder):
    got = {(r[0], r[1]): r for r in rows_of(fetchlog.coerce_numeric(spark, folder))}
    n = 0
    for r in _distinct_calls(folder):
        pairs = _pairs(r["payload"]) if r["payload"] is not None else None
        for i, (k, v) in enumerate(pairs or []):
            if k in ("marketCap", "regularMarketPrice", "open", "dayLow", "dayHigh"):
                g = got[(r["response_id"], i)]
                assert g[2] == k
                want = _number(v)
                assert (g[4] is None and want is None) or g[4] == pytest.approx(want), (g, v)
                n += 1
    assert n == len(got)


def test_payload_attribute_profile_counts(spark, folder):
    got = {r[0]: r for r in rows_of(fetchlog.payload_attribute_profile(spark, folder))}
    prof = {}
    for r in _distinct_calls(folder):
        pairs = _pairs(r["payload"]) if r["payload"] is not None else None
        if pairs is None:
            continue
        counts = {}
        for k, v in pairs:
            p = prof.setdefault(k, [0, 0, 0, 0, 0, 0])
            counts[k] = counts.get(k, 0) + 1
            kind = 1 if v is None else 2 if isinstance(v, str) else 3 if isinstance(v, (int, float)) and not isinstance(v, bool) else 4
            p[kind] += 1
        for k, c in counts.items():
            prof[k][0] += 1
            if c > 1:
                prof[k][5] += 1
    assert set(got) == set(prof)
    for k, p in prof.items():
        assert got[k][1:] == tuple(p), k


def test_fetch_rejects_reason_and_errors(spark, folder):
    per = {}
    for r in _distinct_calls(folder):
        e = per.setdefault((r["run_id"], r["symbol"]), {"usable": False, "answered": False, "att": 0, "err": None})
        pairs = _pairs(r["payload"]) if r["payload"] is not None else None
        e["usable"] |= bool(pairs)
        e["answered"] |= r["payload"] is not None
        e["att"] = max(e["att"], r["attempt"])
        if r["payload"] is None:
            key = (r["attempt"], r["response_id"])
            if e.get("k") is None or key > e["k"]:
                e["k"], e["err"] = key, r["error"]
    want = [(k[0], k[1], "empty" if e["answered"] else "error", e["att"], e["err"])
            for k, e in per.items() if not e["usable"]]
    assert_rows_equal(rows_of(fetchlog.fetch_rejects(spark, folder)), want)


def _as_double(v):
    n = _number(v if not isinstance(v, tuple) else None)
    return n


def _as_long(v):
    import re

    if isinstance(v, bool) or v is None or isinstance(v, tuple):
        return None
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        i = int(v)
        return i if -2**63 <= i < 2**63 else None
    f = _number(v)
    if f is None or math.isinf(f) or f != math.floor(f) or abs(f) >= 9.223372036854775807e18:
        return None
    return int(f)


def test_extract_snapshot_rows(spark, folder):
    calls = _distinct_calls(folder)
    last_req = {}
    for r in calls:
        last_req[r["run_id"]] = max(last_req.get(r["run_id"], r["requested_at"]), r["requested_at"])
    best = {}
    for r in calls:
        pairs = _pairs(r["payload"]) if r["payload"] is not None else None
        if not pairs:
            continue
        key = (r["run_id"], r["symbol"].replace(".SA", ""))
        order = (r["requested_at"], r["symbol"])
        if key not in best or order < best[key][0]:
            best[key] = (order, pairs)
    want = []
    for (run, ticker), (_o, pairs) in best.items():
        last = {}
        for k, v in pairs:
            last[k] = v
        vals = []
        for n in SNAP:
            v = last.get(n)
            if n in ("longName", "sector", "quoteType"):
                vals.append(v if v is None or isinstance(v, str) else "<json>")
            elif n in ("marketCap", "volume"):
                vals.append(_as_long(v))
            else:
                vals.append(_as_double(v))
        day = last_req[run].astimezone(dt.timezone.utc).date()
        want.append((run, day, ticker, *vals))
    got = rows_of(fetchlog.extract_snapshot(spark, folder))
    want_by = {(w[0], w[2]): w for w in want}
    assert len(got) == len(want)
    for g in got:
        w = want_by[(g[0], g[2])]
        assert g[1] == w[1].isoformat()
        for a, b in zip(g[3:], w[3:]):
            if b == "<json>":
                assert a is not None
            elif isinstance(b, float):
                assert a == pytest.approx(b), (g, w)
            else:
                assert a == b, (g, w)


def test_approx_distinct_within_five_percent(spark, folder):
    exact = {}
    for r in _rows(folder, "raw_snapshots"):
        d = _path_date(r["object_key"])
        exact.setdefault(d, set()).add(r["ticker"])
    got = rows_of(history.approx_distinct_tickers_per_day(spark, folder))
    assert len(got) == len(exact)
    for d, est in got:
        n = len(exact[dt.date.fromisoformat(d)])
        assert abs(est - n) <= 0.05 * n


def _path_date(key):
    import re

    parts = {}
    for seg in ("/" + key).split("/"):
        for name in ("year", "month", "day"):
            if seg.startswith(name + "=") and name not in parts:
                parts[name] = re.split("=", seg)[1]
    return dt.date(int(parts["year"]), int(parts["month"]), int(parts["day"]))


def _current_rows(folder):
    cur = {}
    for r in _rows(folder, "raw_snapshots"):
        k = (_path_date(r["object_key"]), r["ticker"])
        o = (r["file_written_at"], r["object_key"])
        if k not in cur or o > cur[k][0]:
            cur[k] = (o, r)
    return {k: v[1] for k, v in cur.items()}


def test_approx_range_quantiles_rank_error(spark, folder):
    ranges = {}
    for (d, _t), r in _current_rows(folder).items():
        lo, hi = r["dayLow"], r["dayHigh"]
        if lo is None or hi is None or math.isnan(lo) or math.isnan(hi):
            continue
        ranges.setdefault(d, []).append(hi - lo)
    got = rows_of(history.approx_range_quantiles(spark, folder))
    assert len(got) == len(ranges)
    for d, n, p50, p90 in got:
        vals = sorted(ranges[dt.date.fromisoformat(d)])
        assert n == len(vals)
        for q, target in ((p50, 0.5), (p90, 0.9)):
            assert any(abs(v - q) < 1e-12 for v in vals)
            rank = sum(1 for v in vals if v <= q) / len(vals)
            lower = sum(1 for v in vals if v < q) / len(vals)
            assert lower - 0.01 <= target <= rank + 0.01


def replayed(folder, runs):
    """(leaf..., price, change) left by refining one raw file after the other: `runs` are (object key, day) in order."""
    stored = {}
    for r in _rows(folder, "refined_quotes"):
        leaf = (r["dat_ano_rffc"], r["dat_mes_rffc"], r["dat_dia_rffc"], r["ticker"])
        stored.setdefault(leaf, []).append(r["preco_mercado"])
    registered = [tuple(p["partition_values"][:3]) for p in _rows(folder, "catalog_partitions")
                  if len(p["partition_values"]) >= 3]
    files = {}
    for r in _rows(folder, "raw_snapshots"):
        files.setdefault(r["object_key"], []).append(r)

    def nn(x):
        return None if x is None or (isinstance(x, float) and math.isnan(x)) else x

    state = {leaf: max((v for v in map(nn, prices) if v is not None), default=None) for leaf, prices in stored.items()}
    written = {}
    for key, d in runs:
        base = max(registered) if registered else None
        day = (f"{d.year:04d}", f"{d.month:02d}", f"{d.day:02d}")
        new = {}
        for r in files[key]:
            p, bp = nn(r["regularMarketPrice"]), state.get((base or ()) + (r["ticker"],))
            new[day + (r["ticker"],)] = (p, p - bp if p is not None and bp is not None else 0.0)
        for leaf, (p, change) in new.items():
            state[leaf] = p
            written[leaf] = (p, change)
        registered.append(day)
    return [(*leaf, p, c) for leaf, (p, c) in written.items()]


LEAF_PRICES = ["dat_ano_rffc", "dat_mes_rffc", "dat_dia_rffc", "ticker", "preco_mercado", "delta_variacao_dia_anterior"]


def test_replay_matches_sequential_runs(spark, folder):
    landed = {r["object_key"]: r["file_written_at"] for r in _rows(folder, "raw_snapshots")}
    runs = [(k, _path_date(k)) for k in sorted(landed, key=lambda k: (landed[k], k))]
    assert_rows_equal(rows_of(table.refine_arrival_order_replay(spark, folder).select(*LEAF_PRICES)), replayed(folder, runs))
