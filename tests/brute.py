"""Plain-Python statements of the payload, history and flow rules, row by row.

They read the Parquet tables with pyarrow and loop in Python, independently
of the Spark code, so the Spark queries can be checked against them.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pyarrow.parquet as pq

MATURITY = re.compile(r"([0-9]{2})-([0-9]{2})")
RULES = [("회사채", "회사채"), ("은행채", "은행채"), ("국고채", "국고채"), ("특수채", "특수채")]
DECL = re.compile(r"^\s*<\?xml[^>]*\?>")


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _numeric(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    if isinstance(v, str):
        try:
            return math.isfinite(float(v))
        except ValueError:
            return False
    return False


def _text(v):
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def listing_parse(folder):
    """(items, rejects): accepted items and reject rows of all listing pages."""
    pages = {}
    for r in rows(folder, "listing_payloads"):
        pages.setdefault((r["run_id"], r["page"]), r)
    by_run = defaultdict(list)
    for (run, page), r in pages.items():
        by_run[run].append((page, r))
    items, rejects = [], []
    for run, lst in by_run.items():
        pos = 0
        for page, r in sorted(lst, key=lambda x: x[0]):
            try:
                doc = json.loads(r["payload"])
            except ValueError:
                doc = None
            res = doc.get("result") if isinstance(doc, dict) else None
            lst_items = res.get("etfItemList") if isinstance(res, dict) else None
            if not isinstance(lst_items, list):
                rejects.append(("listing", run, page, None, None, "listing_unparseable"))
                continue
            for i, it in enumerate(lst_items):
                it = it if isinstance(it, dict) else {}
                code = it.get("itemcode")
                code = None if code is None else _text(code)
                nav, msum = it.get("nav"), it.get("marketSum")
                if not code:
                    rejects.append(("listing", run, page, None, i, "item_no_code"))
                elif (nav is not None and not _numeric(nav)) or (msum is not None and not _numeric(msum)):
                    rejects.append(("listing", run, page, code, i, "item_bad_number"))
                else:
                    name = it.get("itemname")
                    items.append(dict(run_id=run, as_of=r["as_of"], page=page, pos=pos + i, ticker=code,
                                      name="" if name is None else _text(name),
                                      nav=0.0 if nav is None else float(nav),
                                      market_sum=0.0 if msum is None else float(msum)))
            pos += len(lst_items)
    return items, rejects


def implied(item):
    aum = int(item["market_sum"] * 100000000)
    shares = int(aum / item["nav"]) if item["nav"] > 0 else 0
    return aum, shares


def listing_dedupe(items):
    out = {}
    for it in sorted(items, key=lambda x: x["pos"]):
        aum, shares = implied(it)
        key = (it["run_id"], it["ticker"])
        first = out[key]["pos"] if key in out else it["pos"]
        out[key] = dict(run_id=it["run_id"], as_of=it["as_of"], ticker=it["ticker"], pos=first,
                        name=it["name"], nav=it["nav"], aum=aum, shares_outstanding=shares)
    return out


def target_date(name):
    m = MATURITY.search(name)
    if not m:
        return None, None
    text = f"20{m.group(1)}-{m.group(2)}-15"
    try:
        return text, dt.date.fromisoformat(text)
    except ValueError:
        return text, None


def asset_class(name):
    for kw, label in RULES:
        if kw in name:
            return label
    return "기타채권"


def discover(dedup):
    out = []
    for row in dedup.values():
        _, td = target_date(row["name"])
        if td is not None:
            out.append(dict(row, target_date=td, asset_class=asset_class(row["name"])))
    return out


def chosen_runs(folder):
    best = {}
    for r in rows(folder, "listing_payloads"):
        k = (r["landed_at"], r["run_id"])
        if r["as_of"] not in best or k > best[r["as_of"]]:
            best[r["as_of"]] = k
    return {a: k[1] for a, k in best.items()}


def chart_parse(folder):
    """(bars by (run_id, ticker), rejects): accepted bars [(pos, date, close)] of each fetch."""
    fetches = {}
    for r in rows(folder, "chart_payloads"):
        fetches.setdefault((r["run_id"], r["ticker"]), r)
    bars, rejects = {}, []
    for (run, ticker), r in fetches.items():
        try:
            root = ET.fromstring(DECL.sub("", r["payload"], count=1))
        except ET.ParseError:
            rejects.append(("chart", run, None, ticker, None, "chart_unparseable"))
            continue
        recs = [el.get("data") for el in root.iter("item") if el.get("data") is not None]
        good = []
        for pos, data in enumerate(recs):
            f = data.split("|")
            if len(f) < 6:
                rejects.append(("chart", run, None, ticker, pos, "bar_short"))
                continue
            try:
                day = dt.datetime.strptime(f[0], "%Y%m%d").date() if re.fullmatch(r"[0-9]{8}", f[0]) else None
            except ValueError:
                day = None
            if day is None:
                rejects.append(("chart", run, None, ticker, pos, "bar_bad_date"))
                continue
            good.append((pos, day, float(f[4])))
        bars[(run, ticker)] = (r["as_of"], good)
    return bars, rejects


def snapshot_rows(folder, top_n=10):
    """{as_of: {(date, ticker): (shares, nav, aum)}} for each snapshot's chosen run, and the selections."""
    items, _ = listing_parse(folder)
    dedup = listing_dedupe(items)
    runs = chosen_runs(folder)
    universe = [u for u in discover(dedup) if runs.get(u["as_of"]) == u["run_id"]]
    by_asof = defaultdict(list)
    for u in universe:
        by_asof[u["as_of"]].append(u)
    bars, _ = chart_parse(folder)
    out, selections = {}, []
    for as_of, funds in by_asof.items():
        funds = sorted(funds, key=lambda u: (-u["aum"], u["pos"]))
        if top_n is not None:
            funds = funds[:top_n]
        snap = {}
        for u in funds:
            selections.append(u)
            _, good = bars.get((u["run_id"], u["ticker"]), (None, []))
            if not good:
                continue
            last = max(good, key=lambda b: b[0])[2]
            anchor = last if last > 0 else u["nav"]
            cand = [(p, d, None if anchor == 0 else c / anchor * u["nav"]) for p, d, c in good]
            if all(d != as_of for _, d, _ in good):
                cand.append((max(p for p, _, _ in good) + 1, as_of, u["nav"]))
            for p, d, nav in sorted(cand, key=lambda x: x[0]):
                snap.setdefault((d, u["ticker"]), (u["shares_outstanding"], nav, u["aum"]))
        out[as_of] = snap
    return out, selections


def replay(snapshots, mode="restate"):
    hist = {}
    order = sorted(snapshots, reverse=(mode == "preserve"))
    for as_of in order:
        hist.update(snapshots[as_of])
    return hist


def selected_master(selections):
    latest = {}
    for u in selections:
        if u["ticker"] not in latest or u["as_of"] > latest[u["ticker"]]["as_of"]:
            latest[u["ticker"]] = u
    return {t: (u["name"], u["target_date"], u["asset_class"]) for t, u in latest.items()}


def flows(observations, targets):
    """observations {(date, ticker): (shares, nav, aum)}, targets {ticker: target date} -> flow rows."""
    per = defaultdict(list)
    for (d, t), v in observations.items():
        if t in targets and targets[t] is not None:
            per[t].append((d, v))
    out = []
    for t, lst in per.items():
        lst.sort(key=lambda x: x[0])
        hist = []
        for i, (d, (sh, nav, _)) in enumerate(lst):
            prev = lst[i - 1][1] if i else None
            if prev is None or prev[0] is None or prev[1] is None:
                chg, flow = 0, 0.0
            else:
                chg = None if sh is None else sh - prev[0]
                flow = None if chg is None else chg * prev[1]
            hist.append(flow)
            days = (targets[t] - d).days
            dur = max(0.0, round(days / 365.25, 4))
            bucket = ("0.5Y 이하" if dur <= 0.5 else "1.0Y 구간" if dur <= 1.0
                      else "1.5Y 구간" if dur <= 1.5 else "2.0Y 이상")

            def mean(xs):
                xs = [x for x in xs if x is not None]
                return sum(xs) / len(xs) if xs else None
            out.append((d, t, dur, bucket, chg, flow, mean(hist[-3:]), mean(hist[-5:])))
    return out


def iso(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def stored_observations(folder):
    """Stored observations with a real date: {(date, ticker): (shares, nav, aum)}."""
    out = {}
    for r in rows(folder, "daily_etf_raw"):
        d = iso(r["date"])
        if d is not None:
            out[(d, r["ticker"])] = (r["shares_outstanding"], r["nav"], r["aum"])
    return out


def flow_targets(master_rows):
    """{ticker: target date} of active funds with a real target date."""
    return {t: iso(td) for t, (_, td, _, active) in master_rows.items() if active == 1 and iso(td) is not None}


def stored_master(folder):
    return {r["ticker"]: (r["name"], r["target_date"], r["asset_class"], r["is_active"])
            for r in rows(folder, "etf_master")}
