"""A brute-force, row-at-a-time model of the warehouse rules, for tests only.

It reads the raw tables with pyarrow and applies each rule literally in plain
Python, so Spark results can be compared with an independent computation.
"""

from __future__ import annotations

import datetime as dt
import html
import json
import re

import pyarrow.parquet as pq

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
INT_RE = re.compile(rf"^[{WS}]*[+-]?[0-9]+[{WS}]*$")


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def integer_value(v):
    if v is None or not INT_RE.match(v):
        return None
    n = int(v.strip(WS))
    return n if -(2 ** 63) <= n < 2 ** 63 else None


def leaf(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return v


def groups(folder: str) -> dict[int, tuple]:
    out: dict[int, tuple] = {}
    for r in sorted(load(folder, "group_feed"), key=lambda r: r["element_no"]):
        a = r["attributes"] or {}
        raw = (a.get("groupJobFunctionId") or "").strip(WS)
        m = re.match(r"^([+-]?[0-9]+)(\.0*)?$", raw)
        if not m:
            continue
        gid = int(m.group(1))
        if gid == 0 or gid in out:
            continue
        out[gid] = (a.get("groupJobFunctionName"), r["element_no"])
    return out


def _list(v, fields):
    if v is None:
        return None
    return [None if e is None else {f: leaf(e.get(f)) for f in fields} for e in v]


def sightings(folder: str) -> list[dict]:
    g = groups(folder)
    seen = set()
    out = []
    for page in load(folder, "search_pages"):
        if page["page_seq"] in seen:
            continue
        seen.add(page["page_seq"])
        try:
            body = json.loads(page["body"], parse_float=str, parse_int=str)
        except (ValueError, TypeError):
            continue
        if not isinstance(body, dict) or not isinstance(body.get("data"), list):
            continue
        for pos, p in enumerate(body["data"]):
            p = p if isinstance(p, dict) else {}
            out.append({
                "load_date": page["load_date"], "page_seq": page["page_seq"], "group_id": page["group_id"],
                "group_name": g.get(page["group_id"], (None,))[0], "hit_pos": pos,
                "job_id": leaf(p.get("jobId")), "title": leaf(p.get("jobTitle")), "job_url": leaf(p.get("jobUrl")),
                "job_description": leaf(p.get("jobDescription")), "job_requirement": leaf(p.get("jobRequirement")),
                "created_on": leaf(p.get("createdOn")), "approved_on": leaf(p.get("approvedOn")),
                "expired_on": leaf(p.get("expiredOn")), "salary_max": leaf(p.get("salaryMax")),
                "salary_min": leaf(p.get("salaryMin")), "salary_currency": leaf(p.get("salaryCurrency")),
                "company_id": leaf(p.get("companyId")), "company_name": leaf(p.get("companyName")),
                "address": leaf(p.get("address")),
                "working_locations": _list(p.get("workingLocations"), ["workingLocationId", "cityName"]),
                "skills": _list(p.get("skills"), ["skillId", "skillName"]),
                "benefits": _list(p.get("benefits"), ["benefitId", "benefitName", "benefitNameVI", "benefitValue"]),
                "industries": _list(p.get("industriesV3"), ["industryV3Id", "industryV3Name"]),
                "job_function": None if p.get("jobFunctionsV3") is None else
                {f: leaf(p["jobFunctionsV3"].get(f)) for f in ["jobFunctionV3Id", "jobFunctionV3Name"]},
            })
    out.sort(key=lambda r: (r["page_seq"], r["hit_pos"]))
    return out


def strip_markup(v):
    if v is None or v == "":
        return v
    v = html.unescape(v)
    v = re.sub(r"<[^>\n]*>", "", v)
    v = re.sub(r"[\n\r]+", " ", v)
    return v.strip(WS)


def date_key(v):
    if not v:
        return None
    part = v.split("T")[0]
    if not re.match(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", part):
        return None
    try:
        return int(dt.datetime.strptime(part, "%Y-%m-%d").strftime("%Y%m%d"))
    except ValueError:
        return None


def _first(rows, key, value):
    out = {}
    for r in rows:
        k = key(r)
        if k not in out:
            out[k] = value(r)
    return out


def _elements(s, field):
    for r in s:
        for pos, e in enumerate(r[field] or []):
            yield r, pos, (e or {})


def extracts(folder: str) -> dict[str, set]:
    """Every daily extract as a set of tuples (load_date first)."""
    s = sightings(folder)
    out: dict[str, set] = {}
    comp = _first([r for r in s if integer_value(r["company_id"]) is not None],
                  lambda r: (r["load_date"], integer_value(r["company_id"])),
                  lambda r: (r["company_name"], r["address"]))
    out["companies"] = {(k[0], k[1], *v) for k, v in comp.items()}
    # cities
    locs = []
    for r, pos, e in _elements(s, "working_locations"):
        jid, aid = integer_value(r["job_id"]), integer_value(e.get("workingLocationId"))
        name = (e.get("cityName") or "").strip(WS)
        if jid is not None and aid not in (None, 0) and name:
            locs.append((r["load_date"], r["page_seq"], r["hit_pos"], pos, jid, aid, name))
    locs.sort()
    register = {r["city_name"]: r["city_id"] for r in load(folder, "known_cities")}
    nxt = max(register.values(), default=0) + 1
    for loc in locs:
        if loc[6] not in register:
            register[loc[6]] = nxt
            nxt += 1
    out["cities"] = {(x[0], register[x[6]], x[6]) for x in locs}
    mp = _first(locs, lambda x: (x[0], x[5]), lambda x: register[x[6]])
    out["api_city_mapping"] = {(k[0], k[1], v) for k, v in mp.items()}
    out["job_cities"] = {(x[0], x[4], register[x[6]]) for x in locs}
    # skills
    sk = [(r["load_date"], integer_value(r["job_id"]), integer_value(e.get("skillId")), e.get("skillName"))
          for r, pos, e in _elements(s, "skills")]
    sk = [x for x in sk if x[1] is not None and x[2] is not None and x[3] is not None]
    out["skills"] = {(k[0], k[1], v) for k, v in _first(sk, lambda x: (x[0], x[2]), lambda x: x[3]).items()}
    out["job_skills"] = {(x[0], x[1], x[2]) for x in sk}
    bn = []
    for r, pos, e in _elements(s, "benefits"):
        jid, bid = integer_value(r["job_id"]), integer_value(e.get("benefitId"))
        if jid is None or bid is None:
            continue
        name = e.get("benefitNameVI") if e.get("benefitNameVI") not in (None, "") else e.get("benefitName")
        value = re.sub(r"[\r\n]+", " ", e.get("benefitValue") or "").strip(WS)
        bn.append((r["load_date"], jid, bid, name, value))
    out["benefits"] = {(k[0], k[1], *v) for k, v in _first(bn, lambda x: (x[0], x[2]), lambda x: x[3:]).items()}
    out["job_benefits"] = {(x[0], x[1], x[2]) for x in bn}
    ind = []
    for r in s:
        lst = r["industries"]
        if lst and lst[0] is not None:
            iid = integer_value(lst[0].get("industryV3Id"))
            if iid is not None and lst[0].get("industryV3Name") is not None:
                ind.append((r["load_date"], iid, lst[0]["industryV3Name"]))
    out["industries"] = {(k[0], k[1], v) for k, v in _first(ind, lambda x: x[:2], lambda x: x[2]).items()}
    fn = []
    for r in s:
        f = r["job_function"]
        if f is not None:
            fid = integer_value(f.get("jobFunctionV3Id"))
            if fid is not None and f.get("jobFunctionV3Name") is not None:
                fn.append((r["load_date"], fid, f["jobFunctionV3Name"]))
    out["job_functions"] = {(k[0], k[1], v) for k, v in _first(fn, lambda x: x[:2], lambda x: x[2]).items()}
    gr = [(r["load_date"], r["group_id"], r["group_name"]) for r in s if r["group_name"] is not None]
    out["group_job_functions"] = {(k[0], k[1], v) for k, v in _first(gr, lambda x: x[:2], lambda x: x[2]).items()}
    tl = _first([r for r in s if integer_value(r["job_id"]) is not None],
                lambda r: (r["load_date"], integer_value(r["job_id"])),
                lambda r: (date_key(r["created_on"]), date_key(r["approved_on"]), date_key(r["expired_on"])))
    out["job_timelife"] = {(k[0], k[1], *v) for k, v in tl.items()}
    last = {}
    for r in s:
        ok, ids = posting_ids(r)
        if ok:
            last[(r["load_date"], integer_value(r["job_id"]))] = (
                r["title"], strip_markup(r["job_description"]), strip_markup(r["job_requirement"]),
                r["salary_max"], r["salary_min"], r["salary_currency"], r["company_id"], r["job_url"], *ids)
    out["job_postings"] = {(k[0], k[1], *v) for k, v in last.items()}
    return out


def posting_ids(r):
    if integer_value(r["job_id"]) is None:
        return False, None
    texts = [(r["job_function"] or {}).get("jobFunctionV3Id"), str(r["group_id"]),
             ((r["industries"] or [None])[0] or {}).get("industryV3Id") if r["industries"] else None]
    ids = []
    for t in texts:
        if t is None or t in ("", "0"):
            ids.append(None)
            continue
        v = integer_value(t)
        if v is None:
            return False, None
        ids.append(v)
    return True, tuple(ids)


def normalize_text(v):
    v = v or ""
    v = re.sub(r"<[^>]+>", " ", v)
    v = "".join(ch if (ch.isalpha() or ch.isnumeric() or ch == "_") else " " for ch in v)
    return re.sub(" +", " ", v).strip(" ").lower()


def salary(v):
    try:
        x = float(v.strip()) if v is not None and re.match(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$", v) else 0.0
    except ValueError:
        x = 0.0
    return x


def silver_postings(ext: dict[str, set], rate=25000.0, limit=1_000_000.0) -> dict[int, tuple]:
    latest = {}
    for row in ext["job_postings"]:
        d, jid = row[0], row[1]
        if jid not in latest or latest[jid][0] < d:
            latest[jid] = row
    out = {}
    for jid, r in latest.items():
        (d, _, title, desc, req, smax, smin, cur, cid, url, fid, gid, iid) = r
        hi, lo = salary(smax), salary(smin)
        if cur is not None and cur.upper() == "VND":
            hi, lo, cur = hi / rate, lo / rate, "USD"
        hi = hi / rate if hi > limit else hi
        lo = lo / rate if lo > limit else lo
        m = re.match(r"^\s*([+-]?[0-9]+)(\.0*)?\s*$", cid or "")
        out[jid] = (title, normalize_text(desc), normalize_text(req), hi, lo, cur,
                    int(m.group(1)) if m else None, url, d, fid, gid, iid)
    return out


def latest(rows, key_len=1):
    """Newest row (by load_date, the first field) per key (the next key_len fields)."""
    out = {}
    for r in rows:
        k = r[1:1 + key_len]
        if k not in out or out[k][0] < r[0]:
            out[k] = r
    return out


def silver(folder: str) -> dict[str, dict]:
    ext = extracts(folder)
    postings = silver_postings(ext)
    out = {"postings": postings}
    for name in ["companies", "cities", "skills", "industries", "job_functions", "group_job_functions"]:
        out[name] = {k[0]: (r[2], r[0]) for k, r in latest(ext[name]).items()}
    out["skills"] = {k: (normalize_text(v[0]), v[1]) for k, v in out["skills"].items()}
    out["benefits"] = {k[0]: (r[2], normalize_text(r[3]), r[0]) for k, r in latest(ext["benefits"]).items()}

    def from_key(k):
        try:
            return dt.datetime.strptime(str(k), "%Y%m%d").date() if k is not None else None
        except ValueError:
            return None

    out["timelife"] = {k[0]: (from_key(r[2]), from_key(r[4]), r[0]) for k, r in latest(ext["job_timelife"]).items()
                       if k[0] in postings}
    for name, src in [("job_skills", "job_skills"), ("job_cities", "job_cities"), ("job_benefits", "job_benefits")]:
        out[name] = {(r[1], r[2]) for r in ext[src] if r[1] in postings}
    return out


def level(title, rules):
    t = (title or "").lower()
    for name, phrases in rules:
        if any(p in t for p in phrases):
            return name
    return "Staff"


def fact(sv, start=dt.date(2025, 1, 1), end=dt.date(2027, 12, 31)):
    out = {}
    for jid, p in sv["postings"].items():
        posted, expiry, _ = sv["timelife"].get(jid, (None, None, None))
        key = int(posted.strftime("%Y%m%d")) if posted and start <= posted < end else None
        life = (expiry - posted).days if posted and expiry else None
        out[jid] = {"company_id": p[6], "posted_date_key": key, "job_function_id": p[9],
                    "group_job_function_id": p[10], "industry_id": p[11],
                    "salary_max": p[3] if p[3] >= 250 else None, "salary_min": p[4] if p[4] >= 250 else None,
                    "job_lifespan_days": life if life is not None and life <= 90 else None}
    return out
