"""Brute-force, single-process versions of the jobs, for checking the Spark ones.

Written for clarity, not speed: plain Python over rows read with pyarrow.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$")


def rows(data_dir, table, columns=None):
    return pq.read_table(f"{data_dir}/{table}.parquet", columns=columns).to_pylist()


def text_of(value):
    if value is None:
        return None
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).decode("utf-8", "replace")
    return value


def load_object(text):
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def as_int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if INT_MIN <= v <= INT_MAX else None


def as_str(v):
    return v if isinstance(v, str) else None


def as_instant(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return dt.datetime.fromtimestamp(v, UTC)
    if not isinstance(v, str):
        return None
    m = ISO.match(v)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i) or 0) for i in range(1, 7))
    frac = m.group(7) or ""
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    zone = m.group(8)
    try:
        t = dt.datetime(y, mo, d, h, mi, s, micros, tzinfo=UTC)
    except ValueError:
        return None
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t = t - sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def repo_name(url):
    if url is None:
        return None
    parts = url.split("/")
    if "repos" not in parts:
        return None
    i = parts.index("repos") + 2
    return parts[i] if i < len(parts) else None


def _obj(v):
    return v if isinstance(v, dict) else {}


def clean(text):
    """(commit_author, stats, files, repo, id) as tuples/lists, per the clean semantics."""
    doc = load_object(text)
    if doc is None:
        return None, None, None, None, None
    commit = doc.get("commit")
    author = _obj(commit).get("author") if isinstance(commit, dict) else None
    commit_author = None
    if isinstance(author, dict):
        commit_author = (as_str(author.get("name")), as_str(author.get("email")), as_instant(author.get("date")))
    st = doc.get("stats")
    stats = None
    if isinstance(st, dict):
        stats = (as_int(st.get("additions")), as_int(st.get("deletions")), as_int(st.get("total")))
    fs = doc.get("files")
    files = None
    if isinstance(fs, list):
        files = []
        for f in fs:
            if isinstance(f, dict):
                files.append((as_str(f.get("filename")), as_int(f.get("additions")), as_int(f.get("deletions")),
                              as_int(f.get("changes")), as_str(f.get("status"))))
            else:
                files.append(None)
    url = as_str(doc.get("url"))
    return commit_author, stats, files, repo_name(url), as_str(doc.get("sha"))


def history(data_dir):
    """{(topic, partition, offset): (text, timestamp or None)} over topic and archive."""
    out = {}
    for r in rows(data_dir, "commit_records"):
        out[(r["topic"], r["partition"], r["offset"])] = (text_of(r["value"]), r["timestamp"])
    for r in rows(data_dir, "archive_records"):
        k = (r["topic"], r["partition"], r["offset"])
        if k not in out:
            out[k] = (r["value"], None)
    return out


def topic_records(data_dir):
    out = {}
    for r in rows(data_dir, "commit_records"):
        out[(r["topic"], r["partition"], r["offset"])] = r
    return out


def dedup_commits(data_dir):
    """{id: dict(repo, commit_author, stats, files, copies, first_seen, last_seen)}."""
    by_id = defaultdict(list)
    for coord, (text, ts) in history(data_dir).items():
        c = clean(text)
        if c[4] is not None:
            by_id[c[4]].append((coord, c, ts))
    out = {}
    for i, copies in by_id.items():
        copies.sort(key=lambda x: x[0])
        _, c, _ = copies[0]
        times = [ts for _, _, ts in copies if ts is not None]
        out[i] = dict(repo=c[3], commit_author=c[0], stats=c[1], files=c[2], copies=len(copies),
                      first_seen=min(times) if times else None, last_seen=max(times) if times else None)
    return out


def email_key(e):
    return None if e is None else e.strip(" ").lower()


def utc_day(t):
    return t.astimezone(UTC).date()


def commits_per_repo_day(commits):
    acc = defaultdict(lambda: [0, 0, 0, set()])
    for c in commits.values():
        ca = c["commit_author"]
        if c["repo"] is None or ca is None or ca[2] is None:
            continue
        a = acc[(c["repo"], utc_day(ca[2]))]
        a[0] += 1
        if c["stats"]:
            a[1] += c["stats"][0] or 0
            a[2] += c["stats"][1] or 0
        if ca[1] is not None:
            a[3].add(email_key(ca[1]))
    return {k: (v[0], v[1], v[2], len(v[3])) for k, v in acc.items()}


def flat_files(commits):
    out = []
    for i, c in commits.items():
        if c["repo"] is None or not c["files"]:
            continue
        for pos, f in enumerate(c["files"]):
            if f is None:
                continue
            name = f[0]
            if name is None:
                ext = None
            else:
                base = name.split("/")[-1]
                dot = base.rfind(".")
                ext = base[dot + 1:].lower() if dot > 0 else ""
            d = name.rsplit("/", 1)[0] if name is not None and "/" in name else ("" if name is not None else None)
            date = c["commit_author"][2] if c["commit_author"] else None
            out.append((i, c["repo"], pos, name, f[4], f[1], f[2], f[3], ext, d, date))
    return out


def nearest_rank(sorted_values, p):
    n = len(sorted_values)
    return sorted_values[max(1, math.ceil(p * n)) - 1]


def author_streaks(commits):
    days = defaultdict(set)
    for c in commits.values():
        ca = c["commit_author"]
        if ca is None or ca[1] is None or ca[2] is None:
            continue
        days[email_key(ca[1])].add(utc_day(ca[2]))
    out = {}
    for a, ds in days.items():
        ds = sorted(ds)
        runs, start, prev = [], ds[0], ds[0]
        for d in ds[1:]:
            if (d - prev).days == 1:
                prev = d
                continue
            runs.append((start, prev))
            start = prev = d
        runs.append((start, prev))
        best = max(runs, key=lambda r: ((r[1] - r[0]).days, -r[0].toordinal()))
        out[a] = ((best[1] - best[0]).days + 1, best[0], best[1], len(ds), len(runs))
    return out


def commit_gaps(commits):
    per = defaultdict(list)
    for i, c in commits.items():
        ca = c["commit_author"]
        if c["repo"] is None or ca is None or ca[2] is None:
            continue
        per[c["repo"]].append((ca[2], i))
    out = {}
    for repo, cs in per.items():
        if len(cs) < 2:
            continue
        cs.sort()
        gaps = sorted((b[0] - a[0]).total_seconds() for a, b in zip(cs, cs[1:]))
        out[repo] = (len(gaps), nearest_rank(gaps, 0.5), sum(gaps) / len(gaps), max(gaps))
    return out


def next_link(link):
    if link is None:
        return None
    m = re.search(r'<([^>]*)>\s*;\s*rel\s*=\s*"?next"?(?:\s*[;,]|\s*$)', link)
    return m.group(1) if m and m.group(1) else None


def harvest_first_commits(data_dir):
    """{(org, page, pos): (repo, commit_url, sha, body)} by walking landings in Python."""
    latest = {}
    for r in rows(data_dir, "api_responses"):
        u = r["request_url"]
        if u not in latest or r["fetched_at"] > latest[u]["fetched_at"]:
            latest[u] = r
    targets = {(r["org"], r["base_url"]) for r in rows(data_dir, "harvest_orgs") if r["enabled"]}
    out = {}
    for org, base in targets:
        url, page, seen = f"{base}orgs/{org}/repos?per_page=100", 1, set()
        while url in latest and latest[url]["status"] == 200 and url not in seen:
            seen.add(url)
            body = latest[url]["body"]
            try:
                items = json.loads(body) if body else None
            except ValueError:
                items = None
            if isinstance(items, list):
                for pos, item in enumerate(items):
                    name = item.get("name") if isinstance(item, dict) else None
                    if not isinstance(name, str):
                        continue
                    lst = latest.get(f"{base}repos/{org}/{name}/commits")
                    if lst is None or lst["status"] != 200:
                        continue
                    try:
                        arr = json.loads(lst["body"]) if lst["body"] else None
                    except ValueError:
                        arr = None
                    if not isinstance(arr, list) or not arr:
                        continue
                    first = arr[0].get("url") if isinstance(arr[0], dict) else None
                    det = latest.get(first)
                    if det is None or det["status"] != 200:
                        continue
                    doc = load_object(det["body"])
                    if doc is None:
                        continue
                    out[(org, page, pos)] = (name, first, as_str(doc.get("sha")), det["body"])
            nxt = next_link(latest[url]["link"])
            if nxt is None:
                break
            url, page = nxt, page + 1
    return out


def _name_key(n):
    return None if n is None else n.strip(" ")


def top_authors(commits, k=5):
    per = defaultdict(lambda: defaultdict(list))
    for i, c in commits.items():
        ca = c["commit_author"]
        if c["repo"] is None or ca is None or ca[1] is None:
            continue
        per[c["repo"]][email_key(ca[1])].append((i, c))
    out = {}
    for repo, authors in per.items():
        rows = []
        for a, cs in authors.items():
            adds = sum((c["stats"][0] or 0) if c["stats"] else 0 for _, c in cs)

            def name_order(x):
                d = x[1]["commit_author"][2]
                return (d is None, -(d.timestamp()) if d else 0, x[0])
            name = _name_key(min(cs, key=name_order)[1]["commit_author"][0])
            rows.append((a, name, len(cs), adds))
        rows.sort(key=lambda r: (-r[2], -r[3], r[0].encode()))
        for rank, r in enumerate(rows[:k], start=1):
            out[(repo, rank)] = r
    return out


def repo_summary(commits):
    acc = {}
    for c in commits.values():
        if c["repo"] is None:
            continue
        a = acc.setdefault(c["repo"], dict(n=0, emails=set(), add=0, dele=0, files=0, dates=[], bots=0))
        a["n"] += 1
        ca = c["commit_author"]
        if ca and ca[1] is not None:
            a["emails"].add(email_key(ca[1]))
        if c["stats"]:
            a["add"] += c["stats"][0] or 0
            a["dele"] += c["stats"][1] or 0
        a["files"] += sum(1 for f in (c["files"] or []) if f is not None)
        if ca and ca[2] is not None:
            a["dates"].append(ca[2])
        if ca and ca[0] is not None and ca[0].strip(" ").endswith("[bot]"):
            a["bots"] += 1
    return {r: (a["n"], len(a["emails"]), a["add"], a["dele"], a["files"], min(a["dates"], default=None),
                max(a["dates"], default=None), a["bots"]) for r, a in acc.items()}


def size_of(c):
    s = c["stats"]
    return ((s[0] or 0) + (s[1] or 0)) if s else 0


def histogram(commits):
    out = defaultdict(lambda: [0, 0])
    for c in commits.values():
        if c["repo"] is None:
            continue
        s = size_of(c)
        b = "0" if s <= 0 else "1-9" if s < 10 else "10-99" if s < 100 else "100-999" if s < 1000 else \
            "1000-9999" if s < 10000 else "10000+"
        out[(c["repo"], b)][0] += 1
        out[(c["repo"], b)][1] += sum(1 for f in (c["files"] or []) if f is not None)
    return {k: tuple(v) for k, v in out.items()}


def weekly_authors(commits):
    per_week, first = defaultdict(lambda: [0, set()]), {}
    for c in commits.values():
        ca = c["commit_author"]
        if c["repo"] is None or ca is None or ca[1] is None or ca[2] is None:
            continue
        d = utc_day(ca[2])
        wk = d - dt.timedelta(days=d.weekday())
        a = email_key(ca[1])
        per_week[(c["repo"], wk)][0] += 1
        per_week[(c["repo"], wk)][1].add(a)
        first[(c["repo"], a)] = min(first.get((c["repo"], a), wk), wk)
    new = defaultdict(int)
    for (repo, a), wk in first.items():
        new[(repo, wk)] += 1
    return {k: (v[0], len(v[1]), new.get(k, 0)) for k, v in per_week.items()}


def large(commits, k=10):
    per = defaultdict(list)
    for i, c in commits.items():
        if c["repo"] is None:
            continue
        nf = sum(1 for f in (c["files"] or []) if f is not None)
        ca = c["commit_author"]
        per[c["repo"]].append((size_of(c), nf, i, email_key(ca[1]) if ca else None, ca[2] if ca else None))
    out = {}
    for repo, rows in per.items():
        rows.sort(key=lambda r: (-r[0], -r[1], r[2]))
        for rank, r in enumerate(rows[:k], start=1):
            out[(repo, rank)] = (r[2], r[0], r[1], r[3], r[4])
    return out


def rolling(commits):
    daily = defaultdict(lambda: [0, 0])
    for c in commits.values():
        ca = c["commit_author"]
        if c["repo"] is None or ca is None or ca[2] is None:
            continue
        k = (c["repo"], utc_day(ca[2]))
        daily[k][0] += size_of(c)
        daily[k][1] += 1
    out = {}
    for (repo, day), (churn, n) in daily.items():
        win = [(v[0], v[1]) for (r, d), v in daily.items() if r == repo and 0 <= (day - d).days <= 29]
        out[(repo, day)] = (churn, sum(w[0] for w in win), sum(w[1] for w in win))
    return out


def hotspots(flat, commits, k=20):
    per = defaultdict(lambda: [set(), 0, set(), None])
    for (i, repo, pos, name, status, add, dele, ch, ext, d, date) in flat:
        if name is None:
            continue
        a = per[(repo, name)]
        a[0].add(i)
        a[1] += ch or 0
        ca = commits[i]["commit_author"]
        if ca and ca[1] is not None:
            a[2].add(email_key(ca[1]))
        if date is not None and (a[3] is None or date > a[3]):
            a[3] = date
    by_repo = defaultdict(list)
    for (repo, name), a in per.items():
        by_repo[repo].append((name, len(a[0]), a[1], len(a[2]), a[3]))
    out = {}
    for repo, rows in by_repo.items():
        rows.sort(key=lambda r: (-r[1], -r[2], r[0].encode()))
        for rank, r in enumerate(rows[:k], start=1):
            out[(repo, rank)] = r
    return out


def co_changes(flat, m=3):
    files = defaultdict(set)
    for (i, repo, pos, name, *_rest) in flat:
        if name is not None:
            files[(repo, i)].add(name)
    support, together = defaultdict(int), defaultdict(int)
    for (repo, i), names in files.items():
        names = sorted(names, key=lambda s: s.encode())
        for a in names:
            support[(repo, a)] += 1
        for x in range(len(names)):
            for y in range(x + 1, len(names)):
                together[(repo, names[x], names[y])] += 1
    return {k: (v, support[(k[0], k[1])], support[(k[0], k[2])])
            for k, v in together.items() if v >= m}


def ingestion_lag(data_dir):
    per = defaultdict(list)
    for coord, r in topic_records(data_dir).items():
        c = clean(text_of(r["value"]))
        if c[0] is None or c[0][2] is None:
            continue
        lag = (r["timestamp"] - c[0][2]).total_seconds()
        per[(r["topic"], utc_day(r["timestamp"]))].append(lag)
    out = {}
    for k, lags in per.items():
        lags.sort()
        out[k] = (len(lags), nearest_rank(lags, 0.5), nearest_rank(lags, 0.9), nearest_rank(lags, 0.99))
    return out


def winning_docs(data_dir):
    best = {}
    for coord, (text, _) in history(data_dir).items():
        doc = load_object(text)
        if doc is None:
            continue
        sha = as_str(doc.get("sha"))
        if sha is None:
            continue
        if sha not in best or coord < best[sha][0]:
            best[sha] = (coord, doc)
    return {k: v[1] for k, v in best.items()}


def messages(data_dir):
    out = {}
    for sha, doc in winning_docs(data_dir).items():
        commit = doc.get("commit") if isinstance(doc.get("commit"), dict) else {}
        msg = commit.get("message") if isinstance(commit.get("message"), str) else None
        committer = commit.get("committer") if isinstance(commit.get("committer"), dict) else {}
        out[sha] = (msg, None if msg is None else msg.split("\n", 1)[0], None if msg is None else len(msg),
                    as_str(committer.get("name")))
    return out


def parent_edges(data_dir):
    out = {}
    for sha, doc in winning_docs(data_dir).items():
        ps = doc.get("parents")
        if not isinstance(ps, list):
            continue
        for pos, p in enumerate(ps):
            if isinstance(p, dict) and isinstance(p.get("sha"), str):
                out[(sha, pos)] = (p["sha"], len(ps) >= 2)
    return out


def api_status(data_dir):
    seen, acc = set(), defaultdict(lambda: [0, set(), 0, None])
    for r in rows(data_dir, "api_responses"):
        key = tuple(sorted(r.items()))
        if key in seen:
            continue
        seen.add(key)
        u = r["request_url"]
        kind = ("listing" if r["page"] is not None else "commit_list" if u.endswith("/commits")
                else "commit_detail" if re.search(r"/commits/[^/]+$", u) else "other")
        a = acc[(r["org"], kind, r["status"])]
        a[0] += 1
        a[1].add(u)
        a[2] += 1 if not r["body"] else 0
        a[3] = r["fetched_at"] if a[3] is None or r["fetched_at"] > a[3] else a[3]
    return {k: (v[0], len(v[1]), v[2], v[3]) for k, v in acc.items()}


def month_of(t):
    d = utc_day(t)
    return d.replace(day=1)


def new_authors_monthly(commits):
    active, first = defaultdict(set), {}
    for c in commits.values():
        ca = c["commit_author"]
        if c["repo"] is None or ca is None or ca[1] is None or ca[2] is None:
            continue
        a, m = email_key(ca[1]), month_of(ca[2])
        active[(c["repo"], m)].add(a)
        first[(c["repo"], a)] = min(first.get((c["repo"], a), m), m)
    new = defaultdict(int)
    for (repo, a), m in first.items():
        new[(repo, m)] += 1
    return {k: (len(v), new.get(k, 0), len(v) - new.get(k, 0)) for k, v in active.items()}


def hour_of_week(commits):
    acc = defaultdict(lambda: [0, set(), 0])
    for c in commits.values():
        ca = c["commit_author"]
        if ca is None or ca[2] is None:
            continue
        t = ca[2].astimezone(UTC)
        a = acc[(t.isoweekday(), t.hour)]
        a[0] += 1
        if ca[1] is not None:
            a[1].add(email_key(ca[1]))
        if ca[0] is not None and ca[0].strip(" ").endswith("[bot]"):
            a[2] += 1
    return {k: (v[0], len(v[1]), v[2]) for k, v in acc.items()}


def author_activity(commits):
    acc = defaultdict(lambda: [set(), 0, set(), set(), []])
    for c in commits.values():
        ca = c["commit_author"]
        if ca is None or ca[1] is None:
            continue
        a = acc[email_key(ca[1])]
        if ca[0] is not None:
            a[0].add(ca[0].strip(" "))
        a[1] += 1
        if c["repo"] is not None:
            a[2].add(c["repo"])
        if ca[2] is not None:
            a[3].add(utc_day(ca[2]))
            a[4].append(ca[2])
    return {k: (sorted(v[0]), v[1], len(v[2]), len(v[3]), min(v[4], default=None), max(v[4], default=None))
            for k, v in acc.items()}


def extension_churn(flat):
    acc = defaultdict(lambda: [0, set(), 0, 0, 0])
    for (i, repo, pos, name, status, add, dele, ch, ext, d, date) in flat:
        if date is None or ext is None:
            continue
        a = acc[(month_of(date), ext)]
        a[0] += 1
        a[1].add(i)
        a[2] += add or 0
        a[3] += dele or 0
        a[4] += ch or 0
    return {k: (v[0], len(v[1]), v[2], v[3], v[4]) for k, v in acc.items()}


def status_mix(flat):
    acc, totals = defaultdict(lambda: [0, set()]), defaultdict(int)
    for (i, repo, pos, name, status, *_rest) in flat:
        acc[(repo, status)][0] += 1
        acc[(repo, status)][1].add(i)
        totals[repo] += 1
    return {k: (v[0], len(v[1]), v[0] / totals[k[0]]) for k, v in acc.items()}


def late(data_dir, days=7):
    acc = defaultdict(lambda: [0, 0, 0, None])
    for coord, r in topic_records(data_dir).items():
        c = clean(text_of(r["value"]))
        if c[3] is None or c[0] is None or c[0][2] is None:
            continue
        lag = (r["timestamp"] - c[0][2]).total_seconds()
        a = acc[(c[3], month_of(r["timestamp"]))]
        a[0] += 1
        a[1] += lag > days * 86400
        a[2] += lag < 0
        a[3] = lag if a[3] is None else max(a[3], lag)
    return {k: (v[0], v[1], v[2], v[3] / 3600.0) for k, v in acc.items()}


def author_types(data_dir):
    out = {}
    for sha, doc in winning_docs(data_dir).items():
        a = doc.get("author")
        out[sha] = a.get("type") if isinstance(a, dict) else None
    return out


def bot_share(commits, types):
    acc = defaultdict(lambda: [0, 0])
    for i, c in commits.items():
        ca = c["commit_author"]
        if c["repo"] is None or ca is None or ca[2] is None:
            continue
        a = acc[(c["repo"], month_of(ca[2]))]
        a[0] += 1
        a[1] += types.get(i) == "Bot"
    return {k: (v[0], v[1], v[1] / v[0]) for k, v in acc.items()}


def message_terms(commits, msgs, k=10):
    per = defaultdict(lambda: defaultdict(lambda: [set(), 0]))
    for i, c in commits.items():
        m = msgs.get(i, (None,))[0]
        if c["repo"] is None or m is None:
            continue
        subject = m.split("\n", 1)[0].lower()
        for t in re.split(r"[^\w]+|_", subject):
            if len(t) >= 3:
                per[c["repo"]][t][0].add(i)
                per[c["repo"]][t][1] += 1
    out = {}
    for repo, terms in per.items():
        rows_ = sorted(((t, len(v[0]), v[1]) for t, v in terms.items()), key=lambda r: (-r[1], r[0]))
        for rank, r in enumerate(rows_[:k], start=1):
            out[(repo, rank)] = r
    return out


def drift(data_dir):
    acc = defaultdict(set)
    for coord, (text, _) in history(data_dir).items():
        doc = load_object(text)
        if doc is None:
            continue
        for key in doc:
            acc[("top", key)].add(coord)
        if isinstance(doc.get("commit"), dict):
            for key in doc["commit"]:
                acc[("commit", key)].add(coord)
        if isinstance(doc.get("files"), list):
            for f in doc["files"]:
                if isinstance(f, dict):
                    for key in f:
                        acc[("file", key)].add(coord)
    return {k: len(v) for k, v in acc.items()}


def problems(value):
    if value is None:
        return ["null_value"]
    out = []
    try:
        bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        out.append("not_utf8")
    doc = load_object(text_of(value))
    if doc is None:
        return out + ["not_object"]
    if "message" in doc and doc.get("sha") is None:
        return out + ["error_body"]
    if as_str(doc.get("sha")) is None:
        out.append("no_sha")
    url = doc.get("url")
    if url is None:
        out.append("no_url")
    elif repo_name(as_str(url)) is None:
        out.append("bad_url")
    commit = doc.get("commit")
    author = commit.get("author") if isinstance(commit, dict) else None
    date = author.get("date") if isinstance(author, dict) else None
    if date is None:
        out.append("no_date")
    elif as_instant(date) is None:
        out.append("bad_date")
    st = doc.get("stats")
    if isinstance(st, dict) and any(st.get(f) is not None and as_int(st.get(f)) is None
                                    for f in ("additions", "deletions", "total")):
        out.append("bad_stats")
    fs = doc.get("files")
    if fs is not None and (not isinstance(fs, list) or any(not isinstance(f, dict) for f in fs)):
        out.append("bad_files")
    return out


REJECT = ["null_value", "not_object", "error_body", "no_sha", "no_url", "bad_url"]


def quarantine(data_dir):
    out = {}
    for k, r in topic_records(data_dir).items():
        ps = problems(r["value"])
        reasons = [p for p in ps if p in REJECT]
        if reasons:
            out[k] = (text_of(r["value"]), reasons[0])
    return out


def latest_landings(data_dir):
    latest = {}
    for r in rows(data_dir, "api_responses"):
        u = r["request_url"]
        if u not in latest or r["fetched_at"] > latest[u]["fetched_at"]:
            latest[u] = r
    return latest


def json_array(body):
    try:
        v = json.loads(body) if body else None
    except ValueError:
        return None
    return v if isinstance(v, list) else None


def walk(data_dir):
    """{(org, base): (kept [(url, page)], complete)} for enabled targets."""
    latest = latest_landings(data_dir)
    out = {}
    for org, base in {(r["org"], r["base_url"]) for r in rows(data_dir, "harvest_orgs") if r["enabled"]}:
        url, page, seen, kept, complete = f"{base}orgs/{org}/repos?per_page=100", 1, set(), [], False
        while url in latest and latest[url]["status"] == 200 and url not in seen:
            seen.add(url)
            kept.append((url, page))
            nxt = next_link(latest[url]["link"])
            if nxt is None:
                complete = True
                break
            url, page = nxt, page + 1
        out[(org, base)] = (kept, complete)
    return out


def listing_status(data_dir):
    latest = latest_landings(data_dir)
    out = {}
    for (org, base), (kept, complete) in walk(data_dir).items():
        names = []
        for url, _ in kept:
            for item in json_array(latest[url]["body"]) or []:
                names.append(item.get("name") if isinstance(item, dict) and isinstance(item.get("name"), str) else None)
        prefix = f"{base}orgs/{org}/repos"
        kept_urls = {u for u, _ in kept}
        stale = {u for u in latest if u.startswith(prefix) and u not in kept_urls}
        out[(org, base)] = (len(kept), len(names), len({n for n in names if n is not None}), complete, len(stale))
    return out


def listed(data_dir):
    latest = latest_landings(data_dir)
    out = []
    for (org, base), (kept, _) in walk(data_dir).items():
        for url, page in kept:
            for pos, item in enumerate(json_array(latest[url]["body"]) or []):
                name = item.get("name") if isinstance(item, dict) and isinstance(item.get("name"), str) else None
                out.append((org, base, page, pos, name))
    return out


def commit_list_status(data_dir):
    latest = latest_landings(data_dir)
    out = {}
    for org, base, page, pos, name in listed(data_dir):
        if name is None:
            continue
        u = f"{base}repos/{org}/{name}/commits"
        r = latest.get(u)
        if r is None:
            out[(org, name)] = (u, None, None, None, False, "missing")
            continue
        arr = json_array(r["body"]) if r["status"] == 200 else None
        n = len(arr) if arr is not None else None
        first = arr[0].get("url") if arr and isinstance(arr[0], dict) else None
        state = "ok" if n else "empty" if n == 0 else "error"
        out[(org, name)] = (u, r["status"], n, first, next_link(r["link"]) is not None, state)
    return out


def rejects(data_dir):
    latest = latest_landings(data_dir)
    needed = {}
    for (org, base), (kept, _) in walk(data_dir).items():
        needed.setdefault(f"{base}orgs/{org}/repos?per_page=100", (org, "listing_page"))
        for url, _ in kept:
            nxt = next_link(latest[url]["link"])
            if nxt:
                needed.setdefault(nxt, (org, "listing_page"))
    for org, base, page, pos, name in listed(data_dir):
        if name is None:
            continue
        u = f"{base}repos/{org}/{name}/commits"
        needed.setdefault(u, (org, "commit_list"))
        r = latest.get(u)
        if r is not None and r["status"] == 200:
            arr = json_array(r["body"])
            if arr:
                first = arr[0].get("url") if isinstance(arr[0], dict) else None
                if first:
                    needed.setdefault(first, (org, "commit_detail"))
    out = {}
    for u, (org, kind) in needed.items():
        r = latest.get(u)
        if r is None:
            out[u] = (org, kind, "missing", None)
        elif r["status"] != 200:
            out[u] = (org, kind, "http_status", r["status"])
        elif kind == "commit_detail" and load_object(r["body"]) is None:
            out[u] = (org, kind, "not_object", 200)
        elif kind != "commit_detail" and json_array(r["body"]) is None:
            out[u] = (org, kind, "not_array", 200)
    return out


def refetch_history(data_dir):
    per = defaultdict(list)
    for r in rows(data_dir, "api_responses"):
        per[r["request_url"]].append(r)
    out = {}
    for u, rs in per.items():
        if len(rs) < 2:
            continue
        landings = {}
        for r in rs:
            landings.setdefault(r["fetched_at"], r)
        order = sorted(landings)
        last = landings[order[-1]]
        out[u] = (last["org"], len(landings), len(rs) - len(landings), [landings[t]["status"] for t in order],
                  last["status"], order[0], order[-1])
    return out


def sessions(data_dir, gap=1800):
    first = {}
    for coord, r in sorted(topic_records(data_dir).items()):
        c = clean(text_of(r["value"]))
        if c[4] is not None and c[4] not in first:
            first[c[4]] = c
    per = defaultdict(list)
    for i, c in first.items():
        ca = c[0]
        if ca is None or ca[1] is None or ca[2] is None:
            continue
        per[email_key(ca[1])].append((ca[2], i, c[3]))
    out = {}
    for a, cs in per.items():
        cs.sort()
        cur = [cs[0]]
        for x in cs[1:]:
            if (x[0] - cur[-1][0]).total_seconds() <= gap:
                cur.append(x)
            else:
                out[(a, cur[0][0])] = (cur[-1][0], len(cur), len({y[2] for y in cur if y[2] is not None}))
                cur = [x]
        out[(a, cur[0][0])] = (cur[-1][0], len(cur), len({y[2] for y in cur if y[2] is not None}))
    return out


def partition_progress(data_dir):
    per = defaultdict(dict)
    for (t, p, o), r in topic_records(data_dir).items():
        per[(t, p)][o] = r["timestamp"]
    out = {}
    for k, offs in per.items():
        late, best = 0, None
        for o in sorted(offs):
            ts = offs[o]
            if best is not None and ts < best:
                late += 1
            best = ts if best is None or ts > best else best
        out[k] = (len(offs), min(offs), max(offs), max(offs.values()), late)
    return out


def next_requests(data_dir):
    """{url: (org, kind, reason, landed_at)}: failed, listing pages, lists older than a push."""
    latest = latest_landings(data_dir)
    out = {u: (org, kind, reason) for u, (org, kind, reason, _) in rejects(data_dir).items()}
    orgs = defaultdict(set)
    for u, (org, _, _) in out.items():
        orgs[u].add(org)
    pushed = defaultdict(list)
    for (org, base), (kept, _) in walk(data_dir).items():
        for url, _ in kept:
            orgs[url].add(org)
            out.setdefault(url, (org, "listing_page", "refresh"))
            for item in json_array(latest[url]["body"]) or []:
                if isinstance(item, dict) and isinstance(item.get("name"), str):
                    at = as_instant(item["pushed_at"]) if isinstance(item.get("pushed_at"), str) else None
                    pushed[(org, f"{base}repos/{org}/{item['name']}/commits")] += [at] if at else []
    for (org, url), times in pushed.items():
        if times and url in latest and max(times) > latest[url]["fetched_at"]:
            orgs[url].add(org)
            out.setdefault(url, (org, "commit_list", "outdated"))
    return {u: (min(orgs[u]), kind, reason, latest[u]["fetched_at"] if u in latest else None)
            for u, (_, kind, reason) in out.items()}
