"""A plain-Python replay of the load, used as an independent check.

It decodes landed pages with the `json` module and applies items one by one,
the way a sequential loader would, so the Spark jobs can be compared with a
straightforward implementation of the same rules.
"""

from __future__ import annotations

import json
import re

import duckdb

ID_TEXT = re.compile(r"-?[0-9]+")
DIGITS = re.compile(r"[0-9]+")
INT64 = (-(2**63), 2**63 - 1)
INT32 = (-(2**31), 2**31 - 1)

ITEM_LIMITS = {"title": 512, "country": 128, "released": 64, "thumb_url": 1024, "cover_url": 1024,
               "resource_url": 1024, "date_added": 64}
ARTIST_LIMITS = {"name": 512, "role": 256, "join_text": 64, "anv": 512}


def landed_rows(folder: str, tables: tuple[str, ...] = ("landed_pages",)) -> list[dict]:
    files = [f"{folder}/{t}.parquet" for t in tables]
    cur = duckdb.connect().execute("SELECT * FROM read_parquet(?, union_by_name = true)", [files])
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def parse(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def _bounded(n, bounds):
    return n if n is not None and bounds[0] <= n <= bounds[1] else None


def coerce_id(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, int):
        return _bounded(x, INT64)
    if isinstance(x, float):
        return _bounded(int(x), INT64) if x == x and abs(x) < 1e30 else None
    if isinstance(x, str):
        s = x.strip(" ")
        return _bounded(int(s), INT64) if ID_TEXT.fullmatch(s) and s.isascii() else None
    return None


def clean_year(x):
    if isinstance(x, bool):
        return int(x)
    if isinstance(x, int):
        return _bounded(x, INT32)
    if isinstance(x, str) and DIGITS.fullmatch(x) and x.isascii():
        return _bounded(int(x), INT32)
    return None


def text(x):
    if x is None or isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":"))


def utf16(s):
    return 0 if s is None else len(s.encode("utf-16-le")) // 2


def scan(rows):
    """(batch, page) -> winning landing dict with decoded doc."""
    best = {}
    for r in rows:
        if r["status"] != 200:
            continue
        doc = parse(r["body"])
        if doc is None:
            continue
        k = (r["batch_id"], r["page"])
        rank = (r["fetched_at"], r["fetch_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r, doc)
    out = {}
    for k, (_, r, doc) in best.items():
        pag = doc.get("pagination") if isinstance(doc, dict) else None
        pages = pag.get("pages") if isinstance(pag, dict) else None
        pages = pages if isinstance(pages, int) and not isinstance(pages, bool) else None
        rel = doc.get("releases") if isinstance(doc, dict) else None
        res = doc.get("results") if isinstance(doc, dict) else None
        if isinstance(rel, list) and rel:
            name, items = "releases", rel
        elif isinstance(res, list) and res:
            name, items = "results", res
        else:
            name, items = None, []
        out[k] = {"batch_id": k[0], "page": k[1], "pages": pages, "list_name": name,
                  "item_count": len(items), "fetched_at": r["fetched_at"], "items": items}
    return out


def chains(rows, pages):
    batches = {r["batch_id"] for r in rows}
    out = {}
    for b in batches:
        mine = {p: v for (bb, p), v in pages.items() if bb == b}
        ends = [p for p, v in mine.items() if v["pages"] is None or v["pages"] <= p]
        last = min(ends) if ends else None
        bound = last if last is not None else max(r["page"] for r in rows if r["batch_id"] == b)
        present = sum(1 for p in mine if 1 <= p <= bound)
        out[b] = {"last_page": last, "complete": last is not None and present == last,
                  "missing_pages": max(bound - present, 0)}
    return out


def feed(rows):
    pages = scan(rows)
    ch = chains(rows, pages)
    out = []
    for (b, p), v in sorted(pages.items()):
        c = ch[b]
        if not c["complete"] or not (1 <= p <= c["last_page"]):
            continue
        for pos, it in enumerate(v["items"]):
            it = it if isinstance(it, dict) else {}
            bi = it.get("basic_information")
            bi = bi if isinstance(bi, dict) else {}
            arts = bi.get("artists")
            artists = []
            for i, a in enumerate(arts if isinstance(arts, list) else []):
                if isinstance(a, dict) and a.get("id") is not None:
                    artists.append({"art_pos": i, "artist_id": coerce_id(a["id"]),
                                    "name": text(a.get("name")) or "", "role": text(a.get("role")) or "",
                                    "join_text": text(a.get("join")) or "", "anv": text(a.get("anv")) or ""})

            def tags(field):
                vals = bi.get(field)
                if not isinstance(vals, list):
                    return []
                return [(i, text(g)) for i, g in enumerate(vals) if g is not None and text(g) != ""]

            notes = it.get("notes")
            row = {
                "batch_id": b, "page": p, "pos": pos,
                "collection_instance_id": coerce_id(it.get("id")),
                "release_id": coerce_id(bi.get("id")),
                "title": text(bi.get("title")), "year": clean_year(bi.get("year")),
                "country": text(bi.get("country")), "released": text(bi.get("released")),
                "thumb_url": text(bi.get("thumb")), "cover_url": text(bi.get("cover_image")),
                "resource_url": text(bi.get("resource_url")),
                "folder_id": coerce_id(it.get("folder_id")),
                "rating": _bounded(coerce_id(it.get("rating")), INT32),
                "date_added": text(it.get("date_added")),
                "notes": None if notes is None else json.dumps(notes, ensure_ascii=False, sort_keys=True,
                                                               separators=(",", ":")),
                "artists": artists, "genres": tags("genres"), "styles": tags("styles"),
                "raw": it, "formats": bi.get("formats"),
            }
            reason = None
            if row["collection_instance_id"] is None:
                reason = "item_id"
            elif row["release_id"] is None:
                reason = "release_id"
            elif any(a["artist_id"] is None for a in artists):
                reason = "artist_id"
            elif it.get("folder_id") is not None and row["folder_id"] is None:
                reason = "folder_id"
            elif it.get("rating") is not None and row["rating"] is None:
                reason = "rating"
            elif (any(utf16(row[c]) > n for c, n in ITEM_LIMITS.items())
                  or any(utf16(a[c]) > n for a in artists for c, n in ARTIST_LIMITS.items())
                  or any(utf16(g) > 128 for _, g in row["genres"] + row["styles"])):
                reason = "too_long"
            row["bad_reason"] = reason
            out.append(row)
    return pages, ch, out


def applied_batches(ch, items):
    bad = {r["batch_id"] for r in items if r["bad_reason"]}
    return sorted(b for b, c in ch.items() if c["complete"] and b not in bad)


def replay(store: dict, items, run_ts):
    """Apply items one at a time in arrival order to dict-based tables.

    `store` maps table -> {key: row tuple}; it is updated in place.
    """
    for r in sorted(items, key=lambda r: (r["batch_id"], r["page"], r["pos"])):
        rid = r["release_id"]
        store["release"][(rid,)] = (rid, r["title"], r["year"], r["country"], r["released"], r["thumb_url"],
                                    r["cover_url"], r["resource_url"], run_ts)
        cid = r["collection_instance_id"]
        store["collection_item"][(cid,)] = (cid, r["folder_id"], rid, r["date_added"], r["rating"], r["notes"],
                                            run_ts)
        for a in r["artists"]:
            store["artist"][(a["artist_id"],)] = (a["artist_id"], a["name"])
            k = (rid, a["artist_id"], a["role"], a["anv"])
            store["release_artist"][k] = (rid, a["artist_id"], a["role"], a["join_text"], a["anv"])
        for _, g in r["genres"]:
            store["genre"][(g,)] = (g,)
            store["release_genre"][(rid, g)] = (rid, g)
        for _, s in r["styles"]:
            store["style"][(s,)] = (s,)
            store["release_style"][(rid, s)] = (rid, s)
    return store
