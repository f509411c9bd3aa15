"""Plain-Python statements of the source rules, used to check the Spark jobs."""

from __future__ import annotations

import re

import pyarrow.parquet as pq


def load(data_dir, sf, name):
    return pq.read_table(f"{data_dir}/{sf}/{name}.parquet").to_pylist()


def current_delivery(rows):
    """path -> the row with the greatest (modified_at, content)."""
    best = {}
    for r in rows:
        key = (r["modified_at"], r["content"])
        cur = best.get(r["path"])
        if cur is None or key > (cur["modified_at"], cur["content"]):
            best[r["path"]] = r
    return best


def rejected(content):
    return len(content) == 0 or b"\x00" in content


def decode(content):
    if content.startswith(b"\xef\xbb\xbf"):
        return content[3:].decode("utf-8", "replace"), "UTF-8"
    try:
        return content.decode("utf-8"), "UTF-8"
    except UnicodeDecodeError:
        pass
    if b"\n" not in content and b"\r" not in content:
        return content.decode("cp037"), "IBM037"
    return content.decode("latin-1"), "ISO-8859-1"


def ingest(rows):
    out = {}
    for path, r in current_delivery(rows).items():
        if rejected(r["content"]):
            continue
        text, enc = decode(r["content"])
        out[path] = (text, enc, r["modified_at"], r["length"])
    return out


def members(records):
    kept = {}
    for r in records:
        key = (r["library"], r["member"], r["record_no"])
        val = (r["loaded_at"], r["card"] is not None, r["card"] or "")
        if key not in kept or val > kept[key][0]:
            kept[key] = (val, r)
    by_member = {}
    for (lib, mem, no), (_, r) in kept.items():
        by_member.setdefault((lib, mem), []).append((no, r["card"], r["loaded_at"]))
    out = {}
    for (lib, mem), cards in by_member.items():
        cards.sort()
        text = "\n".join(c if c is not None else "" for _, c, _ in cards)
        out[f"{lib}({mem})"] = (text, len(cards), cards[0][0], cards[-1][0], max(c[2] for c in cards))
    return out


def split_lines(text):
    if not text:
        return []
    body = re.sub(r"(?:\r\n|\r|\n)\Z", "", text)
    return re.split(r"\r\n|\r|\n", body)


def layout(text):
    return "free" if any(re.search(r"[^0-9 ]", line[:6]) for line in split_lines(text)) else "fixed"
