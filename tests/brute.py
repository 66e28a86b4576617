"""Plain-Python versions of the page jobs, written directly from their rules, row by row.

They share no code with the library and check it on small tables.
"""

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from tests import reference_tree

HEADINGS = ["Non Derivative Transaction", "Derivative Transaction", "Non Derivative Holding", "Derivative Holding"]


def grid(html):
    return [(a.strip(), None if b is None else b.strip()) for a, b in reference_tree.grid_rows(reference_tree.parse(html))]


def published(html):
    texts = [e.text().strip() for e in reference_tree.find_all(reference_tree.parse(html), "abbr", "class", "published")]
    out = ""
    for t in texts:
        out = t if out == "" else out + "\n" + t
    return "".join(ch for ch in out if ord(ch) < 128)


def walk(rows):
    """Label walk of one page: (pos, key, value, section) for kept rows, or None when rejected."""
    section, prev_key, out = None, None, []
    for pos, (label, value) in enumerate(rows):
        if label in HEADINGS:
            section = label.replace(" ", "_")
        if label == "Footnote Id":
            continue
        if label == "@attributes Id" and prev_key == "Transaction Shares":
            key = "Transaction Price Per Share"
        elif label == "Value Owned Following Transaction":
            key = "Shares Owned Following Transaction"
        elif label == "Value":
            if prev_key is None:
                return None
            key = prev_key
        else:
            key = label
        prev_key = key
        out.append((pos, key, value, section))
    return out


def record(html):
    rows = walk(grid(html))
    sym = [v for _, k, v, _ in (rows or []) if k == "Issuer Trading Symbol" and v is not None]
    rec = {"published": published(html), "symbol": "|".join(sym)}
    if rows is None:
        return {**rec, "error": "rejected"}
    pick = {k: [] for k in ("Transaction Shares", "Transaction Price Per Share",
                            "Transaction Acquired Disposed Code", "Shares Owned Following Transaction")}
    sections = []
    for _, k, v, s in rows:
        if k in pick and v is not None:
            pick[k].append(v)
            if k == "Transaction Shares":
                if s is None:
                    return {**rec, "error": "rejected"}
                sections.append(s)
    return {**rec, "error": None, "shares": pick["Transaction Shares"], "sections": sections,
            "prices": pick["Transaction Price Per Share"], "codes": pick["Transaction Acquired Disposed Code"],
            "owned": pick["Shares Owned Following Transaction"]}


def exploded(rec):
    if rec["error"] is not None:
        return []
    n = len(rec["shares"])
    if n == 0:
        return [(0, "", "", "", "", "")]
    if min(len(rec["prices"]), len(rec["codes"]), len(rec["owned"])) < n:
        return []
    return [(i, rec["sections"][i], rec["shares"][i], rec["prices"][i], rec["codes"][i], rec["owned"][i])
            for i in range(n)]


def to_decimal(text):
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text or ""):
        return None
    try:
        return Decimal(text).quantize(Decimal("0.0001"))
    except InvalidOperation:
        return None


def to_date(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date() if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text) else None
    except ValueError:
        return None


def transactions(html):
    rec = record(html)
    return [(pos, to_date(rec["published"]), rec["symbol"], to_decimal(sh), code, to_decimal(pr), to_decimal(ow), sec)
            for pos, sec, sh, pr, code, ow in exploded(rec)]


def is_ready(html):
    return bool(reference_tree.find_all(reference_tree.parse(html), "abbr", "class", "published"))


def choose(attempts):
    """attempts: (attempt, fetched_at, page_id, ready); first ready, else the last."""
    ready = sorted(a for a in attempts if a[3])
    return ready[0] if ready else max(attempts)


def quote(html, whole_class="symbol-name bc-show-for-landscape"):
    root = reference_tree.parse(html)

    def joined(els):
        out = ""
        for e in els:
            t = e.text().strip()
            out = t if out == "" else out + "\n" + t
        return out

    sym_text = joined(reference_tree.find_all(root, "div", "class", whole_class))
    parts = sym_text.split("(")
    sym = parts[1].strip() if len(parts) > 1 else ""
    sym = "".join(ch for ch in sym.replace(")", "") if ord(ch) < 128)
    vol = joined(reference_tree.find_all(root, "span", "data-ng-class", "highlightValue('averageVolume')")).replace(",", "")
    vol = "".join(ch for ch in vol if ord(ch) < 128)
    cap_parts = joined(reference_tree.find_all(root, "div", "class", "small-12 large-6 column")).split(" ")
    cap = cap_parts[5].strip() if len(cap_parts) > 5 else ""
    cap = "".join(ch for ch in cap.replace(",", "") if ord(ch) < 128)
    if not re.fullmatch(r"[+-]?\d+", vol) or not re.fullmatch(r"[+-]?\d+", cap):
        return None
    return sym, int(vol), int(cap) * 1000
