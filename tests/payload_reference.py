"""Plain-Python reading of export responses, used to check the Spark parsing row by row."""

from __future__ import annotations

import base64
import binascii
import csv
import io
import json

_WS = "".join(chr(c) for c in list(range(0x09, 0x0E)) + list(range(0x1C, 0x21))) + \
    "\x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"


def strip(s: str) -> str:
    return s.strip(_WS)


def body_of(inline, file_b64):
    if inline is not None and inline != "":
        return strip(inline)
    if file_b64 is None:
        return None
    try:
        raw = base64.b64decode(file_b64, validate=False)
    except (binascii.Error, ValueError):
        return None
    return strip(raw.decode("utf-8", errors="replace"))


def _single_to_double(text: str) -> str:
    """Rewrite single-quoted JSON strings as double-quoted ones."""
    out, i, n = [], 0, len(text)
    while i < n:
        c = text[i]
        if c == '"':
            j = i + 1
            while j < n and text[j] != '"':
                j += 2 if text[j] == "\\" else 1
            out.append(text[i:j + 1])
            i = j + 1
        elif c == "'":
            j = i + 1
            buf = []
            while j < n and text[j] != "'":
                if text[j] == "\\" and j + 1 < n:
                    buf.append(text[j:j + 2])
                    j += 2
                else:
                    buf.append('\\"' if text[j] == '"' else text[j])
                    j += 1
            out.append('"' + "".join(buf) + '"')
            i = j + 1
        else:
            out.append(c)
            i += 1
    return "".join(out)


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def parse_body(body):
    """(outcome, records) for a trimmed body; records are dicts of text."""
    if body is None or body == "":
        return "empty", []
    if body.startswith("{"):
        try:
            d = json.loads(_single_to_double(body))
            return ("not_a_list" if isinstance(d, dict) else "malformed"), []
        except ValueError:
            return "malformed", []
    if body.startswith("["):
        try:
            d = json.loads(_single_to_double(body))
        except ValueError:
            return "malformed", []
        if not isinstance(d, list) or not all(isinstance(x, dict) for x in d):
            return "malformed", []
        recs = [{k: _as_text(v) for k, v in x.items()} for x in d]
        return ("ok" if recs else "empty"), recs
    rows = [r for r in csv.reader(io.StringIO(body, newline=""), delimiter=";", quotechar='"', doublequote=True)]
    rows = [r for r in rows if r and not (len(r) == 1 and strip(r[0]) == "")]
    if not rows:
        return "empty", []
    header = [strip(h) for h in rows[0]]
    recs = []
    for r in rows[1:]:
        rec = {}
        for i, h in enumerate(header):
            if h in rec:
                continue
            v = r[i] if i < len(r) else None
            rec[h] = None if v == "" else v
        recs.append(rec)
    return ("ok" if recs else "empty"), recs


def audit(row):
    """(outcome, records) of one response row given as a dict."""
    if row["error"] is not None:
        return "failed", []
    return parse_body(body_of(row["inline_text"], row["file_base64"]))
