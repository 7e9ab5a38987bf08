"""A plain-Python reading of the extract-file rules, used to check the Spark parser.

It walks each file's lines in order with a character-level CSV state machine;
it shares no code with the library.
"""

from __future__ import annotations

import re

from churnlake.schema import SUBSCRIBER_COLUMNS

COLUMNS = SUBSCRIBER_COLUMNS + ["region_code"]
INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def split(text: str):
    """Fields of a record, or None when a quoted field is not closed properly."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            if j < n and text[j] != ",":
                return None
            fields.append("".join(buf))
            i = j
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            fields.append(text[i:j])
            i = j
        if i >= n:
            return fields
        i += 1  # the comma


def clean(line: str, line_no: int) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if line_no == 1 and line.startswith("﻿"):
        line = line[1:]
    return line


def parse_file(lines):
    """lines: list of (line_no, line). Yields (line_no, status, reason, values)."""
    lines = sorted(lines)
    header = None
    for no, line in lines:
        if no == 1:
            header = clean(line, 1)
    names = split(header) if header is not None else None
    for no, line in lines:
        if no == 1:
            continue
        text = clean(line, no)
        if text == "":
            yield no, "empty", None, None
            continue
        if text == header:
            yield no, "header_copy", None, None
            continue
        fields = split(text)
        if fields is None:
            yield no, "rejected", "unclosed_quote", None
            continue
        if names is None or len(fields) != len(names):
            yield no, "rejected", "field_count", None
            continue
        rec = dict(zip(names, fields))
        vals = {c: (rec.get(c) or None) for c in COLUMNS}
        bad = False
        for c in ("SeniorCitizen", "tenure"):
            v = vals[c]
            if v is not None:
                if INT.fullmatch(v) and -2**31 <= int(v) < 2**31:
                    vals[c] = int(v)
                else:
                    bad = True
        v = vals["MonthlyCharges"]
        if v is not None:
            if DEC.fullmatch(v):
                vals["MonthlyCharges"] = float(v)
            elif v.lower() == "nan":
                vals["MonthlyCharges"] = float("nan")
            else:
                bad = True
        if bad:
            yield no, "rejected", "bad_number", None
            continue
        yield no, "accepted", None, vals


def parse_all(rows):
    """rows: iterable of (file_id, line_no, line) -> dict file_id -> list of parsed lines."""
    by_file = {}
    for fid, no, line in rows:
        by_file.setdefault(fid, []).append((no, line))
    return {fid: list(parse_file(ls)) for fid, ls in by_file.items()}
