"""A plain character-by-character CSV reader that the parser is checked against.

Rules: commas outside double quotes split fields; a quote opens or closes a
quoted section; inside quotes a doubled quote is one quote character; a
field that is empty and had no quotes is NULL.
"""

from __future__ import annotations

import re

INT_COLUMNS_AT = [0, 1, 2, 3, 5, 7, 9, 11, 19, 20]
TEXT_COLUMNS_AT = [4, 6, 8, 10, 12, 13, 14, 15, 16, 17, 18, 21]
INT_TEXT = re.compile(r" *[+-]?[0-9]+")


def split_line(line: str) -> list[str | None] | None:
    """The fields of a line, or None when a quote is left open."""
    fields: list[str | None] = []
    cur: list[str] = []
    quoted = False
    in_quotes = False
    i = 0
    while i < len(line):
        ch = line[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                in_quotes = False
            else:
                cur.append(ch)
        elif ch == '"':
            in_quotes = True
            quoted = True
        elif ch == ",":
            fields.append("".join(cur) if cur or quoted else None)
            cur, quoted = [], False
        else:
            cur.append(ch)
        i += 1
    if in_quotes:
        return None
    fields.append("".join(cur) if cur or quoted else None)
    return fields


def _is_int(v: str) -> bool:
    return bool(INT_TEXT.fullmatch(v)) and -(2 ** 31) <= int(v.strip()) < 2 ** 31


def classify_line(line: str) -> tuple[str | None, list]:
    """(reason, 22 typed values) of an export data line under the load rules."""
    fields = split_line(line)
    if fields is None:
        return "open_quote", [None] * 22
    if len(fields) != 22:
        padded = (fields + [None] * 22)[:22]
        return "field_count", _typed(padded)
    if any(fields[i] is not None and not _is_int(fields[i]) for i in INT_COLUMNS_AT):
        return "bad_integer", _typed(fields)
    if any(fields[i] is not None and len(fields[i]) > 255 for i in TEXT_COLUMNS_AT):
        return "too_long", _typed(fields)
    return None, _typed(fields)


def _typed(fields):
    out = []
    for i, v in enumerate(fields):
        if i in INT_COLUMNS_AT:
            out.append(int(v.strip()) if v is not None and _is_int(v) else None)
        else:
            out.append(v)
    return out
