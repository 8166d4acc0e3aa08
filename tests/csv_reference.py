"""A plain Python reading of uploaded files, used to check the Spark parser.

Each upload is rebuilt as one string and parsed character by character:
a '"' toggles quoting, '""' inside quotes is one '"', an unquoted empty
field is None and a '\\r' before a line break outside quotes belongs to the
line ending.
"""

from __future__ import annotations

from collections import defaultdict


def files(rows):
    """{upload_id: (path, delimiter, text)} from (upload_id, path, delimiter, line_no, line) rows."""
    by = defaultdict(dict)
    meta = {}
    for upload_id, path, delim, line_no, line in rows:
        by[upload_id][line_no] = line
        meta[upload_id] = (path, delim)
    out = {}
    for u, lines in by.items():
        text = "\n".join(lines[k] for k in sorted(lines))
        if text.startswith("\ufeff"):
            text = text[1:]
        out[u] = (meta[u][0], meta[u][1], text, sorted(lines))
    return out


def parse(text: str, delim: str, line_numbers: list[int]):
    """[(start line_no, fields or None if unterminated)] of every record."""
    records = []
    fields, cur, quoted_any, in_q = [], [], False, False
    line_idx, start_idx = 0, 0
    i, n = 0, len(text)

    def end_field():
        nonlocal cur, quoted_any
        value = "".join(cur)
        fields.append(value if (value or quoted_any) else None)
        cur, quoted_any = [], False

    while i < n:
        c = text[i]
        if in_q:
            if c == '"':
                if i + 1 < n and text[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                in_q = False
            else:
                if c == "\n":
                    line_idx += 1
                cur.append(c)
            i += 1
            continue
        if c == '"':
            in_q, quoted_any = True, True
        elif c == delim:
            end_field()
        elif c == "\n":
            if cur and text[i - 1] == "\r":
                cur.pop()
            end_field()
            records.append((line_numbers[start_idx], fields))
            fields = []
            line_idx += 1
            start_idx = line_idx
        else:
            cur.append(c)
        i += 1
    if in_q:
        records.append((line_numbers[start_idx], None))
    else:
        if cur and text[-1] == "\r":
            cur.pop()
        end_field()
        records.append((line_numbers[start_idx], fields))
    return records
