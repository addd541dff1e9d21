"""A slow, line-by-line reading of the staff CSV rules, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

NAMES = ["empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno"]
TYPES = ["bigint", "string", "string", "bigint", "date", "decimal", "decimal", "int"]
LENGTHS = {"ename": 10, "job": 9}


def split_record(line: str) -> list[tuple[str, bool]]:
    """Fields as (raw text, was quoted) using a character state machine."""
    fields, i, n = [], 0, len(line)
    while True:
        j = i
        while j < n and line[j] == " ":
            j += 1
        if j < n and line[j] == '"':
            k, buf = j + 1, []
            closed = False
            while k < n:
                if line[k] == '"':
                    if k + 1 < n and line[k + 1] == '"':
                        buf.append('"')
                        k += 2
                        continue
                    closed = True
                    k += 1
                    break
                buf.append(line[k])
                k += 1
            m = k
            while m < n and line[m] == " ":
                m += 1
            if closed and (m == n or line[m] == ","):
                fields.append((line[i:m], True))
                i = m
            else:
                end = line.find(",", i)
                end = n if end < 0 else end
                fields.append((line[i:end], False))
                i = end
        else:
            end = line.find(",", i)
            end = n if end < 0 else end
            fields.append((line[i:end], False))
            i = end
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(("", False))
            return fields


def unquote(raw: str, trim: bool = True) -> str:
    t = raw.strip(" ") if trim else raw
    if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
        return t[1:-1].replace('""', '"')
    return t


def convert(text: str | None, kind: str):
    if text is None:
        return None, True
    if kind in ("bigint", "int"):
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return None, False
        v = int(text)
        limit = 2**63 if kind == "bigint" else 2**31
        return (v, True) if -limit <= v < limit else (None, False)
    if kind == "decimal":
        if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", text):
            return None, False
        try:
            v = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None, False
        return (v, True) if abs(v) < Decimal("100000") else (None, False)
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return None, False
        try:
            return dt.date.fromisoformat(text), True
        except ValueError:
            return None, False
    return text, True


def records(stage: pd.DataFrame):
    """(file, modified, line number, fields) of every data line of every csv version."""
    for row in stage[stage.file_format == "csv"].itertuples():
        for number, line in enumerate(row.content.split("\n"), start=1):
            line = line[:-1] if line.endswith("\r") else line
            if number == 1 or line == "":
                continue
            yield row.file_name, row.last_modified.to_pydatetime(), number, split_record(line)


def parse(stage: pd.DataFrame, truncate: bool = False):
    """Yield (key, values, errors) per record under the load rules."""
    for name, modified, number, fields in records(stage):
        key = (name, modified, number)
        if len(fields) != 8:
            yield key, None, [(None, "column_count", None)]
            continue
        values, errors = [], []
        for (raw, _quoted), col, kind in zip(fields, NAMES, TYPES):
            text = unquote(raw)
            text = None if text in ("", "NULL", "\\N") else text
            if col in LENGTHS and text is not None and len(text) > LENGTHS[col]:
                if truncate:
                    text = text[:LENGTHS[col]]
                else:
                    errors.append((col, "length", text))
            value, ok = convert(text, kind)
            if not ok:
                errors.append((col, "cast", text))
            values.append(value)
        yield key, values, errors
