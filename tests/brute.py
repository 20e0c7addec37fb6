"""Plain-Python versions of the record rules, used to check the Spark jobs."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

NUMBER = re.compile(r"[+-]?(?:\d+(?:_\d+)*(?:\.(?:\d+(?:_\d+)*)?)?|\.\d+(?:_\d+)*)(?:[eE][+-]?\d+)?")
ID = re.compile(r"[+-]?[0-9]+(?:_[0-9]+)*")

HEADERS = {
    "response_id_text": ("ResponseId", "ResponseID"), "country": ("Country",),
    "employment": ("Employment",), "developer_type": ("DevType", "DevTypeName"),
    "comp_text": ("ConvertedCompYearly", "ConvertedComp"),
    "years_text": ("YearsCode", "YearsCodePro", "YearsCodeProfessional"),
    "language_worked_with": ("LanguageHaveWorkedWith", "LanguageWorkedWith"),
    "language_want_to_work_with": ("LanguageWantToWorkWith",), "age": ("Age",),
    "remote_work": ("RemoteWork",), "ed_level": ("EdLevel",), "main_branch": ("MainBranch",),
}


def clean(s):
    if s is None:
        return None
    t = s.strip()  # str.strip() removes Unicode white space and U+001C..U+001F
    return t or None


def parse_number(t, precision, scale):
    if t is None or not NUMBER.fullmatch(t):
        return None, False
    try:
        v = Decimal(t.replace("_", "")).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    if abs(v) >= Decimal(10) ** (precision - scale):
        return None, True
    return v, False


def money(raw):
    c = clean(raw)
    return parse_number(None if c is None else c.replace(",", "").replace("$", "").strip().replace("_", ""), 15, 2)


def years(raw):
    c = clean(raw)
    if c is not None and c.lower() in ("less than 1 year", "<1", "< 1"):
        return Decimal("0.50"), False
    if c is not None and c.lower() in ("more than 50 years", ">50", "> 50"):
        return Decimal("50.00"), False
    return parse_number(c, 10, 2)


def response_id(raw):
    c = clean(raw)
    if c is None:
        return None, "missing"
    if ID.fullmatch(c):
        v = int(c.replace("_", ""))
        if -2 ** 63 <= v < 2 ** 63:
            return v, "ok"
    return None, "invalid"


def records(sf_dir):
    """Resolved raw records of both exports as dicts."""
    out = []
    for table, layout in (("survey_export", "current"), ("survey_export_legacy", "legacy")):
        t = pq.read_table(f"{sf_dir}/{table}.parquet").to_pylist()
        for row in t:
            r = {"source_file": row["source_file"], "line_no": row["line_no"],
                 "exported_at": row["exported_at"], "layout": layout}
            for field, headers in HEADERS.items():
                h = next((h for h in headers if h in row), None)
                r[field] = row[h] if h else None
            out.append(r)
    return out


def classify(r):
    rid, status = response_id(r["response_id_text"])
    if status == "missing" or clean(r["country"]) is None:
        return None, "missing_id_or_country"
    if status == "invalid":
        return None, "bad_id"
    return rid, None
