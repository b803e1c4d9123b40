"""Plain-Python statements of the cleaning rules, row by row.

Tests run these over small tables and compare them with the Spark
expressions; they are deliberately written without Spark and without
regular expressions shared with the library.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

FIELDS = (
    "name",
    "email",
    "age",
    "country",
    "city",
    "signup_date",
    "last_login",
    "is_active",
    "subscription_type",
    "monthly_spend",
)

ASCII_DIGITS = set("0123456789")


def strip(s: str) -> str:
    return s.strip()


def py_int(text: str):
    s = strip(text)
    body = s[1:] if s[:1] in ("+", "-") else s
    if not body or not set(body) <= ASCII_DIGITS:
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def _plain_number(s: str) -> bool:
    if s[:1] in ("+", "-"):
        s = s[1:]
    mant, exp = s, ""
    for e in ("e", "E"):
        if e in s:
            mant, exp = s.split(e, 1)
            break
    if exp != "" or ("e" in s or "E" in s):
        digits = exp[1:] if exp[:1] in ("+", "-") else exp
        if not digits or not set(digits) <= ASCII_DIGITS:
            return False
    if mant.count(".") > 1:
        return False
    whole, _, frac = mant.partition(".")
    if not set(whole + frac) <= ASCII_DIGITS:
        return False
    if "." in mant:
        return bool(whole) or bool(frac)
    return bool(whole)


def py_double(text: str):
    s = strip(text)
    if not _plain_number(s):
        return None
    return float(s)


def py_money(text: str):
    d = py_double(text)
    if d is None or math.isinf(d):
        return None
    q = decimal.Decimal(d).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_EVEN)
    if abs(q) >= decimal.Decimal("1e16"):
        return None
    return q + decimal.Decimal("0.00")


def py_date(text: str):
    parts = text.split("-")
    if len(parts) != 3:
        return None
    y, m, d = parts
    if len(y) != 4 or not (1 <= len(m) <= 2) or not (1 <= len(d) <= 2):
        return None
    if not set(y + m + d) <= ASCII_DIGITS or y == "0000":
        return None
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def py_flag(text: str | None) -> bool:
    return text is not None and strip(text).lower() in ("true", "1", "yes")


def py_capitalize(text: str) -> str:
    return text[:1].upper() + text[1:].lower()


def classify(row: dict):
    """(reason, typed) for one raw row; typed is None when rejected."""
    if any(row[f] is None for f in FIELDS):
        return "malformed_row", None
    age = py_int(row["age"])
    if age is None:
        return "age", None
    spend = py_money(row["monthly_spend"])
    if spend is None:
        return "monthly_spend", None
    signup = py_date(row["signup_date"])
    if signup is None:
        return "signup_date", None
    login = py_date(row["last_login"])
    if login is None:
        return "last_login", None
    return None, {
        "name": strip(row["name"]).upper(),
        "email": strip(row["email"]).lower(),
        "age": age,
        "country": strip(row["country"]),
        "city": strip(row["city"]),
        "signup_date": signup,
        "last_login": login,
        "is_active": py_flag(row["is_active"]),
        "subscription_type": py_capitalize(row["subscription_type"]),
        "monthly_spend": spend,
    }
