"""Plain-Python versions of the payload and key rules, used to check the Spark code row by row."""

from __future__ import annotations

import hashlib
import json
import re

INT64_MIN, INT64_MAX = -(2 ** 63), 2 ** 63 - 1
DIGITS = re.compile(r"-?[0-9]+")
WIDE = (("id", "INTEGER"), ("name", "STRING"), ("extra_field", "STRING"))


def route_key(element_id, salt="shared", n=10):
    digest = hashlib.md5(f"{salt}:{element_id}".encode()).hexdigest()
    return str(int(digest[:8], 16) % n + 1)


def _no_constants(token):
    raise ValueError(token)


def parse(payload: bytes):
    """(decode_error, object) for a message body."""
    if payload is None or len(payload) == 0:
        return "empty", None
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "not utf-8", None
    try:
        value = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return "not json", None
    if not isinstance(value, dict):
        return "not an object", None
    return None, value


def integer(value):
    """(int or None, error) of an INTEGER field value that is present and not null."""
    if isinstance(value, bool):
        return None, "not an integer"
    if isinstance(value, int):
        n = value
    elif isinstance(value, str) and DIGITS.fullmatch(value):
        n = int(value)
    else:
        return None, "not an integer"
    if not INT64_MIN <= n <= INT64_MAX:
        return None, "out of range"
    return n, None


def decode(payload: bytes, fields=WIDE):
    """(reason, {field: value}) following the declared fields."""
    err, obj = parse(payload)
    if err:
        return err, {f: None for f, _ in fields}
    out, int_err, str_err = {}, None, None
    for name, kind in fields:
        v = obj.get(name)
        if v is None:
            out[name] = None
        elif kind == "INTEGER":
            out[name], e = integer(v)
            int_err = int_err or e
        elif isinstance(v, str):
            out[name] = v
        else:
            out[name] = None
            str_err = str_err or "not a string"
    reason = int_err or str_err
    if reason:
        return reason, {f: None for f, _ in fields}
    return None, out
