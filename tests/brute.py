"""Plain-Python versions of the rules, used to check the Spark operators.

They run row by row on small inputs and follow the written rules directly,
without sharing any code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import re

NAMES = ["storeId", "storeType", "staffId", "customerId", "productId",
         "timestamp", "prodNum", "prodFee"]
UTC = dt.timezone.utc
MST = dt.timezone(dt.timedelta(hours=-7))
WALL = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def _reject_constant(name):
    raise ValueError(name)


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def _number(text):
    if not NUMBER.fullmatch(text):
        return None
    x = float(text)
    if x != x or x in (float("inf"), float("-inf")):
        return None
    return x


def decode_order(value: bytes | None):
    """The typed order fields of a payload, or None when it is rejected."""
    order, _ = decode_with_reason(value)
    return order


def decode_with_reason(value: bytes | None):
    """(typed order fields, None) or (None, reason the payload is rejected)."""
    if value is None:
        return None, "tombstone"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None, "not_utf8"
    start = len(text) - len(text.lstrip(" \t\r\n"))
    if not text[start:].startswith("{"):
        return None, "not_json_object"
    pairs_seen = []

    def hook(pairs):
        pairs_seen.append(pairs)
        return dict(pairs)

    try:
        obj, _ = json.JSONDecoder(object_pairs_hook=hook, parse_constant=_reject_constant) \
            .raw_decode(text, start)
    except ValueError:
        return None, "not_json_object"
    top = pairs_seen[-1]
    if any(k not in NAMES for k, _ in top):
        return None, "unknown_name"
    fields = {k: _as_text(v) for k, v in top}
    if fields.get("productId") is None:
        return None, "missing_product"
    raw_num = fields.get("prodNum")
    if raw_num is None:
        qty = 0
    else:
        x = _number(raw_num)
        if x is None or not (-2147483649 < x < 2147483648):
            return None, "bad_quantity"
        qty = int(x)
    raw_fee = fields.get("prodFee")
    if raw_fee is None:
        fee = 0.0
    else:
        fee = _number(raw_fee)
        if fee is None:
            return None, "bad_fee"
    raw_ts = fields.get("timestamp")
    if raw_ts is None:
        ts = None
    elif re.fullmatch(r"[0-9]+", raw_ts) or isinstance(dict(top)["timestamp"], int):
        ms = int(raw_ts)
        try:
            ts = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=ms)
        except OverflowError:
            return None, "bad_time"
    elif WALL.fullmatch(raw_ts):
        try:
            ts = dt.datetime.strptime(raw_ts, "%Y-%m-%d %H:%M:%S").replace(tzinfo=MST)
        except ValueError:
            return None, "bad_time"
    else:
        return None, "bad_time"
    return {
        "store_id": fields.get("storeId"), "store_type": fields.get("storeType"),
        "staff_id": fields.get("staffId"), "customer_id": fields.get("customerId"),
        "product_id": fields["productId"], "order_ts": ts, "prod_num": qty, "prod_fee": fee,
    }, None


def line_tokens(line: str) -> list[str]:
    """Split at U+0020, dropping trailing empty tokens; '' gives ['']."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def trimmed_tokens(text: str | None) -> list[str]:
    """Strip U+0000..U+0020 from both ends, then split keeping empties."""
    if text is None:
        return []
    lo, hi = 0, len(text)
    while lo < hi and ord(text[lo]) <= 0x20:
        lo += 1
    while hi > lo and ord(text[hi - 1]) <= 0x20:
        hi -= 1
    return text[lo:hi].split(" ")


def carry_totals(sums, seeds=None, idle=None, start=None):
    """Row-by-row running totals: sums is [(batch_ts, key, qty)], times in seconds."""
    seeds = dict(seeds or {})
    if start is None and sums:
        start = min(b for b, _, _ in sums)
    state = {k: (v, start) for k, v in seeds.items()}
    out, drops = [], []
    for b, k, q in sorted(sums):
        if k in state:
            total, last = state[k]
            if idle is not None and b - last > idle:
                drops.append((k, b, last, total))
                total = 0
        else:
            total = 0
        total += q
        state[k] = (total, b)
        out.append((b, k, total))
    return out, drops
