"""Plain-Python restatements of the parsing jobs, for row-by-row comparison.

They follow the rules each job documents, one record at a time, with the
standard library only.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from urllib.parse import unquote_plus

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _int_of(v, lo, hi):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if lo <= v <= hi else None
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
        n = int(v)
        return n if lo <= n <= hi else None
    return None


def _object(value):
    try:
        obj = json.loads(value)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def cart_event(msg_id, ts, value):
    """Typed cart row, or None when the message is rejected."""
    obj = _object(value)
    if obj is None:
        return None
    add = obj.get("addTime")
    if isinstance(add, bool):
        return None
    if isinstance(add, int):
        add_ms = add
    elif isinstance(add, str) and re.fullmatch(r"[0-9]+", add):
        add_ms = int(add)
    else:
        return None
    if not LONG_MIN <= add_ms <= LONG_MAX:
        return None
    return (msg_id, ts, _text(obj.get("goodsId")), _text(obj.get("userId")),
            _int_of(obj.get("count"), INT_MIN, INT_MAX), _text(obj.get("guid")), add_ms,
            _text(obj.get("ip")))


def review_event(msg_id, ts, value):
    obj = _object(value)
    if obj is None:
        return None
    star = _int_of(obj.get("starScore"), INT_MIN, INT_MAX)
    stamp = _int_of(obj.get("timestamp"), LONG_MIN, LONG_MAX)
    if star is None or stamp is None:
        return None
    t = {k: _text(obj.get(k)) for k in ("userId", "userName", "orderGoodsId", "comments", "assetsViedoJSON", "goodsId")}
    return (msg_id, ts, t["userId"], t["userName"], t["orderGoodsId"], star, t["comments"],
            t["assetsViedoJSON"], t["goodsId"], stamp)


def render_ms(ms, zone_hours=0):
    t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms) + dt.timedelta(hours=zone_hours)
    return t.strftime("%Y-%m-%d %H:%M:%S")


LINE = re.compile(
    r'(\S+) (\S+) (\S+) \[([^\]]*)\] "(\S+) (\S+) (\S+)" ([0-9]{3}) (\S+) "([^"]*)" "([^"]*)"'
    r'(?: "([^"]*)" "([^"]*)")?')
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def log_instant(text):
    """UTC datetime of 'dd/MMM/yyyy:HH:mm:ss +hhmm', or None when not a real instant."""
    m = re.fullmatch(r"([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2})", text or "")
    if not m:
        return None
    mon = [x.lower() for x in MONTHS].index(m.group(2).lower()) + 1 if m.group(2).lower() in [x.lower() for x in MONTHS] else None
    if mon is None:
        return None
    try:
        local = dt.datetime(int(m.group(3)), mon, int(m.group(1)), int(m.group(4)), int(m.group(5)), int(m.group(6)))
    except ValueError:
        return None
    off = dt.timedelta(hours=int(m.group(8)), minutes=int(m.group(9)))
    if int(m.group(8)) > 18:
        return None
    return local - off if m.group(7) == "+" else local + off


def access_row(line):
    m = LINE.fullmatch(line or "")
    if not m:
        return None
    utc = log_instant(m.group(4))
    if utc is None:
        return None
    ref = None if m.group(10) == "-" else m.group(10)
    host = None
    if ref is not None:
        h = re.match(r"[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", ref)
        host = h.group(1) if h else None
    row = (None if m.group(1) == "-" else m.group(1), m.group(2), m.group(4), m.group(5), m.group(6),
           m.group(7), int(m.group(8)), "0" if m.group(9) == "-" else m.group(9), ref,
           None if m.group(11) == "-" else m.group(11), host)
    return row, utc, m


def query_params(query):
    if query is None:
        return None
    out = {}
    for piece in query.split("&"):
        if piece == "":
            continue
        name, sep, value = piece.partition("=")
        name = unquote_plus(name, errors="strict") if _decodable(name) else name
        value = (unquote_plus(value, errors="strict") if _decodable(value) else value) if sep else ""
        out.setdefault(name, value)
    return out


def _decodable(s):
    try:
        unquote_plus(s, errors="strict")
    except UnicodeDecodeError:
        return False
    return re.search(r"%(?![0-9A-Fa-f]{2})", s) is None


def split_location(loc):
    def pieces(mark):
        p = loc.split(mark)
        while p and p[-1] == "":
            p.pop()
        return p
    a = pieces("省")
    if len(a) >= 2:
        return a[0] + "省", a[1]
    b = pieces("市")
    if len(b) >= 2:
        return b[0] + "市", b[1]
    return (b[0] if b else ""), ""


def ipv4_number(ip):
    if ip is None or not re.fullmatch(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", ip):
        return None
    parts = [int(x) for x in ip.split(".")]
    if any(p > 255 for p in parts):
        return None
    return (parts[0] << 24) + (parts[1] << 16) + (parts[2] << 8) + parts[3]
