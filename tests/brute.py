"""Plain-Python versions of the log rules, written from their definitions.

They run row by row on small inputs and serve as the expected values that
the Spark jobs are compared with.
"""

import calendar
import datetime as dt
import re

MONTHS = {m.upper(): i for i, m in enumerate(calendar.month_abbr) if m}


def tokenize(line: str) -> list:
    if line.endswith("\r"):
        line = line[:-1]
    toks, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == "\\" and j + 1 < n and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                    continue
                if line[j] == '"':
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            toks.append("".join(buf))
            k = line.find(" ", j)
            if k < 0:
                break
            i = k + 1
            continue
        k = line.find(" ", i)
        if k < 0:
            toks.append(line[i:])
            break
        toks.append(line[i:k])
        i = k + 1
    toks = [t if t != "" else None for t in toks][:10]
    return toks + [None] * (10 - len(toks))


def word(text, i):
    if text is None:
        return None
    parts = text.split(" ")
    return parts[i] if i < len(parts) else None


def raw_record(tokens, whole_value=False):
    ip, _, _, time_token, _, req, status, size, ref, agent = tokens
    datetime = None if time_token is None else time_token.replace("[", "").replace("]", "")
    request = word(req, 1)
    if request is not None:
        request = "".join(ch for ch in request if ch not in "@+#$%^!-,?=")
    if ref is not None:
        ref = ("Null" if ref == "-" else ref) if whole_value else ref.replace("-", "Null")
    return (ip, datetime, word(req, 0), request, status, size, ref, agent)


def parse_log_time(text):
    if text is None or not re.fullmatch(r"\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}", text):
        return None
    month = MONTHS.get(text[3:6].upper())
    if month is None:
        return None
    try:
        return dt.datetime(int(text[7:11]), month, int(text[0:2]), int(text[12:14]), int(text[15:17]), int(text[18:20]))
    except ValueError:
        return None


def int32(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def kb(size):
    if size is None:
        return None
    # half-up rounding of size / 1000 to two decimals, on exact integers
    sign = -1 if size < 0 else 1
    return sign * ((abs(size) + 5) // 10) / 100


def trim_null(v):
    if v is None:
        return None
    v = str(v).strip(" ")
    return v or None


def cleansed_records(raw_records, rewrite=True, flag=False):
    seen = set()
    out = []
    for rec in raw_records:
        rec = tuple(trim_null(v) for v in rec)
        if rec in seen:
            continue
        seen.add(rec)
        ip, datetime, method, request, status, size, ref, agent = rec
        t = parse_log_time(datetime)
        row = (
            ip,
            None if t is None else t.strftime("%m-%d-%Y:%H:%M:%S"),
            None if method is None else (method.replace("GET", "PUT") if rewrite else method),
            request,
            int32(status),
            kb(int32(size)),
            ref,
            agent,
        )
        if flag:
            row = row + ("N" if ref == "Null" else "Y",)
        out.append(row)
    return out


def curated(cleansed_rows):
    out = []
    for ip, datetime, method, request, status, size, _ref, agent in cleansed_rows:
        out.append(tuple("Na" if v is None else v for v in (ip, datetime, method, request)) + (status, size, "Na" if agent is None else agent))
    return out


def day_hour(datetime):
    return " ".join(datetime.split(":")[:2])


def reports(curated_rows):
    per = {}
    for ip, datetime, method, *_ in curated_rows:
        key = (day_hour(datetime), ip)
        c = per.setdefault(key, [0, 0, 0])
        c[0] += method == "PUT"
        c[1] += method == "POST"
        c[2] += method == "HEAD"
    keys = sorted(per, key=lambda k: (k[0].encode("utf-8"), k[1].encode("utf-8")))
    per_client = [(i, k[0], k[1], *per[k]) for i, k in enumerate(keys)]
    hours = {}
    for _, h, _, a, b, c in per_client:
        s = hours.setdefault(h, [0, 0, 0, 0])
        s[0] += 1
        s[1] += a
        s[2] += b
        s[3] += c
    hk = sorted(hours, key=lambda h: h.encode("utf-8"))
    across = [(i, h, *hours[h]) for i, h in enumerate(hk)]
    return per_client, across
