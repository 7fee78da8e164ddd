"""The staged CSV loads against a plain-Python reading of the same lines."""

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from dwell.plans import jobs

TIME = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{4}$")


def tokens(line):
    """Fields of a CSV line, None for a bare empty field; None for the line if it is not CSV."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            out.append("".join(buf))
            i = j + 1
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            out.append(line[i:j] or None)
            i = j
        if i == n:
            return out
        if line[i] != ",":
            return None
        i += 1


def parse_time(text):
    if text is None:
        return None, True
    if not TIME.match(text):
        return None, False
    try:
        return dt.datetime.fromisoformat(text[:-5]), True
    except ValueError:
        return None, False


def expected(lines):
    files, bad = {}, {}
    for r in lines:
        kind = "status" if r["file_name"].endswith("/status.csv") else "created" if r["file_name"].endswith("/created.csv") else None
        if kind is None:
            continue
        f = tokens(r["line"])
        want = 6 if kind == "status" else 2
        ok = f is not None and len(f) == want
        if ok:
            t, t_ok = parse_time(f[1])
            long_ok = all(x is None or len(x) <= 255 for x in (f if kind == "status" else f[:1]))
            ok = t_ok and long_ok
        files.setdefault(r["file_name"], []).append((r, f, ok))
        if not ok:
            bad.setdefault(r["file_name"], []).append(r["line_no"])
    return files, bad


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_loads_match_plain_reading(spark, data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    lines = pq.read_table(f"{path}/staged_csv.parquet").to_pylist()
    files, bad = expected(lines)
    rejected = {(r["file_name"], r["n_lines"], r["n_bad"], r["first_bad_line"]) for r in jobs.rejected_staging_files(spark, path).collect()}
    assert rejected == {(f, len(files[f]), len(b), min(b)) for f, b in bad.items()}

    want_status = sorted(
        (r["file_name"], r["line_no"], f[0], parse_time(f[1])[0], f[2], f[3], f[4], f[5])
        for name_, rows in files.items() if name_ not in bad and name_.endswith("/status.csv")
        for r, f, _ in rows
    )
    got_status = sorted(tuple(r) for r in jobs.scan_status_csv(spark, path).collect())
    assert got_status == want_status

    def rounded(t):
        return None if t is None else (t + dt.timedelta(microseconds=500000)).replace(microsecond=0)

    want_created = sorted(
        (r["file_name"], r["line_no"], f[0], rounded(parse_time(f[1])[0]))
        for name_, rows in files.items() if name_ not in bad and name_.endswith("/created.csv")
        for r, f, _ in rows
    )
    got_created = sorted(tuple(r) for r in jobs.scan_created_csv(spark, path).collect())
    assert got_created == want_created
