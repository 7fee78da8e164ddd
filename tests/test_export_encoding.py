"""The Windows-1251 check of the export against Python's own codec."""

import os

import pytest

from dwell.functions import labels
from dwell.plans import jobs

CHECKED = ("issue_key", "person_name", "status", "minstr_stat", "work_stat")


def _fails(text):
    if text is None:
        return False
    try:
        text.encode("cp1251")
        return False
    except UnicodeEncodeError:
        return True


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_encoding_problems_match_the_codec(spark, data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    rows = jobs.status_time_report(spark, path).collect()
    want = set()
    for r in rows:
        bad = next((c for c in CHECKED if _fails(r[c])), None)
        if bad:
            want.add((r["id"], r["issue_key"], r["person_name"], bad))
    got = {tuple(r) for r in jobs.check_export_encoding(spark, path).collect()}
    assert got == want
    assert want


def test_every_character_is_told_apart_by_few_ranges(spark):
    def encodable(code):
        try:
            return bool(chr(code).encode("cp1251"))
        except UnicodeEncodeError:
            return False

    codes = [c for c in [*range(0x3000), 0xFFFD, 0x1F600] if not 0xD800 <= c < 0xE000]
    rows = [(c, f"Новая - {chr(c)} A\n") for c in codes]
    found = spark.createDataFrame(rows, "code int, text string").filter(labels.not_windows_1251("text"))
    assert {r["code"] for r in found.collect()} == {c for c in codes if not encodable(c)}
    long = spark.createDataFrame([("я№" * 200_000,), ("я№" * 200_000 + "😀",)], "text string")
    assert [r[0] for r in long.select(labels.not_windows_1251("text")).collect()] == [False, True]
    # a class of single characters is tried one by one for each letter
    assert labels._ENCODABLE.count("x{") < 60
