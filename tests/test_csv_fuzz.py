"""Random CSV lines, malformed ones included, split by Spark and by a plain tokenizer."""

from hypothesis import given, settings
from hypothesis import strategies as st

from dwell.sources import staged_csv

from .test_staged_csv_brute import tokens

LINES = st.lists(st.text(alphabet='",a Я;', max_size=14), min_size=1, max_size=40)


@settings(max_examples=5, deadline=None)
@given(LINES)
def test_split_matches_plain_tokenizer(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    got = {r["line_id"]: (r["well_formed"], r["fields"]) for r in staged_csv.parse_lines(df).select("line_id", "well_formed", "fields").collect()}
    for i, line in enumerate(lines):
        want = tokens(line)
        well, fields = got[i]
        assert well == (want is not None), line
        if want is not None:
            assert list(fields) == want, line
