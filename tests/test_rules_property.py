"""Column rules against plain-Python versions on generated text (one Spark
job per generated batch)."""

import re
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from aerolith.functions import numeric, privacy, temporal, text

WHITE = " \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 　"
LETTERS = "abcXYZéÉöÖßñ"
TEXT = st.text(alphabet=WHITE + LETTERS + "'-. 1_@*", max_size=12)


def evaluate(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [r[0] for r in df.select(fn("x").alias("y"), "i").orderBy("i").select("y").collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=20, max_size=60))
def test_strip_matches_python(spark, values):
    assert evaluate(spark, values, text.strip) == [v.strip() for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZéÉöÖñ'-. 1", max_size=12), min_size=20, max_size=60))
def test_title_case_matches_python(spark, values):
    assert evaluate(spark, values, text.title_case) == [v.title() for v in values]


def _clock(value):
    for fmt in ("%I:%M:%S %p", "%H:%M:%S"):
        try:
            t = datetime.strptime(value, fmt)
            return t.hour * 3600 + t.minute * 60 + t.second
        except ValueError:
            continue
    return None


CLOCKS = st.builds(lambda h, m, s, sep, mark: f"{h}:{m}:{s}{sep}{mark}",
                   st.sampled_from(["0", "00", "1", "9", "09", "12", "13", "23", "24"]),
                   st.sampled_from(["0", "05", "59", "60", "7"]),
                   st.sampled_from(["00", "5", "59", "61"]),
                   st.sampled_from(["", " ", "  "]),
                   st.sampled_from(["", "AM", "pm", "Pm", "XM"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(CLOCKS, min_size=30, max_size=80))
def test_clock_parsing_matches_strptime(spark, values):
    assert evaluate(spark, values, temporal.parse_clock) == [_clock(v) for v in values]


NUMBERS = st.one_of(st.floats(allow_nan=False, allow_infinity=False).map(repr),
                    st.integers().map(str),
                    st.sampled_from(["1e3", " 2.5 ", ".5", "5.", "-0", "+7", "1,200", "12d", "0x10",
                                     "inf", "NaN", "", "e5", "1e", "--1", "1.2.3"]))


def _number(value):
    v = value.strip()
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
        return float(v)
    return None


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBERS, min_size=30, max_size=80))
def test_number_coercion_matches_python(spark, values):
    assert evaluate(spark, values, numeric.coerce_numeric) == [_number(v) for v in values]


def _mask_email(value):
    if value.count("@") != 1:
        return "***"
    local, domain = value.split("@")
    if len(local) > 2:
        masked = local[0] + "*" * (len(local) - 2) + local[-1]
    elif local:
        masked = local[0] + "*"
    else:
        masked = "*"
    return f"{masked}@{domain}"


def _mask_phone(value):
    return value[:6] + "*" * (len(value) - 8) + value[-2:] if len(value) > 8 else "*" * len(value)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=20, max_size=60))
def test_partial_masks_match_python(spark, values):
    assert evaluate(spark, values, privacy.partial_mask_email) == [_mask_email(v) for v in values]
    assert evaluate(spark, values, privacy.partial_mask_phone) == [_mask_phone(v) for v in values]
