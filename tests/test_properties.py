"""Column functions agree with plain-Python statements of the same rules on
generated text (white space, quotes, escapes, non-ASCII, broken JSON)."""

from __future__ import annotations

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nightledger.functions.text import (
    clean_string,
    flag_column_name,
    flag_name,
    is_json_string_array,
    parse_json_list,
)

ALPHABET = st.sampled_from(list(' \t\n\r\f\x0bab"\\,[]{}:u0Aé’&/-.\'()') + ["\\u2019", "null", "1"])
TEXT = st.lists(ALPHABET, max_size=30).map("".join)


def py_clean(s):
    if s is None:
        return None
    out = re.sub(r"[ \t\n\r\f]+", " ", s.strip(" "))
    return out or None


def py_json_list(s):
    """Strict RFC 8259: an array whose elements are all strings, else None."""
    if s is None:
        return None
    try:
        value = json.loads(s)
    except ValueError:
        return None
    if not isinstance(value, list) or not all(isinstance(x, str) for x in value):
        return None
    return value


def json_like():
    element = st.one_of(st.text(alphabet=st.sampled_from(list('ab "\\é’\t')), max_size=6).map(json.dumps),
                        st.just("1"), st.just("null"), st.just('"\\u2019"'), st.just('"bad\\x"'))
    ws = st.sampled_from(["", " ", "\n", "\t", "\r", "\f"])
    return st.builds(lambda a, items, b, tail: a + "[" + ",".join(items) + "]" + b + tail,
                     ws, st.lists(element, max_size=4), ws, st.sampled_from(["", "", "x", "]", ","]))


SETTINGS = settings(max_examples=60, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=20))
def test_clean_string_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(clean_string("s")).collect()]
    assert got == [py_clean(v) for v in values]


@SETTINGS
@given(values=st.lists(st.one_of(json_like(), TEXT), min_size=1, max_size=20))
def test_json_list_parsing_is_strict(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(is_json_string_array("s"), parse_json_list("s")).collect()
    for v, (valid, parsed) in zip(values, rows):
        want = py_json_list(v)
        assert valid == (want is not None), v
        assert parsed == want, v


@SETTINGS
@given(values=st.lists(TEXT, min_size=1, max_size=20))
def test_flag_column_name_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(flag_column_name("s")).collect()]
    assert got == [flag_name(v) for v in values]
