"""Text forms and token bags against cases traced by hand from the cleaning rules."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from threadmood.functions import text

CASES = [
    ["hello, it's me ", "hello , it's me", "hello it's me", "it's_me", ""],
    ["The Quick\tbrown\nFOX", "the quick brown fox", "the quick brown fox",
     "the_quick quick_brown brown_fox", "the_quick_brown quick_brown_fox"],
    ["one two three. four five", "one two three . four five", "one two three four five",
     "one_two two_three four_five", "one_two_three"],
    ["see [the docs](https://a.io/x) now", "see the docs now", "see the docs now",
     "see_the the_docs docs_now", "see_the_docs the_docs_now"],
    ["[a](http://x.io) and [b](http://y.io) end", "a and b end", "a and b end",
     "a_and and_b b_end", "a_and_b and_b_end"],
    ["[a](http://x.io) keep (this) end", "a end", "a end", "a_end", ""],
    ["go https://a.io/x, then stop", "go then stop", "go then stop", "go_then then_stop", "go_then_stop"],
    ["awww.nice dog", "a dog", "a dog", "a_dog", ""],
    ["a\\b c", "ab c", "ab c", "ab_c", ""],
    ["wait...what?!", "wait...what ? !", "wait...what", "", ""],
    ["U.S. policy", "u.s . policy", "u.s policy", "", ""],
    ["$5 is 10% (of $50.00)", "5 is 10 of 50.00", "5 is 10 of 50.00",
     "5_is is_10 10_of of_50.00", "5_is_10 is_10_of 10_of_50.00"],
    ["well - ok", "well ok", "well ok", "well_ok", ""],
    ["café naïve été", "caf naïve t", "caf naïve t", "caf_naïve naïve_t", "caf_naïve_t"],
    ["ab\r\ncd", "ab cd", "ab cd", "ab_cd", ""],
    ["&gt; quoted", "gt ; quoted", "gt quoted", "", ""],
    ["[deleted]", "deleted", "deleted", "", ""],
    ["?!", "? !", "", "", ""],
    ["", "", "", "", ""],
    [None, "", "", "", ""],
    ["a b", "a b", "a b", "a_b", ""],
    ["line break here", "line break here", "line break here", "line_break break_here", "line_break_here"],
]


@pytest.fixture(scope="module")
def forms(spark):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("body", T.StringType())])
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], schema)
    rows = text.with_text_forms(df).orderBy("i").collect()
    return {r["i"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_text_forms_match_traced_cases(forms, i):
    row = forms[i]
    assert [row[c] for c in text.TEXT_FORMS] == CASES[i][1:]


def test_token_bag_order(spark):
    df = spark.createDataFrame([("hello, it's me ",), (None,), ("",), ("?!",)], "body string")
    bags = [r["tokens"] for r in text.with_token_bag(df).collect()]
    assert bags[0] == ["hello", ",", "it's", "me", "hello", "it's", "me", "it's_me"]
    assert bags[1] == []
    assert bags[2] == []
    assert bags[3] == ["?", "!"]


def test_no_python_udf_in_text_plan(spark):
    df = spark.createDataFrame([("a b",)], "body string")
    plan = text.with_token_bag(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
