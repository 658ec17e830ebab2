"""Test column functions on fixed inputs and against Python references on generated inputs.

The malformed strings and numbers are synthetic.
"""

import csv
import math
import random
import re
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rxlake.functions.arrays import count_below
from rxlake.functions.drugs import is_brand, is_generic, is_vaccine
from rxlake.functions.money import sum_dollars
from rxlake.functions.numbers import (
    ceil_share,
    correlation,
    parse_double,
    parse_doubles,
    parse_long,
    ratio,
)
from rxlake.functions.text import clean_texts
from rxlake.sources.literals import create_local_dataframe

few_large_examples = settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate(spark, inputs, column, schema="value string"):
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema).select(column).collect()
    ]


def batches_of(strategy):
    return st.lists(strategy, min_size=200, max_size=200)


def test_numeric_parsing_is_lenient(spark):
    cases = {
        "1,234": (1234.0, 1234),
        " 15.0 ": (15.0, 15),
        "\t007\n": (7.0, 7),
        "12.7": (12.7, 12),
        "-12.7": (-12.7, -12),
        "+20": (20.0, 20),
        "1250E-2": (12.5, 12),
        "5000000000": (5e9, 5_000_000_000),
        "9007199254740993": (2.0**53, 2**53),
        "-9223372036854775808": (-(2.0**63), -(2**63)),
        "9223372036854775808": (2.0**63, None),
        "1e30": (1e30, None),
    }
    parsed = F.struct(parse_double(F.col("value")), parse_long(F.col("value")))
    assert [tuple(row) for row in evaluate(spark, cases, parsed)] == list(
        cases.values()
    )


@pytest.mark.parametrize("parse", [parse_double, parse_long])
def test_invalid_numbers_parse_to_null(spark, parse):
    invalid = [None, "", " ", ".", "abc", "$5", "<11", "NaN", "Infinity", "1e400"]
    invalid += ["12d", "0x1p4", "１２"]
    assert evaluate(spark, invalid, parse(F.col("value"))) == [None] * len(invalid)


@few_large_examples
@given(batches_of(st.text("0123456789.,eE+- \t", max_size=7)))
def test_parse_double_matches_python_float(spark, texts):
    def reference_parse(text):
        try:
            number = float(text.replace(",", ""))
        except ValueError:
            return None
        return number if math.isfinite(number) else None

    assert evaluate(spark, texts, parse_double(F.col("value"))) == list(
        map(reference_parse, texts)
    )


def test_parse_doubles_parses_columns_independently(spark):
    texts = [
        None,
        "",
        ".",
        "7.",
        ".5",
        "1.2.3",
        "12",
        "9" * 300,
        "9" * 400,
        "1,2",
        "12d",
        "NaN",
    ]
    expected = dict(zip(texts, evaluate(spark, texts, parse_double(F.col("value")))))
    pairs = list(product(texts, repeat=2))
    results = evaluate(spark, pairs, parse_doubles(["a", "b"]), "a string, b string")
    assert results == [[expected[a], expected[b]] for a, b in pairs]


@few_large_examples
@given(
    batches_of(
        st.tuples(*[st.none() | st.text("aaaÉ. \t\n\v\f\r\u00a0", max_size=4)] * 2)
    )
)
def test_clean_texts_cleans_columns_independently(spark, pairs):
    def reference_clean(text):
        return text and re.sub(r"\s+", " ", text.strip(" "), flags=re.ASCII) or None

    results = evaluate(spark, pairs, clean_texts(["a", "b"]), "a string, b string")
    assert [tuple(row) for row in results] == [
        tuple(map(reference_clean, pair)) for pair in pairs
    ]


def test_ratio_requires_positive_denominator(spark):
    pairs = [(1.0, 4.0), (1.0, 0.0), (1.0, -2.0), (1.0, None), (None, 2.0)]
    assert evaluate(spark, pairs, ratio("a", "b"), "a double, b double") == [
        0.25,
        *[None] * 4,
    ]


def test_ceil_share_uses_exact_arithmetic(spark):
    share = ceil_share("n", Fraction(7, 100))
    assert evaluate(spark, [0, 1, 100, 101, 10**17], share, "n long") == [
        0,
        1,
        7,
        8,
        7 * 10**15,
    ]


def test_correlation_with_constant_is_null(spark):
    assert evaluate(
        spark, [(1, 5), (2, 5)], correlation("x", "y"), "x long, y long"
    ) == [None]


def test_sum_dollars_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    cents = [rng.randrange(10 ** rng.randint(1, 10)) for _ in range(5000)]
    df = create_local_dataframe(
        spark, [[amount / 100] for amount in cents], "cost double"
    )
    sums = {df.repartition(n).agg(sum_dollars("cost")).first()[0] for n in (1, 3, 7)}
    assert sums == {sum(cents) / 100}


@pytest.mark.parametrize(
    "costs, total", [([1.005], 1.01), ([0.1, 0.2], 0.3), ([None], 0), ([], 0)]
)
def test_sum_dollars_rounds_half_up(spark, costs, total):
    assert evaluate(spark, costs, sum_dollars("cost"), "cost double") == [total]


def test_is_vaccine_matches_whole_words_and_substrings(spark):
    vaccines = [
        "FLU VAC/ADJ",
        "VACC",
        "A,VACINE",
        "MUMPS VACCINE/PF",
        "TET TOX,ADULT",
        "(TOXOID)",
    ]
    vaccines += ["TET-TOXOIDS", "RSVANTIGENS", "ZOSTER GE/AS01B/PF"]
    non_vaccines = [
        "VAC2",
        "X_TOX",
        "AVACOPAN",
        "BOTULINUMTOXINA",
        "ÉVAC",
        "VACCINES",
        "TOXIN",
        "AS02",
    ]
    flags = evaluate(
        spark, vaccines + non_vaccines, is_vaccine(), "generic_name string"
    )
    assert flags == [True] * len(vaccines) + [False] * len(non_vaccines)


def test_is_brand_excludes_generics_and_vaccines(spark):
    drugs = [("A", "A"), ("B", "A"), ("B", "A VAC"), ("A VAC", "A VAC"), ("B VAC", "A")]
    flags = F.array(is_generic(), is_brand())
    assert evaluate(spark, drugs, flags, "brand_name string, generic_name string") == [
        [True, False],
        [False, True],
        [False, False],
        [True, False],
        [False, True],
    ]


def test_count_below_matches_linear_scan(spark):
    edges = [1, 1, 3, 3, 3, 8]
    values = list(range(10))
    counts = evaluate(spark, values, count_below(F.lit(edges), F.col("n"), 9), "n int")
    assert counts == [sum(edge < value for edge in edges) for value in values]
