"""Differential tests: Spark expressions against Python's str.strip and str.title."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vigilake.functions.text import strip_space, title_case

SPACES = " \t\n\r\x0b\x0c\xa0  　\x1c\x1f\x85 "
LETTERS = string.ascii_letters + "áàâãéêíóôõúçÁÀÂÃÉÊÍÓÔÕÚÇ"
PUNCT = "-'. ()/0123456789"


def _run(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=SPACES + LETTERS + PUNCT, max_size=20), min_size=1, max_size=40))
def test_strip_matches_python(spark, values):
    assert _run(spark, values, strip_space) == [v.strip() for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=LETTERS + PUNCT, max_size=25), min_size=1, max_size=40))
def test_title_matches_python(spark, values):
    assert _run(spark, values, title_case) == [v.title() for v in values]


def test_known_names(spark):
    names = [" SANTA BÁRBARA D'OESTE ", "EMBU-GUAÇU", "OLHO-D'ÁGUA DO BORGES", None]
    got = _run(spark, names, lambda c: title_case(strip_space(c)))
    assert got == ["Santa Bárbara D'Oeste", "Embu-Guaçu", "Olho-D'Água Do Borges", None]


def test_title_twice_changes_nothing(spark):
    names = ["são joão del-rei", "MOGI-MIRIM", "x'y"]
    once = _run(spark, names, title_case)
    assert _run(spark, once, title_case) == once
