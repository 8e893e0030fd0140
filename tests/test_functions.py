from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courtline.functions import parsing, rally


def _one(spark, rows, schema, *exprs):
    return spark.createDataFrame(rows, schema).select(*exprs).collect()


def test_parse_int(spark):
    rows = [("7",), (" 12 ",), ("bad",), ("12a",), ("",), (None,), ("-3",), ("+4",), ("99999999999",)]
    got = [r[0] for r in _one(spark, rows, "x string", parsing.parse_int("x"))]
    assert got == [7, 12, None, None, None, None, -3, 4, None]


def test_parse_yyyymmdd(spark):
    rows = [("20220710",), ("20231345",), ("20230132",), ("2022071",), (" 20220710",), (None,), ("20240229",)]
    got = [r[0] for r in _one(spark, rows, "x string", parsing.parse_yyyymmdd("x"))]
    assert got == [dt.date(2022, 7, 10), None, None, None, None, None, dt.date(2024, 2, 29)]


def test_round_group(spark):
    rows = [("F",), ("SF",), ("Q",), ("QF",), ("sf",), (None,), ("Q1",)]
    got = [r[0] for r in _one(spark, rows, "x string", parsing.round_group("x"))]
    assert got == ["Late Round"] * 3 + ["Early Round"] * 4


def test_match_key_vector(spark):
    rows = [(dt.date(2022, 7, 10), "Wimbledon", "Djokovic", "Kyrgios")]
    got = _one(spark, rows, "d date, t string, a string, b string", parsing.match_key("d", "t", "a", "b"))[0][0]
    assert got == "ae458941cb9c9c748846da18f0c1deb2e65551f97efe10cf9065de4d49d0f4d4"


def test_safe_rate(spark):
    got = _one(spark, [(1, 4), (3, 0), (2, None)], "n long, d long", parsing.safe_rate("n", "d"))
    assert [r[0] for r in got] == [25.0, None, None]


def test_rally_tests_never_null(spark):
    rows = [("4+f2v1*", None), ("4+n", "5f2v1@"), ("6n", "4+b2k1*"), (None, None), ("4f1+b2z3#", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = df.select(
        rally.is_ace("a"),
        rally.sv_attempt_point("a", "b"),
        rally.sv_success_point("a", "b"),
        rally.is_approach("a"),
        rally.second_serve_error("b"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (True, True, True, True, False),
        (False, True, False, True, True),
        (False, True, True, False, False),
        (False, False, False, False, False),
        (False, False, False, True, False),
    ]


def test_break_point(spark):
    rows = [("0-40",), ("40-AD",), ("AD-40",), ("30-40",), (None,)]
    got = [r[0] for r in _one(spark, rows, "s string", rally.is_break_point("s"))]
    assert got == [True, True, False, True, False]


def test_first_serve_pattern_none_means_all(spark):
    got = _one(spark, [(None,), ("x",)], "a string", rally.first_serve_has("a", None))
    assert [r[0] for r in got] == [True, True]
    assert F is not None
