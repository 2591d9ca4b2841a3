"""Raw text coercion rules."""

from __future__ import annotations

import datetime as dt

import pytest

from hydrant.functions import values


@pytest.mark.parametrize(
    "raw, spark_type, expected",
    [
        ("", "int", None),
        ("NULL", "int", None),
        ("abc", "int", None),
        (" 4", "int", 4),
        ("+7", "int", 7),
        ("-12", "smallint", -12),
        ("1.0", "int", None),
        ("one", "int", None),
        ("40000", "smallint", None),
        ("141,39", "double", None),
        ("141.39", "double", 141.39),
        ("1e3", "double", 1000.0),
        ("NaN", "double", None),
        ("yes", "boolean", True),
        ("T", "boolean", True),
        ("FALSE", "boolean", False),
        ("on", "boolean", None),
        ("2017/01/04", "timestamp_ntz", dt.datetime(2017, 1, 4)),
        ("1993-10-14 08:30:15.123456", "timestamp_ntz", dt.datetime(1993, 10, 14, 8, 30, 15)),
        ("14/10/1993", "timestamp_ntz", None),
        ("2023-02-30", "timestamp_ntz", None),
        ("unknown", "timestamp_ntz", None),
        ("O'Brien", "string", "O'Brien"),
        ("NULL", "string", None),
    ],
)
def test_convert(spark, raw, spark_type, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    got = df.select(values.convert("v", spark_type).alias("c")).first().c
    assert got == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("POINT (1.5 2)", (1.5, 2.0)),
        ("point z (1 2 3)", (1.0, 2.0)),
        ("  POINT(401933.174   4500799.074)  ", (401933.174, 4500799.074)),
        ("POINT EMPTY", None),
        ("POINT Z (1 2)", None),
        ("LINESTRING (0 0, 1 1)", None),
        ("POINT (1 2", None),
        ("", None),
        (None, None),
    ],
)
def test_wkt_point(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    got = df.select(values.to_point("v").alias("p")).first().p
    assert (None if got is None else (got.x, got.y)) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("LINESTRING (0 0, 1.5 2)", [(0.0, 0.0), (1.5, 2.0)]),
        ("linestring z (0 0 9, 1 1 9)", [(0.0, 0.0), (1.0, 1.0)]),
        ("LINESTRING (0 0, oops)", None),
        ("LINESTRING EMPTY", None),
        ("POINT (1 2)", None),
    ],
)
def test_wkt_line(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    got = df.select(values.to_line("v").alias("g")).first().g
    assert (None if got is None else [(p.x, p.y) for p in got]) == expected


def test_feature_loads_refuse_drainage_projects():
    from hydrant.operators import load

    with pytest.raises(NotImplementedError):
        load.require_supply_project("UD")
    load.require_supply_project("WS")
