from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.fingerprint import fingerprint, hash_text, number_text
from tidemark.functions.names import clean_name, display_name

JOB_SCHEMA = T.StructType(
    [
        T.StructField("fk_1", T.LongType()),
        T.StructField("fk_2", T.LongType()),
        T.StructField("attr_1", T.DecimalType(18, 2)),
        T.StructField("attr_2", T.StringType()),
        T.StructField("attr_3", T.TimestampNTZType()),
        T.StructField("attr_4", T.BinaryType()),
        T.StructField("attr_5", T.StringType()),
    ]
)
ATTRS = [f.name for f in JOB_SCHEMA.fields]


def test_key_digest(spark):
    df = spark.createDataFrame([(10001,)], "job_id bigint")
    row = df.select(fingerprint(hash_text(df, ["job_id"])).alias("h")).first()
    assert row.h == "D89F3A35931C386956C1A402A8E09941"


def test_attribute_text_and_digest(spark):
    rows = [
        (20001, None, Decimal("1000.50"), "ABC", datetime(2024, 3, 5, 17, 4, 9, 250000), bytes(range(16)), "xyz"),
        (None, None, None, "ABC", None, None, None),
    ]
    df = spark.createDataFrame(rows, JOB_SCHEMA)
    out = df.select(hash_text(df, ATTRS).alias("t"), fingerprint(hash_text(df, ATTRS)).alias("h")).collect()
    assert out[0].t == "20001^^1000.5^ABC^2024-Mar-05-17:04:09^000102030405060708090A0B0C0D0E0F^xyz"
    assert out[0].h == "F73D2C46881A3E12E1E2F4C43A1BDE78"
    assert out[1].t == "^^^ABC^^^"
    assert out[1].h == "36337E70BA459C6616992F3BEE0996CA"


@pytest.mark.parametrize(
    "value,text",
    [("100.00", "100"), ("12.30", "12.3"), ("0.50", ".5"), ("-0.50", "-.5"), ("0.00", "0"), ("-12.00", "-12"), ("10.05", "10.05")],
)
def test_number_text(spark, value, text):
    df = spark.createDataFrame([(Decimal(value),)], "v decimal(18,2)")
    assert df.select(number_text(F.col("v")).alias("t")).first().t == text


def test_whole_decimal_keeps_its_zeros(spark):
    df = spark.createDataFrame([(Decimal("100"),)], "v decimal(10,0)")
    assert df.select(number_text(F.col("v")).alias("t")).first().t == "100"


def test_separator_and_null_ambiguity(spark):
    df = spark.createDataFrame([("a^b", "c"), ("a", "b^c"), (None, "x"), ("", "x")], "a string, b string")
    texts = [r.t for r in df.select(hash_text(df, ["a", "b"]).alias("t")).collect()]
    assert texts[0] == texts[1]
    assert texts[2] == texts[3]


def test_doubles_are_refused(spark):
    df = spark.createDataFrame([(1.5,)], "v double")
    with pytest.raises(TypeError):
        hash_text(df, ["v"])


def test_numeric_fingerprint_is_signed_64_bit_and_stable(spark):
    df = spark.createDataFrame([("1^2^x",), ("1^2^x",), ("1^2^y",)], "t string")
    h = [r.h for r in df.select(fingerprint(F.col("t"), "xxhash64").alias("h")).collect()]
    assert h[0] == h[1] != h[2]
    assert all(-(2**63) <= v < 2**63 for v in h)


NAMES = [
    ("Stone", "Kim", "lee", "Stone", "Stone, Kim L."),
    ("O&#39;Neil", "Sam", None, "ONeil", "ONeil, Sam"),
    ("Lee; Jr", "Sam", None, "Lee; Jr", "Lee; Jr, Sam"),
    ("Lee; Jr", "Ren&#233;e", None, "Lee; Jr", "Lee Jr, Rene"),
    ("A&#x27;B", "Sam", None, "A&#xB", "A&#xB, Sam"),
    (None, "Sam", None, None, ", Sam"),
    ("Vel&#", "Sam", "", "Vel&#", "Vel&#, Sam"),
    ("&#39;", "Sam", None, None, ", Sam"),
]


@pytest.mark.parametrize("last,first,middle,cleaned,display", NAMES)
def test_names(spark, last, first, middle, cleaned, display):
    df = spark.createDataFrame([(last, first, middle)], "last string, first string, middle string")
    row = df.select(
        clean_name(F.col("last")).alias("c"),
        display_name(F.col("last"), F.col("first"), F.col("middle")).alias("d"),
    ).first()
    assert row.c == cleaned
    assert row.d == display


def test_names_are_cut_to_100_characters(spark):
    long = "é" * 150
    df = spark.createDataFrame([(long,)], "n string")
    assert df.select(clean_name(F.col("n")).alias("c")).first().c == "é" * 100
