import pytest
from pyspark.sql import functions as F

from kestrel.functions.ipv4 import ipv4_fold, ipv4_to_number, subnet24
from kestrel.functions.payload import is_canonical_bigint, parse_int32
from kestrel.functions.text import jvm_concat, words


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_words_split_on_space_only(spark):
    values = ["hello world", "a  b ", " a", "", " ", None, "tab\there nbsp x", "Pe pe pe,"]
    got = [r[0] for r in one_col(spark, values).select(words("v")).collect()]
    assert got == [["hello", "world"], ["a", "b"], ["a"], [], [], [], ["tab\there", "nbsp x"],
                   ["Pe", "pe", "pe,"]]


def test_words_jvm_split_rule(spark):
    values = ["a  b ", " a", "", " ", "a b"]
    got = [r[0] for r in one_col(spark, values).select(words("v", drop_empty=False)).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a", "b"]]


# Made-up addresses, many deliberately malformed, for the test.
STRICT = {
    "127.0.0.1": 2130706433, "255.255.255.255": 4294967295, "010.001.002.003": 167838211,
    "0.0.0.0": 0, "1.2.3": None, "1.2.3.256": None, "1.2.3.4.5": None, "1.2.3.4.": None,
    "a.b": None, " 1.2.3.4": None, "": None, "::1": None, "1.2.3.4\n": None, "+1.2.3.4": None,
    "1..2.3": None, "1234.1.1.1": None, None: None,
}


def test_ipv4_strict(spark):
    df = one_col(spark, list(STRICT)).select("v", ipv4_to_number("v").alias("n"))
    assert {r.v: r.n for r in df.collect()} == STRICT


# Made-up addresses for the plain fold, malformed ones included.
FOLD = {
    "127.0.0.1": 2130706433, "1.2.3": 66051, "1.2.3.256": 16909056, "1.2.3.4.5": 4328719365,
    "1.2.3.4.": 16909060, "a.b": None, " 1.2.3.4": None, "": None, None: None, "1..2": None,
    "255.255.255.255": 4294967295, "+1.2": 258, "...": 0,
}


def test_ipv4_fold_matches_plain_fold(spark):
    df = one_col(spark, list(FOLD)).select("v", ipv4_fold("v").alias("n"))
    assert {r.v: r.n for r in df.collect()} == FOLD


def test_ipv4_fold_wraps_in_64_bits(spark):
    # Nine parts of 255 shift past 64 bits; the fold keeps two's complement.
    text = ".".join(["255"] * 9)
    expected = 0
    for _ in range(9):
        expected = ((expected << 8) | 255) & 0xFFFFFFFFFFFFFFFF
    expected -= 1 << 64 if expected >= 1 << 63 else 0
    assert one_col(spark, [text]).select(ipv4_fold("v")).first()[0] == expected


def test_subnet(spark):
    df = spark.createDataFrame([(2130706433,), (4294967295,)], "n bigint")
    assert [r[0] for r in df.select(subnet24("n")).collect()] == [2130706432, 4294967040]


# Made-up order payloads, many deliberately corrupted, for the test.
PAYLOADS = {
    "12": 12, " 12 ": 12, "12\n": 12, "+4": 4, "-3": -3, "007": 7, "2147483647": 2147483647,
    "-2147483648": -2147483648, "2147483648": None, "x": None, "": None, "1.5": None,
    "１２": None, "0x1F": None, "NaN": None, "--3": None, "12a": None, None: None,
    "\t\r 5 \x00": 5, " 5": None,
}


def test_parse_int32(spark):
    df = one_col(spark, list(PAYLOADS)).select("v", parse_int32("v").alias("n"))
    assert {r.v: r.n for r in df.collect()} == PAYLOADS


def test_canonical_bigint(spark):
    cases = {"1": True, "0": True, "007": False, " 7": False, "+7": False, "-7": False, "c-7": False,
             "99999999999999999999": False, None: None}
    df = one_col(spark, list(cases)).select("v", is_canonical_bigint("v").alias("ok"))
    got = {r.v: r.ok for r in df.collect()}
    assert {k: bool(v) for k, v in got.items() if k is not None} == {k: v for k, v in cases.items() if k is not None}


def test_jvm_concat(spark):
    df = spark.createDataFrame([("a",), (None,)], "v string")
    assert [r[0] for r in df.select(jvm_concat("v", F.lit("--"))).collect()] == ["a--", "null--"]


# Made-up JSON user lines, including broken ones, for the test.
USER_LINES = [
    ('{"name":"Ari","age":10}', "accepted", 10, "Ari"),
    ('{"age":34,"name":"b"}', "accepted", 34, "b"),
    ('{"name":"c","age":"47"}', "rejected", None, None),
    ('{"name":"d","age":30.0}', "rejected", None, None),
    ('[{"name":"e","age":1}]', "rejected", None, None),
    ('{"name":"f","age":17', "rejected", None, None),
    ('name=x;age=1', "rejected", None, None),
    ('{"Name":"g","age":2}', "accepted", 2, None),
    ('{"name":null,"age":null}', "accepted", None, None),
    ('{"age":5}', "accepted", 5, None),
    ('{"name":123,"age":1}', "rejected", None, None),
    ('{"name":"h","age":99999999999999999999}', "rejected", None, None),
    ('{"name":"i","age":-42}', "accepted", -42, "i"),
    ('{"name":"j","age":9223372036854775807}', "accepted", 9223372036854775807, "j"),
    ('{"name":"k","age":1,"tags":["a"],"address":{"city":"x"}}', "accepted", 1, "k"),
    ('{"name":"\\u00c9lo \\"q\\"","age":3}', "accepted", 3, 'Élo "q"'),
    ('{"name":{"x":1},"age":1}', "rejected", None, None),
    ('{"name":"n","age":1e2}', "rejected", None, None),
    ('"just text"', "rejected", None, None),
    ("", "blank", None, None),
    ("   ", "blank", None, None),
    ("\t", "blank", None, None),
]
