import datetime as dt
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from spokeflow.functions.records import json_object, parse_delimited, typed_value
from spokeflow.sources import landing

SCHEMA = StructType(
    [
        StructField("s", StringType()),
        StructField("n", LongType()),
        StructField("x", DoubleType()),
        StructField("t", TimestampType()),
    ]
)


def _typed(spark, texts, kind):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    return [r[0] for r in df.select(typed_value(F.col("v"), kind)).collect()]


def test_integer_text(spark):
    got = _typed(spark, ["12", "+7", "-3", "12.5", " 4", "1e3", "9223372036854775808", "0012"], LongType())
    assert got == [12, 7, -3, None, None, None, None, 12]


def test_timestamp_text(spark):
    texts = [
        "2025-06-02 01:02:03 UTC",
        "2025-06-02 01:02:03.5 UTC",
        "2025-06-02 01:02:03.123456 UTC",
        "2025-06-02 01:02:03",
        "2025-02-30 01:02:03 UTC",
        "2025-06-02T01:02:03 UTC",
        "2025-06-02 25:02:03 UTC",
        "2025-06-02 01:02:03 UTC\n",
        "2025-06-02 24:00:00 UTC",
        "2025-06-02 01:02:03.1234567 UTC",
        " 2025-06-02 01:02:03 UTC",
        "",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(F.date_format(typed_value(F.col("v"), TimestampType()), "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()]
    assert got == [
        "2025-06-02 01:02:03.000000",
        "2025-06-02 01:02:03.500000",
        "2025-06-02 01:02:03.123456",
        *[None] * 10,
    ]


def test_field_count_and_reasons(spark):
    lines = ['a,1,2.5,2025-06-02 00:00:00 UTC', 'a,1,2.5', 'a,1,2.5,,extra', 'a,x,2.5,', '"a,b",,,', ',1,,']
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    typed, reason = parse_delimited(F.col("v"), SCHEMA, required=("s",))
    rows = df.select(*typed, reason.alias("reason")).collect()
    assert rows[0].reason is None and rows[0].n == 1
    assert "4 fields" in rows[1].reason and "4 fields" in rows[2].reason
    assert rows[3].reason.startswith("n:")
    assert rows[4].reason is None and rows[4].s == "a,b" and rows[4].n is None
    assert rows[5].reason.startswith("s:")


# Text without line breaks or NUL (the loader is line-based and uses NUL
# internally to tell NULL from ''); made-up values for the property test.
FIELD_TEXT = st.one_of(
    st.none(),
    st.just(""),
    st.text(alphabet=st.characters(blacklist_characters="\n\r\x00", blacklist_categories=("Cs",)), max_size=12),
    st.sampled_from(['"', '""', ",", ' a ', '"x,y"', "é", "\\N"]),
)
ROW = st.tuples(
    FIELD_TEXT,
    st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1)),
    st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False)),
    st.one_of(
        st.none(),
        st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
            lambda d: d.replace(tzinfo=dt.timezone.utc)
        ),
    ),
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=60))
def test_export_then_strict_load_is_exact(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    landing.export_csv(df, out)
    back = landing.read_csv_export(spark, out, SCHEMA)
    assert sorted(map(tuple, back.collect()), key=_key) == sorted(map(tuple, df.collect()), key=_key)


def test_reading_an_export_checks_each_value_in_one_place(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    landing.export_csv(spark.createDataFrame([("a", 1, 0.5, None)], SCHEMA), out)
    back = landing.read_csv_export(spark, out, SCHEMA)
    plan = back._jdf.queryExecution().optimizedPlan().toString()
    # Once in the filter that finds bad records and once in the typed column.
    assert [plan.count(f"RLIKE({name}#") for name in "nxt"] == [2, 2, 2]
    # A record with a bad number, made up for the test.
    with open(f"{out}/bad.csv", "w") as f:
        f.write("b,1,2.5d,\n")
    with pytest.raises(Exception, match="does not match the schema: x: not a double after b"):
        landing.read_csv_export(spark, out, SCHEMA).select("s").collect()


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def test_empty_lines_and_odd_numbers_are_bad_csv(spark):
    schema = StructType.fromDDL("a string, x double")
    lines = ["", "\r", "k,1.5d", "k,0x1p3", "k, 1.5", "k,1.5E-3", "k,-Infinity", "k,", ","]
    typed, reason = parse_delimited(F.col("line"), schema)
    found = spark.createDataFrame([(line,) for line in lines], "line string").select("line", reason.alias("reason"))
    assert {r.line for r in found.collect() if r.reason is None} == {"k,1.5E-3", "k,-Infinity", "k,", ","}


def test_text_after_a_json_object_is_bad(spark):
    # malformed lines made up for the test
    lines = ['{"a": 1}', ' {"a": 1} ', '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}', '{"a": 1}]', "[1]", "", '{"a": 1}, "line end"']
    _, good = json_object(F.col("line"))
    found = spark.createDataFrame([(line,) for line in lines], "line string").select("line", good.alias("good"))
    assert {r.line for r in found.collect() if r.good} == set(lines[:2])
