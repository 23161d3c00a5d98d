"""Records and codes that are almost valid."""

from pyspark.sql import functions as F

from chatlens.operators.dictionary import valid_codes
from chatlens.session import use_utc
from chatlens.sources.chat import classify_records

# Made-up chat record.
GOOD = '{"channel": "#a", "username": "u", "message": "hi", "time": "2026-03-14 18:00:00"}'


def test_exactly_one_object_is_valid(spark):
    use_utc(spark)
    repeated = GOOD.replace('"username": "u"', '"username": "u", "username": "v"')
    values = [GOOD, GOOD + " junk", GOOD + GOOD, GOOD + "," + GOOD, "[" + GOOD + "]", "", repeated]
    rows = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                                 "topic_partition INT, topic_offset BIGINT, received_at TIMESTAMP, value STRING")
    got = {r["topic_offset"]: (r["reason"], r["username"]) for r in classify_records(rows).collect()}
    assert got[0] == (None, "u") and got[6] == (None, "v")
    assert {got[i][0] for i in range(1, 6)} == {"not_json"}


def test_codes_end_where_the_text_ends(spark):
    codes = ["abc", "abc\n", "abc ", "a b", ""]
    rows = spark.createDataFrame([(str(i), c) for i, c in enumerate(codes)], "emote_id STRING, code STRING")
    assert [r["code"] for r in valid_codes(rows).select(F.col("code")).collect()] == ["abc"]
