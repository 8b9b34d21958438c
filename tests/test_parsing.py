"""Invoice times in both layouts, whatever the session's time zone; all texts are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_invoice_time

CASES = {
    "3/12/2023 2:30": dt.datetime(2023, 3, 12, 2, 30),
    "03/12/2023 02:30": dt.datetime(2023, 3, 12, 2, 30),
    "2023-03-12 02:30:15": dt.datetime(2023, 3, 12, 2, 30, 15),
    "2/29/2024 0:00": dt.datetime(2024, 2, 29),
    "2/29/2023 0:00": None,
    "13/1/2023 1:00": None,
    "1/1/23 1:00": None,
    "1/1/2023 24:00": None,
    "1/1/2023 1:00\n": None,
    " 1/1/2023 1:00": None,
    "2023-01-01 00:00:60": None,
    "0000-01-01 00:00:00": None,
    "": None,
}


def test_times(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = F.unix_seconds(parse_invoice_time("text")).alias("seconds")
        rows = spark.createDataFrame([(t,) for t in [*CASES, None]], "text string").select("text", seconds).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = {t: v and int(v.replace(tzinfo=dt.timezone.utc).timestamp()) for t, v in CASES.items()} | {None: None}
    assert {r["text"]: r["seconds"] for r in rows} == want
