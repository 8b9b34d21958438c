"""Product names over time, and CSV files landed by path. All lines here are made up for the test."""

import datetime as dt

from tillroll.operators import sales
from tillroll.sources import exports
from tillroll.sources.tables import LANDED_SCHEMA


def test_versions_of_a_product_follow_each_other(spark):
    names = [(1, "Red mug"), (1, "RED  MUG "), (1, "blue mug"), (3, "red mug"), (5, "Blue mug"), (6, None), (8, "RED MUG")]
    rows = [("A", name, dt.datetime(2023, 3, day, 12)) for day, name in names]
    history = spark.createDataFrame(rows, "StockCode string, Description string, InvoiceDate timestamp")
    day = lambda d: dt.date(2023, 3, d)
    assert sorted(map(tuple, sales.product_dimension(history).collect())) == [
        ("A", 1, "RED MUG", day(1), day(4), False),
        ("A", 2, "BLUE MUG", day(5), day(7), False),
        ("A", 3, "RED MUG", day(8), None, True),
    ]


def test_inferred_types_leave_text_unchanged(spark, tmp_path):
    rows = [("1", "A", " mug ", "2", "3/1/2023 9:30", "2.50", "17", "France"), ("2", "B", 'a "b", c\\', "-3", "n/a", "4", None, " ")]
    lines = spark.createDataFrame([(*r, dt.date(2023, 3, 1)) for r in rows], LANDED_SCHEMA)
    exports.write_csv_files(lines, str(tmp_path / "csv"))
    found = exports.read_csv_files(spark, str(tmp_path / "csv"), infer_types=True)
    assert sorted(map(tuple, found.collect())) == [
        (1, "A", " mug ", 2, "3/1/2023 9:30", 2.5, 17, "France", dt.date(2023, 3, 1)),
        (2, "B", 'a "b", c\\', -3, "n/a", 4.0, None, " ", dt.date(2023, 3, 1)),
    ]
    assert sorted(exports.read_csv_files(spark, str(tmp_path / "csv")).collect()) == sorted(lines.collect())
