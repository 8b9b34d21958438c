"""Export parsing against a plain character-by-character CSV reader."""

import pandas as pd
from tillroll.sources import exports

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def split_line(line: str) -> tuple[list[str], bool]:
    """Brute-force splitter: fields of one line and whether a quote was left open."""
    fields, cur, i, n = [], [], 0, len(line)
    at_start, in_quotes, quoted = True, False, False
    while i < n:
        ch = line[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and line[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                in_quotes = False
            else:
                cur.append(ch)
        elif ch == ",":
            fields.append("".join(cur))
            cur, at_start, quoted = [], True, False
            i += 1
            continue
        elif ch == '"' and at_start:
            in_quotes, quoted = True, True
        else:
            cur.append(ch)
        at_start = False
        i += 1
    fields.append("".join(cur))
    return fields, in_quotes


def brute_force(export: pd.DataFrame) -> tuple[list[tuple], list[tuple]]:
    landed, bad = [], []
    for r in export.itertuples(index=False):
        line = r.line[:-1] if r.line.endswith("\r") else r.line
        if line == "" or line == HEADER:
            continue
        fields, unclosed = split_line(line)
        vals = [f if f != "" else None for f in fields[:8]] + [None] * max(0, 8 - len(fields))
        landed.append((r.file_name, r.line_no, *vals))
        if unclosed:
            bad.append((r.file_name, r.line_no, len(fields), "unclosed_quote"))
        elif len(fields) != 8:
            bad.append((r.file_name, r.line_no, len(fields), "field_count"))
    return landed, bad


def test_parse_matches_brute_force(spark, odd):
    export = spark.read.parquet(f"{odd}/export_text.parquet")
    want_landed, want_bad = brute_force(export.toPandas())
    got = exports.parse_export(export).drop("ingest_date").collect()
    assert sorted(tuple(r) for r in got) == sorted(want_landed)
    bad = exports.malformed(export).select("file_name", "line_no", "fields", "reason").collect()
    assert sorted(tuple(r) for r in bad) == sorted(want_bad)


def test_made_up_edge_lines(spark):
    # Made-up export lines covering quoting, blanks and a joined header.
    lines = [
        'a,b,"c, d",e,f,g,h,i',
        '"x ""y"", z",2,,,,,,',
        'a,"unclosed, more',
        HEADER + "\r",
        "",
        "1,2,3,4,5,6,7,8\r",
        " sp ,x,,,,,,",
    ]
    df = spark.createDataFrame([("f.csv", i + 1, l, None) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string, ingest_date date")
    got = sorted(tuple(r) for r in exports.parse_export(df).drop("ingest_date").collect())
    want, _ = brute_force(df.toPandas())
    assert got == sorted(want)
    assert len(got) == 5
