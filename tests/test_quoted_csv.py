"""CSV files with line breaks in fields, cut between tasks at every kind of place."""

import csv
import os
import random

import pytest

from ledgerlens.sources.quoted_csv import read_quoted_csv


@pytest.mark.parametrize("piece_bytes", ["150", "100000"])
def test_quoted_line_breaks_survive_any_split(spark, scratch, piece_bytes):
    pick = random.Random(4)
    parts = ["a", "é", " ", ",", '"', '""', "\n", "\n\n", "x" * 50, "\r\n", "'"]
    rows = [[str(k), "".join(pick.choice(parts) for _ in range(pick.randrange(9))), pick.choice(["end", "two\nlines", ""])] for k in range(300)]
    rows.append(["300", "\n".join("long line" for _ in range(200)), "z"])  # longer than many pieces
    for name, some in (("a", rows[:120]), ("b", rows[120:])):
        with open(os.path.join(scratch, f"{name}.csv"), "w", newline="") as fh:
            csv.writer(fh, lineterminator="\n").writerows([["id", "Some, text", "end"], *some])
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, piece_bytes)
    try:
        table = read_quoted_csv(spark, scratch)
        assert table.columns == ["id", "Some, text", "end"]
        got = sorted((int(r[0]), r[1], r[2]) for r in table.collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert [(k, (t or "").replace("\r\n", "\n").strip(), e or "") for k, t, e in got] == [(int(k), t.replace("\r\n", "\n").strip(), e) for k, t, e in rows]
