"""Written tables and CSV files are usable by later sessions and other programs."""

from __future__ import annotations

import csv
from pathlib import Path

from curbside.sources import storage


def test_csv_files_are_read_unchanged_by_other_programs(spark):
    rows = [(1, 'say "hi"', " spaced "), (2, "two\nlines, and a comma", None), (3, '{"a": "b\\\\c"}', "x")]
    table = spark.createDataFrame(rows, "id int, text string, other string").coalesce(1)
    path = storage.write_csv(table, "quotes")
    (file,) = Path(path.removeprefix("file:")).glob("part-*.csv")
    with file.open(newline="") as lines:
        assert list(csv.reader(lines)) == [["id", "text", "other"], *[[str(i), a, b or ""] for i, a, b in rows]]
    assert sorted(map(tuple, storage.read_csv(spark, path, table.schema).collect())) == rows


def test_a_published_table_is_replaced_and_found_by_name(spark):
    assert storage.latest_table(spark, "never_written") is None
    for last in (3, 5):
        storage.publish_table(spark.range(last), "numbers")
        assert storage.latest_table(spark.newSession(), "numbers").count() == last
