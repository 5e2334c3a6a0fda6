"""Quoted text is cut into the same records whatever blocks it is read in."""

import csv
import io
import random

import pytest
from pyspark.sql import types as T

from incident_analytics.sources.files import read_csv
from incident_analytics.sources.quoted_csv import quoted_records


@pytest.fixture
def small_blocks(spark):
    names = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def written(folder, name, rows, ending):
    """The text of each row as written to a file, with a blank line here and there."""
    texts = []
    with open(folder / name, "w", newline="", encoding="utf-8") as out:
        for i, row in enumerate(rows):
            line = io.StringIO(newline="")
            csv.writer(line, lineterminator="").writerow(row)
            texts.append(line.getvalue())
            out.write(texts[-1] + ending + ("\n" if i % 17 == 3 else ""))
    return texts


def test_records_equal_those_written(spark, small_blocks, tmp_path):
    draw = random.Random(2)
    # Made up for the test: text that looks like the end of a record.
    pieces = ["x", "", 'q"q', "l\nm", "\n\n\n", '"', "é,", "\r\n", '","']
    expected = []
    for name, size, ending in (("a.csv", 300, "\n"), ("b.csv", 200, "\r\n"), ("c.csv", 0, "\n")):
        rows = [["p", "q\nr", "s"]] + [[draw.choice(pieces) * draw.randrange(4) + str(i) for _ in range(3)] for i in range(size)]
        expected += written(tmp_path, name, rows, ending)
    found = quoted_records(spark, str(tmp_path)).collect()
    assert sorted(row.record for row in found) == sorted(expected)
    assert [row.record for row in found if row.is_first] == ['p,"q\nr",s'] * 3


def test_one_file_is_read_by_many_tasks(spark, small_blocks, tmp_path):
    rows = [["id", "note"]] + [[str(i), f'first "{i}"\nsecond, {i}' if i % 3 else ""] for i in range(500)]
    written(tmp_path, "notes.csv", rows, "\n")
    schema = T.StructType([T.StructField("note", T.StringType()), T.StructField("id", T.IntegerType())])
    found = read_csv(spark, str(tmp_path / "notes.csv"), schema, multiLine="true")
    assert {(row.id, row.note) for row in found.collect()} == {(int(i), note or None) for i, note in rows[1:]}
    assert spark.read.text(str(tmp_path / "notes.csv")).rdd.getNumPartitions() > 10
    one_task = spark.read.csv(str(tmp_path / "notes.csv"), header=True, escape='"', multiLine=True)
    assert sorted(map(tuple, found.select("id", "note").selectExpr("cast(id as string)", "note").collect())) == \
        sorted(map(tuple, one_task.collect()))
