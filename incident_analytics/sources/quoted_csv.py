"""Splitting quoted comma-separated text into records in parallel.

A quoted field may hold line breaks, so a reader that starts in the middle of a
file can't tell whether a line begins a record.  A first pass counts the quotes
of each block of a file; an odd number before a block means that it begins
inside a quoted field.  With that known, every block is cut into records by a
task of its own.  Only records that a block's end cuts are put together
afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _blocks(lines: DataFrame) -> DataFrame:
    """Per block of a file: whether it begins and ends inside a quoted field."""
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.groupBy("file", "block").agg((F.sum(quotes) % 2).alias("odd")).withColumn(
        "inside", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1)
    return counted.select("file", "block", "inside", (F.col("inside") != (F.col("odd") == 1)).alias("cut"))


def quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """``record, is_first``: the text of every record of the files at ``path``,
    and whether it is the first of its file.  Quotes in fields are doubled.

    The blocks are those in which Spark reads text (``maxPartitionBytes``).
    One short row per block is broadcast.  Blank lines between records are no
    records; a quoted field that is never closed ends with its file.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    blocks = _blocks(lines).persist()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file", "block", "place", "whole", "begins", "record"]
        key, inside, place, held = None, False, 0, None

        def rows(key, records, first_place, whole, begins=True) -> pa.RecordBatch:
            size = len(records)
            return pa.RecordBatch.from_arrays([
                pa.array([key[0]] * size, pa.string()), pa.array([key[1]] * size, pa.int64()),
                pa.array(np.arange(first_place, first_place + size)), pa.array([whole] * size, pa.bool_()),
                pa.array([begins] * size, pa.bool_()), records.cast(pa.string())], names)

        def rest() -> Iterator[pa.RecordBatch]:
            # What a block ends with; at its first place it may go on from the block before.
            if held is not None:
                begins = place > 0 or not key[2]
                yield rows(key, pa.array([held]), place, begins and not inside, begins)

        for batch in batches:
            starts = [0, *(np.flatnonzero(
                (np.diff(batch["block"].to_numpy()) != 0)
                | (pc.not_equal(batch["file"][1:], batch["file"][:-1]).to_numpy(zero_copy_only=False))) + 1).tolist(),
                len(batch)] if len(batch) else [0]
            for a, b in zip(starts, starts[1:]):
                part = batch.slice(a, b - a)
                found = tuple(part[name][0].as_py() for name in ("file", "block", "inside"))
                if found != key:
                    yield from rest()
                    key, inside, place, held = found, found[2], 0, None
                odd = pc.count_substring(part["value"], '"').to_numpy() % 2
                after = (np.cumsum(odd) + inside) % 2 == 1
                # A line begins a record unless a quoted field is open before it.
                begin = np.flatnonzero(~np.concatenate([[inside], after[:-1]]))
                joined = pc.binary_join(pa.ListArray.from_arrays(
                    np.concatenate([[0], begin[begin > 0], [len(part)]]).astype(np.int32), part["value"]), "\n")
                if len(begin) and begin[0] == 0 and held is not None:
                    joined = pa.concat_arrays([pa.array([held]), joined])
                elif held is not None:
                    joined = pa.concat_arrays([pa.array([held + "\n" + joined[0].as_py()]), joined[1:]])
                inside = bool(after[-1])
                done, held = joined[:-1], joined[-1].as_py()
                if len(done) and place == 0 and key[2]:
                    yield rows(key, done[:1], 0, False, False)
                    done, place = done[1:], 1
                if len(done):
                    yield rows(key, done, place, True)
                    place += len(done)
        yield from rest()

    pieces = lines.join(F.broadcast(blocks), ["file", "block"]).select(
        "file", "block", "inside", "value").mapInArrow(
        cut, "file string, block long, place long, whole boolean, begins boolean, record string")
    first = (F.col("block") == 0) & (F.col("place") == 0)
    records = pieces.where("whole").select("record", first.alias("is_first"))
    if not blocks.where("cut or inside").isEmpty():
        so_far = Window.partitionBy("file").orderBy("block", "place")
        parts = pieces.where("not whole").withColumn("number", F.count_if("begins").over(so_far)).groupBy(
            "file", "number").agg(
            F.sort_array(F.collect_list(F.struct("block", "place", "record"))).alias("parts"))
        records = records.union(parts.select(
            F.array_join("parts.record", "\n"), (F.col("parts")[0]["block"] == 0) & (F.col("parts")[0]["place"] == 0)))
    return records.select(F.regexp_replace("record", "\r$", "").alias("record"), "is_first").where(
        F.col("is_first") | (F.col("record") != ""))
