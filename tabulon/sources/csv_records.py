"""CSV files as whole records, however large a file and however long a record.

A quoted field may hold line breaks, so where a record ends depends on all
quotes before it.  Files are read as lines in pieces, one or more to a task.  A
first pass notes for each piece how many records begin in it and whether a
quoted field is open at its end, both for a start inside and outside of one.
Running through that small table gives the true start of every piece.  A second
pass puts the lines together; a record that reaches over pieces is joined from
its parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.session import cut_lineage, send_package

# A line that starts outside a quoted field and ends inside one.  Text behind a
# closing quote belongs to its field; quotes within other fields are text.
_OPEN = re.compile(r'(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|(?!")[^,]*+),)*+"[^"]*+(?:""[^"]*+)*+')
MOST_PIECES = 200_000  # that are sent to all tasks; more are joined by a shuffle


def _stays_open(line: str, inside: bool) -> bool:
    """Whether a quoted field is open behind ``line``."""
    return _OPEN.fullmatch('"' + line if inside else line) is not None


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The lines of a task cut where a new piece begins, with the piece's number."""
    for batch in batches:
        pieces = batch.column("piece").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(pieces[1:] != pieces[:-1]) + 1).tolist(), len(pieces)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end > start:
                yield int(pieces[start]), batch.slice(start, end - start)


def _quoted(lines: pa.Array) -> tuple[list[int], list[str]]:
    """Places and texts of the lines with a quote; others change nothing."""
    places = np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False))
    return places.tolist(), lines.take(pa.array(places)).to_pylist()


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each piece and both starts, outside and inside: open at the end, and records begun."""
    names = ["piece", "open_0", "open_1", "begun_0", "begun_1"]
    piece, state, begun = None, [False, True], [0, 0]

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, (piece, *state, *begun)))], schema=pa.schema(
            [("piece", pa.int64()), ("open_0", pa.bool_()), ("open_1", pa.bool_()), ("begun_0", pa.int64()), ("begun_1", pa.int64())]))

    for number, run in _runs(batches):
        if number != piece:
            if piece is not None:
                yield row()
            piece, state, begun = number, [False, True], [0, 0]
        done = 0
        for place, line in zip(*_quoted(run.column("value"))):
            for start in (0, 1):
                if not state[start]:
                    begun[start] += place - done + 1
            if state[0] == state[1]:
                state = [_stays_open(line, state[0])] * 2
            else:
                state = [_stays_open(line, s) for s in state]
            done = place + 1
        for start in (0, 1):
            if not state[start]:
                begun[start] += run.num_rows - done
    if piece is not None:
        yield row()


_RECORDS = pa.schema([("piece", pa.int64()), ("src_line", pa.int64()), ("value", pa.string()), ("whole", pa.bool_())])


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each piece; those that reach beyond it come in parts."""
    piece, inside, number = None, False, 0
    waiting: list[str] = []  # the lines of the last record so far
    whole = True  # unless it began before this piece

    def last(complete: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([number]), pa.array(["\n".join(waiting)], pa.string()),
                                           pa.array([complete])], schema=_RECORDS)

    for own, run in _runs(batches):
        if own != piece:
            if waiting:
                yield last(whole and not inside)
            piece, waiting = own, []
            inside, number = run.column("inside")[0].as_py(), run.column("before")[0].as_py()
            whole = not inside
        lines = run.column("value")
        begins, done = np.ones(len(lines), bool), 0
        for place, line in zip(*_quoted(lines)):
            begins[done : place + 1] = not inside
            inside, done = _stays_open(line, inside), place + 1
        begins[done:] = not inside
        starts = np.flatnonzero(begins)
        waiting += lines[: starts[0] if len(starts) else len(lines)].to_pylist()
        if not len(starts):
            continue
        if waiting:
            yield last(whole)
        # All records but the last one end in this run.
        ends, whole = starts[1:], True
        values = lines.take(pa.array(starts[:-1])).cast(pa.string())
        long = np.flatnonzero(ends - starts[:-1] > 1)
        if len(long):
            joined = ["\n".join(lines[starts[i] : ends[i]].to_pylist()) for i in long.tolist()]
            mask = np.zeros(len(values), bool)
            mask[long] = True
            values = pc.replace_with_mask(values, pa.array(mask), pa.array(joined, pa.string()))
        if len(values):
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(values), piece)), pa.array(np.arange(number + 1, number + 1 + len(values))),
                values, pa.array(np.ones(len(values), bool))], schema=_RECORDS)
        number += len(starts)
        waiting = lines[starts[-1] :].to_pylist()
    if waiting:
        yield last(whole and not inside)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file or folder: src_file, src_line, received_at, value and closed.

    ``src_line`` is the record's number in its file, from 1, header lines and
    empty ones included.  ``value`` is the record as it stands, quotes too,
    without the line break behind it.  A quoted field that is never closed
    reaches to the end of its file: such a record has ``closed`` false, and one
    that is longer than a piece comes in several rows of the same number.  Lines
    end in LF or CRLF.
    """
    send_package(spark)
    value = F.when(F.col("value").startswith("﻿"), F.col("value").substr(2, 2**31 - 1)).otherwise(F.col("value"))
    file, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    lines = spark.read.option("lineSep", "\n").text(path)
    pieces = cut_lineage(lines.select(file.alias("src_file"), start.alias("start"), F.col("_metadata.file_modification_time").alias(
        "received_at")).groupBy("src_file", "start").agg(F.max("received_at").alias("received_at")))
    piece = F.xxhash64(file, start).alias("piece")
    lines = lines.select(piece, value.alias("value"))
    ends = lines.mapInArrow(_summarise, "piece bigint, open_0 boolean, open_1 boolean, begun_0 bigint, begun_1 bigint")
    pieces = pieces.withColumn("piece", F.xxhash64("src_file", "start")).join(ends, "piece")

    # A piece either settles whether a field is open behind it, or keeps or turns what was before.
    order = Window.partitionBy("src_file").orderBy("start")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("turns", F.sum(F.when(F.col("open_0") & ~F.col("open_1"), 1).otherwise(0)).over(order))
    settled = F.last(F.when(F.col("open_0") == F.col("open_1"), F.struct(F.col("open_0").cast("int").alias("open"), "turns")),
                     ignorenulls=True).over(before)
    pieces = pieces.withColumn("settled", settled).withColumn("turned", F.coalesce(F.lag("turns").over(order), F.lit(0)))
    parity = F.coalesce("settled.open", F.lit(0)) + F.col("turned") - F.coalesce("settled.turns", F.lit(0))
    pieces = pieces.withColumn("inside", parity % 2 == 1)
    begun = F.when(F.col("inside"), F.col("begun_1")).otherwise(F.col("begun_0"))
    pieces = pieces.withColumn("before", F.coalesce(F.sum(begun).over(before), F.lit(0)))
    left_open = F.when(F.col("inside"), F.col("open_1")).otherwise(F.col("open_0"))
    whole_file = Window.partitionBy("src_file")
    unclosed = F.when(F.max_by(left_open, "start").over(whole_file), F.sum(begun).over(whole_file))
    pieces = cut_lineage(pieces.select("piece", "src_file", "start", "received_at", "inside", "before", unclosed.alias("unclosed")))

    starts = pieces.select("piece", "inside", "before")
    if pieces.count() <= MOST_PIECES:
        placed = lines.join(F.broadcast(starts), "piece")
    else:
        placed = lines.withColumn("_place", F.monotonically_increasing_id()).join(starts, "piece").repartition(
            "piece").sortWithinPartitions("piece", "_place").drop("_place")
    found = cut_lineage(placed.select("piece", "value", "inside", "before").mapInArrow(
        _assemble, "piece bigint, src_line bigint, value string, whole boolean"))
    named = found.join(pieces.drop("inside", "before"), "piece")
    columns = ["src_file", "src_line", "received_at"]
    closed = ~F.col("src_line").eqNullSafe(F.col("unclosed"))
    parts = named.filter(~F.col("whole") & closed).groupBy(*columns).agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("start", "value"))), lambda p: p["value"]), "\n").alias("value"))
    records = named.filter(F.col("whole") | ~closed).select(*columns, "value", closed.alias("closed")).unionByName(
        parts.withColumn("closed", F.lit(True)))
    return records.withColumn("value", F.when(F.col("value").endswith("\r"), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value")))
