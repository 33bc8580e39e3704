"""Headed CSV exports of any file size, read by many tasks at a time.

Quoted text may hold line breaks, so a task that starts inside a large file cannot tell from
its first line whether it starts within a field.  A first pass counts the quotes in each
split of each file.  An odd number before a split means that the split starts inside quotes.
With that known, every task joins the lines of its own records, and only the few records
that cross from one split into the next are put together after a shuffle.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..session import cut_lineage

#: Bytes of a file that one task reads.
SPLIT_BYTES = 128 << 20
#: Different headings that the files of one export may have.
HEADINGS = 100

_PARSE = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _lines(spark: SparkSession, path: str | list[str], split_bytes: int) -> DataFrame:
    """All lines with the ``file`` and the ``start`` of the split that they lie in.

    Both passes must cut files at the same places, also when executors come and go in
    between.  So the files are read under a session of their own with fixed split settings.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    own.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    lines = own.read.options(lineSep="\n", recursiveFileLookup="true").text(path)
    lines = lines.select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value"
    )
    # A global view hands the plan back to the caller's session.
    name = f"export_{id(lines)}"
    lines.createOrReplaceGlobalTempView(name)
    found = spark.table(f"global_temp.{name}")
    spark.catalog.dropGlobalTempView(name)
    return found


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """The parts of a batch that come from one split each, with its file and start."""
    file, start = (batch.column(c).to_numpy() for c in ("file", "start"))
    cuts = np.flatnonzero((file[1:] != file[:-1]) | (start[1:] != start[:-1])) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(file)]):
        if b > a:
            yield int(file[a]), int(start[a]), batch.slice(a, b - a)


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each split: its number of quotes, and its first line if it starts the file."""
    schema = pa.schema([("file", pa.int64()), ("start", pa.int64()), ("quotes", pa.int64()), ("heading", pa.string())])
    held = None
    for batch in batches:
        for file, start, part in _runs(batch):
            if held is None or held[:2] != [file, start]:
                if held:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, held))], schema)
                held = [file, start, 0, part.column("value")[0].as_py() if start == 0 else None]
            held[2] += pc.sum(pc.count_substring(part.column("value"), '"')).as_py()
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, held))], schema)


_PIECES = pa.schema(
    [("layout", pa.int32()), ("file", pa.int64()), ("start", pa.int64()), ("first", pa.bool_()), ("last", pa.bool_()), ("record", pa.string())]
)


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each record, and leave out the heading of each file.

    A record that crosses the border of its split comes in pieces: ``first`` is false where
    it began in an earlier split, and ``last`` where it ends in a later one.
    """

    def piece(split, first, last, text):
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((split[2], split[0], split[1], first, last, text), _PIECES.types)], schema=_PIECES)

    split, first, held = None, True, []
    for batch in batches:
        for file, start, part in _runs(batch):
            inside = bool(held) or not first
            if split is None or split[:2] != (file, start):
                if inside and split is not None:
                    yield piece(split, first, False, "\n".join(held))
                split = (file, start, part.column("layout")[0].as_py())
                inside = part.column("inside")[0].as_py()
                first, held = not inside, []
                if start == 0:  # the heading
                    part = part.slice(1)
            values = part.column("value")
            quotes = np.cumsum(pc.count_substring(values, '"').to_numpy()) + inside
            ends = np.flatnonzero(quotes % 2 == 0) + 1
            if not len(ends):
                held += values.to_pylist()
                continue
            begin = 0
            if held or not first:
                yield piece(split, first, True, "\n".join(held + values.slice(0, ends[0]).to_pylist()))
                begin, first = 1, True
            held = values.slice(ends[-1]).to_pylist()
            n = len(ends) - begin
            if n:
                offsets = pa.array(np.append(ends[0] if begin else 0, ends[begin:]).astype(np.int32))
                records = pc.binary_join(pa.ListArray.from_arrays(offsets, values), "\n")
                same = [pa.array(np.full(n, v), t) for v, t in zip((split[2], file, start, True, True), _PIECES.types)]
                yield pa.RecordBatch.from_arrays([*same, records], schema=_PIECES)
    if split is not None and (held or not first):
        yield piece(split, first, False, "\n".join(held))


def _stitch(pieces: DataFrame) -> DataFrame:
    """Put together the records that cross splits; a record that never ends goes to the end of its file."""
    order = Window.partitionBy("file").orderBy("start", "first")
    pieces = pieces.withColumn("number", F.sum(F.col("first").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    parts = F.array_sort(F.collect_list(F.struct("start", "record")))
    joined = F.array_join(F.transform(parts, lambda p: p["record"]), "\n")
    return pieces.groupBy("file", "number").agg(F.first("layout").alias("layout"), joined.alias("record")).select("layout", "record")


def _ddl(layout: StructType) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in layout)


def _parse(records: DataFrame, layouts: list[StructType], bad: str) -> DataFrame:
    """The fields of each record by the layout of its file, and ``bad``, the text of a malformed one."""
    text = F.regexp_replace("record", "\\r$", "")
    records = records.select("layout", text.alias("record")).where("record != ''")
    parsed = [
        F.from_csv(F.when(F.col("layout") == i, F.col("record")), _ddl(layout), {**_PARSE, "columnNameOfCorruptRecord": bad})
        for i, layout in enumerate(layouts)
    ]
    records = records.select("record", *(p.alias(f"_{i}") for i, p in enumerate(parsed)))
    fields = {f.name: f.dataType for layout in layouts for f in layout if not f.name.startswith("__") or f.name == bad}
    found = {n: F.coalesce(*(F.col(f"_{i}.`{n}`") for i, layout in enumerate(layouts) if n in layout.names)) for n in fields}
    open_quote = F.length("record") - F.length(F.replace("record", F.lit('"'), F.lit("")))
    texts = {n for n, t in fields.items() if isinstance(t, StringType) and n != bad}
    return records.select(
        *(F.nullif(c, F.lit("")).alias(n) if n in texts else c.alias(n) for n, c in found.items() if n != bad),
        F.when(open_quote % 2 == 1, F.col("record")).otherwise(found[bad]).alias(bad),
    )


def read_export(
    spark: SparkSession, path: str | list[str], schema: str, malformed: str | None = None, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """One typed row for each record of every headed CSV file below ``path``, or below each of several paths.

    Columns are found by their heading, so files may order them differently and have others
    besides; a file that lacks one is an error.  Quoted text may hold commas, line breaks and
    doubled quotes, and a backslash is an ordinary character.  An empty field is NULL, quoted
    or not.  Blank lines are no records, and a file without lines adds nothing.

    A record with a value of the wrong type, with too few or too many fields, or whose quote
    is never closed keeps what can be read.  If ``malformed`` names a column, it holds the text
    of such records, to be set aside, and is NULL for all others.

    The files are read twice, by one task for every ``split_bytes``, and a third time only where
    a record crosses the border of a split.  The table of splits that goes to all tasks has
    some 20 bytes for each split.
    """
    wanted = StructType.fromDDL(schema)
    lines = _lines(spark, path, split_bytes)
    splits = cut_lineage(lines.mapInArrow(_count_quotes, "file long, start long, quotes long, heading string"))
    headings = [r[0] for r in splits.where("start = 0").select("heading").distinct().limit(HEADINGS + 1).collect()]
    if len(headings) > HEADINGS:
        raise ValueError(f"the files in {path} have more than {HEADINGS} different headings")
    bad = malformed or "__malformed"
    layouts = []
    for heading in headings:
        if heading.count('"') % 2:
            raise ValueError(f"a file in {path} has a heading of several lines: {heading!r}")
        names = next(csv.reader([heading.lstrip("\ufeff").rstrip("\r")]), [])
        missing = [f.name for f in wanted if f.name not in names]
        if missing:
            raise ValueError(f"a file in {path} has no column {', '.join(missing)}; its heading is {heading!r}")
        # Columns that nobody asked for get names of their own, which cannot clash.
        types = [wanted[n] if n in wanted.names else StructField(f"__{i}", StringType()) for i, n in enumerate(names)]
        layouts.append(StructType([*types, StructField(bad, StringType())]))
    if not layouts:
        return spark.createDataFrame([], StructType([*wanted, *([StructField(bad, StringType())] if malformed else [])]))

    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    of_file = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    layout = F.array_position(F.array(*map(F.lit, headings)), F.first("heading").over(of_file)).cast("int") - 1
    inside = F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1
    crossed = inside | (F.col("quotes") % 2 == 1)
    splits = cut_lineage(splits.select("file", "start", layout.alias("layout"), inside.alias("inside"), crossed.alias("crossed")))
    pieces = lines.join(F.broadcast(splits.drop("crossed")), ["file", "start"]).mapInArrow(
        _join_lines, "layout int, file long, start long, first boolean, last boolean, record string"
    )
    records = pieces.where("first and last").select("layout", "record")
    if not splits.where("crossed").isEmpty():
        records = records.union(_stitch(pieces.where("not (first and last)")))
    columns = [*wanted.names, *([malformed] if malformed else [])]
    return _parse(records, layouts, bad).select(*columns)
