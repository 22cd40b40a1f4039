"""Uploaded CSV files held as a table of lines, turned into typed records.

An upload arrives as rows ``(file_id, file_name, line_no, line)``: one row
per physical line. Spark's CSV parser reads the fields; this module only finds
which lines belong together, since a quoted field may span lines.

A quote opens a field only where the field starts, and line 1 is the header by
itself. Whether a line starts inside a quoted field depends on every line
before it, and one file can hold a third of all rows, so that is never worked
out in one task: each line says how it ends for both ways it can start, chunks
of ``chunk_lines`` lines combine these, and the chunks' results are combined
per file (one small row per chunk). Only lines of multi-line records are
grouped again. If a quote is never closed, its line is a record of its own,
marked ``unclosed``, and the lines after it are read as if it were not there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

CHUNK_LINES = 1 << 20

# A quoted field from its start to its closing quote, and the start of one.
QUOTED_FIELD = r'(^|,) *"(?:[^"]++|"")*+"'
QUOTE_OPENS = r'(^|,) *"'
# Plain integers, and decimal or exponent notation for floating values.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def line_text(line: Column) -> Column:
    """The line without a trailing carriage return; a null line is empty."""
    return F.coalesce(F.regexp_replace(line, "\r$", ""), F.lit(""))


def _without_quoted(text: Column) -> Column:
    """The text with each closed quoted field replaced by one letter."""
    return F.when(F.instr(text, '"') > 0, F.regexp_replace(text, QUOTED_FIELD, "$1x")).otherwise(text)


def field_count(text: Column) -> Column:
    """Number of fields in one record: commas outside quoted fields, plus one."""
    bare = _without_quoted(text)
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + F.lit(1)


def _ends_open(text: Column) -> Column:
    """1 if a quoted field is still open at the end of ``text``, else 0."""
    return _without_quoted(text).rlike(QUOTE_OPENS).cast("int")


def _with_states(df: DataFrame, order: WindowSpec) -> DataFrame:
    """Add the quote state before and after each row, for both states its window can start in.

    State 0 is outside quotes, 1 inside. ``end0`` and ``end1`` say how a row
    ends for its own two starts: it keeps the state, swaps it or sets it. So
    the state after a row is the last one set, swapped once per swap since.
    ``before0`` and ``after0`` hold if the window's first row starts outside,
    ``before1`` and ``after1`` if it starts inside.
    """
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_set = F.col("end0") == F.col("end1")
    df = df.withColumn("_swaps", F.sum(F.when(F.col("end0") > F.col("end1"), 1).otherwise(0)).over(upto) % 2)
    last_set = F.last(F.when(is_set, (F.col("end0") + F.col("_swaps")) % 2), ignorenulls=True).over(upto)
    df = df.withColumn("_last_set", last_set)
    after = {f"after{s}": (F.coalesce("_last_set", F.lit(s)) + F.col("_swaps")) % 2 for s in (0, 1)}
    df = df.withColumns(after)
    before = {f"before{s}": F.coalesce(F.lag(f"after{s}").over(order), F.lit(s)) for s in (0, 1)}
    return df.withColumns(before).drop("_swaps", "_last_set")


def line_states(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Each line with its quote states, for both ways its chunk can start.

    One shuffle and sort of the lines by ``(file_id, chunk, line_no)``. Adds
    ``text`` (no trailing CR), ``chunk``, the states of :func:`_with_states`,
    and ``run0`` / ``run1``, the latest record start in the chunk so far.
    Persist the result when it feeds more than one step.
    """
    base = lines.select(
        "file_id", "file_name", "line_no", line_text(F.col("line")).alias("text"),
        F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("long").alias("chunk"),
    )
    text = F.col("text")
    has_quote = F.instr(text, '"') > 0

    def end(start: int) -> Column:
        from_start = F.concat(F.lit('"'), text) if start else text
        return F.when(F.col("line_no") == 1, 0).when(has_quote, _ends_open(from_start)).otherwise(start)

    in_chunk = Window.partitionBy("file_id", "chunk").orderBy("line_no")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = _with_states(base.withColumns({"end0": end(0), "end1": end(1)}), in_chunk)
    return states.withColumns(
        {f"run{s}": F.max(F.when(F.col(f"before{s}") == 0, F.col("line_no"))).over(upto) for s in (0, 1)}
    )


def chunk_summary(states: DataFrame) -> DataFrame:
    """One row per chunk of :func:`line_states`: what its lines need to know of the rest of the file.

    ``entry`` is the state the chunk starts in, ``carry`` the last record
    start before it, ``header_text`` line 1, and ``open_line`` the record
    whose quote is never closed (null if there is none).
    """
    chunks = states.groupBy("file_id", "chunk").agg(
        F.max_by("after0", "line_no").alias("end0"),
        F.max_by("after1", "line_no").alias("end1"),
        F.max("run0").alias("last0"),
        F.max("run1").alias("last1"),
        F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("header_here"),
    )
    by_file = Window.partitionBy("file_id").orderBy("chunk")
    earlier = by_file.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_id")
    chunks = _with_states(chunks, by_file).withColumn(
        "last_start", F.when(F.col("before0") == 0, F.col("last0")).otherwise(F.col("last1"))
    )
    return chunks.select(
        "file_id", "chunk", F.col("before0").alias("entry"),
        F.max("last_start").over(earlier).alias("carry"),
        F.max("header_here").over(whole).alias("header_text"),
        F.when(F.max_by("after0", "chunk").over(whole) == 1, F.max("last_start").over(whole)).alias("open_line"),
    )


def records_from_states(states: DataFrame, chunks: DataFrame | None = None) -> DataFrame:
    """CSV records from :func:`line_states` (and optionally its :func:`chunk_summary`); see :func:`records`."""
    joined = states.join(chunk_summary(states) if chunks is None else chunks, ["file_id", "chunk"])

    def known(name: str) -> Column:
        return F.when(F.col("entry") == 0, F.col(f"{name}0")).otherwise(F.col(f"{name}1"))

    # From a quote that is never closed on, every line is a record of its own.
    alone = F.coalesce(F.col("line_no") >= F.col("open_line"), F.lit(False))
    marked = joined.select(
        "file_id", "file_name", "line_no", "text", "header_text",
        F.when(alone, F.col("line_no")).otherwise(F.coalesce(known("run"), F.col("carry"))).alias("start_line"),
        (alone | ((known("before") == 0) & (known("after") == 0))).alias("single"),
        (alone & (F.col("end0") == 1)).alias("unclosed"),
    )
    single = marked.where("single").select(
        "file_id", "file_name", "line_no", F.col("text").alias("record"), "header_text", "unclosed"
    )
    multi = (
        marked.where(~F.col("single"))
        .groupBy("file_id", "start_line")
        .agg(
            F.first("file_name").alias("file_name"),
            F.first("header_text").alias("header_text"),
            F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"),
        )
        .select(
            "file_id", "file_name", F.col("start_line").alias("line_no"),
            F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("record"),
            "header_text", F.lit(False).alias("unclosed"),
        )
    )
    return single.unionByName(multi).where(F.trim(F.col("record")) != "")


def records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """CSV records of each file: ``file_id, file_name, line_no, record, header_text, unclosed``.

    ``line_no`` is the record's first line; a multi-line record's lines are
    joined by a line feed. Line 1 (the header) is included; blank records are
    dropped. ``unclosed`` marks a line whose quoted field never ends. This
    lazy form recomputes the line states for each use; jobs that write persist
    :func:`line_states` and call :func:`records_from_states`.
    """
    return records_from_states(line_states(lines, chunk_lines))


def _field_ok(v: Column, kind: str) -> Column:
    """Does text ``v`` parse as the declared kind (``bigint``, ``int``, ``double``, ``flag``, ``string``)?"""
    if kind in ("bigint", "int"):
        check = v.rlike(INTEGER_PATTERN) & v.try_cast(kind).isNotNull()
    elif kind == "double":
        check = v.rlike(DECIMAL_PATTERN)
    elif kind == "flag":
        check = v.isin("0", "1")
    else:
        check = F.lit(True)
    return v.isNull() | check


def with_fields(recs: DataFrame, width: int) -> DataFrame:
    """Add the record's fields ``_f0, _f1, ...`` as Spark's CSV parser reads them, trimmed, empty as null.

    ``_n`` is the number of fields; records with another number than
    ``width``, or with an unclosed quote, are not parsed and get null fields.
    ``_corrupt`` is set where the parser gives up.
    """
    counted = recs.withColumn("_n", field_count(F.col("record")))
    readable = F.when((F.col("_n") == width) & ~F.col("unclosed"), F.col("record"))
    names = [f"_f{i}" for i in range(width)]
    parsed = F.from_csv(
        readable,
        ", ".join(f"{name} string" for name in [*names, "_corrupt"]),
        {
            "escape": '"',
            "ignoreLeadingWhiteSpace": "true",
            "ignoreTrailingWhiteSpace": "true",
            "columnNameOfCorruptRecord": "_corrupt",
        },
    )
    # ``inline`` keeps filters on the fields from being pushed into the parser, which would
    # then run once for every check.
    rows = counted.select("*", F.inline(F.array(parsed)))
    return rows.withColumns({name: F.nullif(F.trim(name), F.lit("")) for name in names})


def validate(recs: DataFrame, schema: Sequence[tuple[str, str]], header: str) -> DataFrame:
    """Check data records against a declared schema.

    Adds ``header_ok``, the typed columns of ``schema``, ``valid`` and a
    ``reason`` for records that are not kept. A record is kept when its
    file's header equals ``header``, it has exactly ``len(schema)`` fields,
    and every field is empty or parses as its type: plain integers for
    bigint and int, decimal or exponent notation for double, 0 or 1 for an
    int column named ``is_*``, any text for string.
    """
    width = len(schema)
    kinds = [("flag" if name.startswith("is_") and t in ("int", "bigint") else t) for name, t in schema]
    fields = with_fields(recs.where(F.col("line_no") > 1), width)
    header_ok = F.coalesce(F.col("header_text") == F.lit(header), F.lit(False))
    bad_value: Column = F.lit(None).cast("string")
    for i in reversed(range(width)):
        v = F.col(f"_f{i}")
        message = F.concat(F.lit(f"bad value for {schema[i][0]}: '"), v, F.lit("'"))
        bad_value = F.when(~_field_ok(v, kinds[i]), message).otherwise(bad_value)
    reason = (
        F.when(~header_ok, F.lit("file rejected: header is not the declared loan columns"))
        .when(F.col("unclosed"), F.lit("a quoted field is never closed"))
        .when(F.col("_n") != width, F.concat(F.lit(f"expected {width} fields, found "), F.col("_n").cast("string")))
        .when(F.col("_corrupt").isNotNull(), F.lit("not readable as CSV"))
        .otherwise(bad_value)
    )
    typed = [F.col(f"_f{i}").try_cast(t).alias(name) for i, (name, t) in enumerate(schema)]
    return fields.select(
        "file_id", "file_name", "line_no", "record", header_ok.alias("header_ok"), *typed, reason.alias("reason")
    ).withColumn("valid", F.col("reason").isNull())
