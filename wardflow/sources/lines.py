"""CSV records from the physical lines of landed files.

A landed file arrives as rows ``(file_name, line_no, line)``.  Records are
rebuilt with CSV quoting rules (``"`` quotes a field, ``""`` is a quote, a
quoted line break joins two lines), all as distributed Spark work:

* a quote opens a field only where the field starts; elsewhere it is text.  So a
  line either leaves the state "inside quotes" as it was, turns it round, or sets it
  whatever it was.  The state before a line follows from the last line that set it
  and the number of turns since: running aggregates, computed in two phases (per
  block of lines, then within the block), so no task ever holds a whole file;
* a record's field count is the sum over its lines of the commas outside
  quotes, plus one; only the rare records that span lines are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.enrich import join_stored

# Lines per block of the two-phase running aggregates.
BLOCK_LINES = 1 << 16


def no_cr(c: str | Column = "line") -> Column:
    """The line without a trailing carriage return."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, "\r\\z", "")


def _count_char(c: Column, ch: str) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def running_per_file(df: DataFrame, value: str, out: str, how: str = "sum",
                     file_col: str = "file_name", order_col: str = "line_no",
                     block_lines: int = BLOCK_LINES, inclusive: bool = True) -> DataFrame:
    """Adds ``out``: the running sum (or max) of ``value`` per file in line order.

    ``inclusive`` says whether a line's own value counts.

    Phase one totals each block of ``block_lines`` lines and turns the block
    totals into a per-file carry (a window over blocks, which are few); phase
    two runs a window within each block only.  Window partitions are bounded by
    the block size, however large a file is.
    """
    agg = F.sum if how == "sum" else F.max
    blocked = df.withColumn("__blk", F.floor((F.col(order_col) - 1) / block_lines))
    totals = blocked.groupBy(file_col, "__blk").agg(agg(value).alias("__tot"))
    prior = Window.partitionBy(file_col).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(file_col, "__blk", agg("__tot").over(prior).alias("__carry"))
    joined = blocked.join(carry, [file_col, "__blk"], "left")
    within = Window.partitionBy(file_col, "__blk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    run = agg(value).over(within)
    if how == "sum":
        total = F.coalesce(F.col("__carry"), F.lit(0)) + F.coalesce(run, F.lit(0))
    else:
        total = F.greatest(F.col("__carry"), run)
    return joined.withColumn(out, total).drop("__blk", "__carry")


# A quoted field with its closing quote, and a quoted field that the line leaves open.
_CLOSED = r'(^|,)"[^"]*+(?:""[^"]*+)*+"'
_OPEN = r'(?s)(^|,)".*\z'


def read_line(text: Column) -> tuple[Column, Column]:
    """Whether a line that starts outside quotes ends inside them, and its commas outside quotes."""
    rest = F.regexp_replace(text, _CLOSED, "$1")
    return rest.rlike(_OPEN).cast("int"), _count_char(F.regexp_replace(rest, _OPEN, "$1"), ",")


def quote_states(lines: DataFrame) -> DataFrame:
    """Adds to ``(file_name, line_no, text)`` whether each line starts and ends inside quotes
    (``__pin``, ``__pout``) and its commas outside quotes (``__commas``)."""
    quoted = F.col("text").contains('"')
    from_outside, commas = read_line(F.col("text"))
    # A line that starts inside quotes reads like one with the opening quote put before it.
    from_inside, commas_inside = read_line(F.concat(F.lit('"'), F.col("text")))
    base = (lines.withColumn("__out0", F.when(quoted, from_outside).otherwise(0))
            .withColumn("__out1", F.when(quoted, from_inside).otherwise(1))
            .withColumn("__turn", ((F.col("__out0") == 1) & (F.col("__out1") == 0)).cast("int")))
    base = running_per_file(base, "__turn", "__turns", inclusive=False)
    sets = F.when(F.col("__out0") == F.col("__out1"), F.struct("line_no", F.col("__out0").alias("state"), F.col("__turns").alias("turns")))
    base = running_per_file(base.withColumn("__set", sets), "__set", "__last", how="max", inclusive=False)
    start = F.coalesce(F.col("__last.state"), F.lit(0)) + F.col("__turns") - F.coalesce(F.col("__last.turns"), F.lit(0))
    base = base.withColumn("__pin", (start % 2).cast("int"))
    return (base.withColumn("__pout", F.when(F.col("__pin") == 0, F.col("__out0")).otherwise(F.col("__out1")))
            .withColumn("__commas", F.when(F.col("__pin") == 1, F.when(quoted, commas_inside).otherwise(0))
                        .when(quoted, commas).otherwise(_count_char(F.col("text"), ",")))
            .drop("__out0", "__out1", "__turn", "__turns", "__set", "__last"))


def csv_records(lines: DataFrame) -> DataFrame:
    """Records of each file: ``file_name, line_no`` (first line), ``n_lines``,
    ``n_fields``, ``text`` (lines joined by a line feed, carriage returns removed)
    and ``blank`` (a single line of spaces and tabs only).

    The header line is returned as the record at line 1.
    """
    base = lines.select("file_name", "line_no", no_cr("line").alias("text"))
    base = quote_states(base)
    single = base.where((F.col("__pin") == 0) & (F.col("__pout") == 0))
    singles = single.select(
        "file_name", "line_no", F.lit(1).alias("n_lines"),
        (F.col("__commas") + 1).cast("int").alias("n_fields"), "text",
        F.col("text").rlike("^[ \t]*\\z").alias("blank"))
    # Lines of records that span more than one line: rare, grouped by record start.
    multi = base.where((F.col("__pin") == 1) | (F.col("__pout") == 1))
    multi = multi.withColumn("__start", F.when(F.col("__pin") == 0, F.col("line_no")))
    multi = running_per_file(multi, "__start", "__rec", how="max")
    grouped = multi.groupBy("file_name", "__rec").agg(
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        (F.sum("__commas") + 1).cast("int").alias("n_fields"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))),
                                 lambda s: s["text"]), "\n").alias("text"))
    multis = grouped.select("file_name", F.col("__rec").alias("line_no"), "n_lines", "n_fields",
                            "text", F.lit(False).alias("blank"))
    return singles.unionByName(multis)


def file_headers(lines: DataFrame) -> DataFrame:
    """Each file's header (line 1): ``file_name, header_names`` (array), ``header_fields``."""
    head = lines.where(F.col("line_no") == 1).select(
        "file_name", F.split(no_cr("line"), ",", -1).alias("header_names"))
    return head.withColumn("header_fields", F.size("header_names").cast("int"))


def line_counts(lines: DataFrame) -> DataFrame:
    """Physical data lines per file: line count minus the header."""
    return lines.groupBy("file_name").agg((F.count(F.lit(1)) - 1).alias("rows_in_file"))


def malformed_records(lines: DataFrame) -> DataFrame:
    """Records with more fields than their file's header (blank and short ones never)."""
    recs = csv_records(lines).where(F.col("line_no") > 1)
    heads = file_headers(lines).select("file_name", "header_fields")
    joined = join_stored(recs, heads, ["file_name"], how="inner")
    return (joined.where(~F.col("blank") & (F.col("n_fields") > F.col("header_fields")))
            .select("file_name", F.col("line_no").cast("bigint"), "n_fields", "header_fields",
                    F.col("text").alias("raw")))
