"""Raw analyzer logs: from landed lines to typed readings and quarantine.

Input is the ``log_lines`` table: one row per physical line of a landed file,
with the line's Latin-1 bytes. A file is one landing ``(file_path,
received_at)``; its first line names its columns, and every later line is
split the same way (runs of spaces, tabs and carriage returns) and bound to
those names by position.

Plan shape, designed for many files and very large ones:

* copies of a line share its file and number. A pass over these few bytes per
  line finds the files that hold copies, and only their lines are shuffled to
  drop them; the text of all others stays where it was read;
* each file's header is reduced to a small *layout* row (field count and the
  position of every wanted name), stored once. Up to 200,000 files the layouts
  are broadcast, so binding lines to headers moves no lines;
* what a filter looks at (the fields and the timestamp) is an exploded column,
  which is worked out once per line;
* everything after the join is a narrow projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasflow.config import FILE_KEY, LINE_KEY, RAW_TEXT_FIELDS, READING_FIELDS
from gasflow.functions import parse_number, parse_timestamp
from gasflow.functions.numbers import number_or_null, valid_number
from gasflow.session import BROADCAST_ROW_LIMIT, broadcast_if_small, cut_lineage, fills_most_cores

# One field: a run of characters other than space, tab and carriage return.
FIELD_PATTERN = r"[^ \t\r]+"

REASON_TOO_MANY_FIELDS = "too_many_fields"
REASON_BAD_TIMESTAMP = "bad_timestamp"


def _keywords(value: str | Sequence[str] | None) -> list[str]:
    if value is None:
        return []
    if isinstance(value, str):
        return [value]
    return list(value)


def path_filter(path: Column, include: str | Sequence[str] | None = None,
                exclude: str | None = None) -> Column:
    """Keep a path containing any include keyword (case-sensitive) and not the
    exclude keyword (ignoring case). No include keywords keeps every path; a
    bare string is one keyword."""
    keep = F.lit(True)
    words = _keywords(include)
    if words:
        keep = F.lit(False)
        for word in words:
            keep = keep | path.contains(word)
    if exclude:
        keep = keep & ~F.lower(path).contains(exclude.lower())
    return keep


def select_raw_files(log_lines: DataFrame, include: str | Sequence[str] | None = None,
                     exclude: str | None = None) -> DataFrame:
    """Distinct raw file paths chosen by keywords in the full path."""
    return log_lines.select("file_path").where(path_filter(F.col("file_path"), include, exclude)).distinct()


def split_fields(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 0)


def once(value: Column) -> Column:
    """``value`` as an exploded column, worked out once per row. A filter on a
    plain column would work it out again."""
    return F.explode(F.array(value))


def not_blank(text: Column) -> Column:
    """The line holds at least one field. A first-match search, cheap enough
    that the optimizer may evaluate it before the dedup shuffle while the
    full split runs after it, in parallel."""
    return text.rlike(r"[^ \t\r]")


def copied_files(lines: DataFrame) -> DataFrame:
    """Files (file_path, received_at) that hold a line more than once. Each 64
    successive lines of a file become one row with a bit per line number, so
    the check moves little even for very many lines."""
    bit = F.expr("shiftleft(1L, CAST(line_no & 63 AS INT))")
    blocks = lines.groupBy(*FILE_KEY, F.shiftright("line_no", 6).alias("block")).agg(
        F.count("*").alias("n"), F.bit_or(bit).alias("seen")
    )
    return blocks.where(F.col("n") > F.coalesce(F.bit_count("seen"), F.lit(0))).select(*FILE_KEY).distinct()


def without_copies(lines: DataFrame) -> DataFrame:
    """``lines`` without exact copies. Lines of files that hold copies go through
    a hash aggregate over the whole row, which combines copies map-side and
    spreads the rest by line, so a hot group of copies never meets in one task.
    All other lines are passed on as they are."""
    copied = cut_lineage(copied_files(lines))
    n_copied = copied.limit(BROADCAST_ROW_LIMIT + 1).count()
    if n_copied == 0:
        return lines
    if n_copied > BROADCAST_ROW_LIMIT:
        return lines.distinct()
    same_file = reduce(and_, [F.col(f"lines.{name}").eqNullSafe(F.col(f"copied.{name}")) for name in FILE_KEY])
    marked = F.broadcast(copied).alias("copied")
    single = lines.alias("lines").join(marked, same_file, "left_anti")
    return single.unionByName(lines.alias("lines").join(marked, same_file, "left_semi").distinct())


def decoded_lines(log_lines: DataFrame, include: str | Sequence[str] | None = None,
                  exclude: str | None = None) -> DataFrame:
    """Landed lines without copies, decoded from Latin-1 and split into fields.

    Columns: site, file_path, received_at, line_no, text, fields.
    """
    lines = log_lines.select("site", "file_path", "received_at", "line_no", "line")
    if include or exclude:
        lines = lines.where(path_filter(F.col("file_path"), include, exclude))
    once_each = without_copies(lines)
    if not fills_most_cores(lines):
        once_each = once_each.repartition(*LINE_KEY)
    texts = once_each.withColumn("text", F.decode("line", "ISO-8859-1")).drop("line")
    return texts.select("*", once(split_fields(F.col("text"))).alias("fields"))


def header_line_no(skip: Iterable[int] = ()) -> int:
    """Line number of the header: the first line not skipped."""
    skipped = set(skip)
    return next(n for n in count(1) if n not in skipped)


def file_layouts(lines: DataFrame, names: Sequence[str] = RAW_TEXT_FIELDS,
                 skip: Iterable[int] = ()) -> DataFrame:
    """One row per file: its header's field count, text and names, and the
    1-based position of each wanted name (0 when the file lacks it)."""
    header = lines.where(F.col("line_no") == header_line_no(skip))
    positions = [
        F.array_position("fields", F.lit(name)).cast("int").alias(f"_pos_{name}") for name in names
    ]
    # Copies of a header line give the same layout row; distinct keeps one.
    return header.select(
        *FILE_KEY,
        F.size("fields").alias("n_header"),
        F.array_join("fields", " ").alias("header"),
        F.col("fields").alias("header_names"),
        *positions,
    ).distinct()


def data_lines(lines: DataFrame, skip: Iterable[int] = ()) -> DataFrame:
    """Non-blank lines after the header that are not skipped."""
    skipped = list(skip)
    keep = (F.col("line_no") > header_line_no(skipped)) & not_blank(F.col("text"))
    if skipped:
        keep = keep & ~F.col("line_no").isin(skipped)
    return lines.where(keep)


def bind_layouts(lines: DataFrame, names: Sequence[str] = RAW_TEXT_FIELDS,
                 skip: Iterable[int] = ()) -> DataFrame:
    """Data lines joined to their file's layout. Lines of a file without a
    header get an empty layout (every name absent)."""
    layouts = broadcast_if_small(cut_lineage(file_layouts(lines, names, skip)))
    joined = data_lines(lines, skip).join(layouts, list(FILE_KEY), "left")
    return joined.withColumn("n_header", F.coalesce("n_header", F.lit(0))).withColumn(
        "n_fields", F.size("fields").cast("int")
    )


def field_token(name: str) -> Column:
    """Text of the named field in the current line; null when the file's
    header lacks the name or the line is shorter."""
    pos = F.coalesce(F.col(f"_pos_{name}"), F.lit(0))
    return F.when(pos > 0, F.get(F.col("fields"), pos - 1))


def classify(bound: DataFrame, fields: Sequence[str] = READING_FIELDS) -> DataFrame:
    """Parse bound data lines (fields plus their file's layout) into UTC
    timestamp, numeric fields and verdict: ``reason`` is null for an
    accepted line.

    The parse is staged through aliased columns (token, then number, then
    checks) so each regular expression and cast runs once per field; the
    optimizer keeps the stages apart rather than inline a costly expression
    several times.
    """
    keys = ["site", *LINE_KEY, "text", "n_fields", "n_header"]
    tokens = bound.select(*keys, *[field_token(name).alias(f"_tok_{name}") for name in ("DATE", "TIME", *fields)])
    numbers = tokens.select(
        *keys,
        once(parse_timestamp(F.col("_tok_DATE"), F.col("_tok_TIME"))).alias("ts"),
        *[number_or_null(F.col(f"_tok_{name}")).alias(f"_num_{name}") for name in fields],
    )
    values = numbers.select(
        *keys, "ts", *[valid_number(F.col(f"_num_{name}")).alias(name) for name in fields]
    )
    too_many = F.col("n_fields") > F.col("n_header")
    reason = (
        F.when(too_many, F.lit(REASON_TOO_MANY_FIELDS))
        .when(F.col("ts").isNull(), F.lit(REASON_BAD_TIMESTAMP))
    )
    return values.withColumn("reason", reason)


def parsed_lines(log_lines: DataFrame, include: str | Sequence[str] | None = None,
                 exclude: str | None = None, skip: Iterable[int] = (),
                 fields: Sequence[str] = READING_FIELDS) -> DataFrame:
    """Every distinct non-blank data line of the landed lines, parsed and
    judged. ``skip`` lists line numbers to ignore in every file; ``fields``
    names the numeric columns to read."""
    return classify(bind_layouts(decoded_lines(log_lines, include, exclude), skip=list(skip)), fields)


def file_rows_to_lines(files: DataFrame) -> DataFrame:
    """Whole landed files (site, file_path, received_at, content) to decoded
    lines bound to the header of their own file, without a join: each file
    is one row, so its header travels with its lines. Works on streams."""
    lines = files.select(
        "site", *FILE_KEY,
        F.split(F.regexp_replace(F.decode("content", "ISO-8859-1"), "\n$", ""), "\n").alias("_lines"),
    )
    # The layout is taken before the lines are parted, so that a line carries a few numbers, not its whole file.
    headed = lines.select("site", *FILE_KEY, "_lines", split_fields(F.element_at("_lines", 1)).alias("_names"))
    layout = {"n_header": F.size("_names")} | {
        f"_pos_{name}": F.array_position("_names", F.lit(name)).cast("int") for name in RAW_TEXT_FIELDS
    }
    placed = headed.withColumns(layout).drop("_names")
    kept = [name for name in placed.columns if name != "_lines"]
    exploded = placed.select(*kept, F.posexplode("_lines").alias("_pos", "text"))
    texts = exploded.where((F.col("_pos") > 0) & not_blank(F.col("text")))
    return texts.select(
        *kept, (F.col("_pos") + 1).cast("long").alias("line_no"), "text",
        once(split_fields(F.col("text"))).alias("fields"),
    ).withColumn("n_fields", F.size("fields").cast("int"))


def parsed_files(files: DataFrame) -> DataFrame:
    """Every non-blank data line of whole landed files, parsed and judged."""
    return classify(file_rows_to_lines(files))


def readings_from(parsed: DataFrame, fields: Sequence[str] = READING_FIELDS) -> DataFrame:
    """Accepted lines as readings (key: file_path, received_at, line_no)."""
    return parsed.where(F.col("reason").isNull()).select("site", *LINE_KEY, "ts", *fields)


def rejects_from(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their reason and text (trailing whitespace cut)."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "site", *LINE_KEY, "reason", F.regexp_replace("text", r"[ \t\r]+$", "").alias("text")
    )


def load_raw_readings(log_lines: DataFrame, include: str | Sequence[str] | None = None,
                      exclude: str | None = None, skip: Iterable[int] = (),
                      fields: Sequence[str] = READING_FIELDS) -> DataFrame:
    """Typed readings of every accepted raw line."""
    return readings_from(parsed_lines(log_lines, include, exclude, skip, fields), fields)


def rejects_quarantine(log_lines: DataFrame) -> DataFrame:
    """Every non-header, non-blank raw line that is not an accepted reading."""
    return rejects_from(parsed_lines(log_lines))


def read_raw_logs(log_lines: DataFrame, skip: Iterable[int] = ()) -> DataFrame:
    """One row per kept data line and header name, with the field's text
    (null when the line is short). Lines with too many fields give no rows."""
    skip = list(skip)
    bound = bind_layouts(decoded_lines(log_lines), names=(), skip=skip)
    kept = bound.where(F.col("n_fields") <= F.col("n_header"))
    exploded = kept.select(*LINE_KEY, "fields", "header_names", F.posexplode("header_names").alias("pos", "field"))
    first_of_name = F.array_position("header_names", F.col("field")) == F.col("pos") + 1
    return exploded.where(first_of_name).select(
        *LINE_KEY, "field", F.get(F.col("fields"), F.col("pos")).alias("token")
    )


def reject_malformed(log_lines: DataFrame) -> DataFrame:
    """Data lines with more fields than their file's header."""
    bound = bind_layouts(decoded_lines(log_lines), names=())
    return bound.where(F.col("n_fields") > F.col("n_header")).select(*LINE_KEY, "n_fields", "n_header")


def union_files(log_lines: DataFrame, names: Sequence[str] = RAW_TEXT_FIELDS) -> DataFrame:
    """All kept data lines aligned by header name into one text table."""
    bound = bind_layouts(decoded_lines(log_lines), names=names)
    kept = bound.where(F.col("n_fields") <= F.col("n_header"))
    return kept.select(*LINE_KEY, *[field_token(name).alias(name) for name in names])


def null_sentinels(log_lines: DataFrame) -> DataFrame:
    """Every non-date, non-time token of the kept data lines as a double, with
    missing-value markers as null."""
    tokens = read_raw_logs(log_lines)
    return tokens.where(~F.col("field").isin("DATE", "TIME")).select(
        *LINE_KEY, "field", parse_number(F.col("token")).alias("value")
    )


def parse_timestamps(log_lines: DataFrame) -> DataFrame:
    """UTC timestamp of every kept data line, null when invalid."""
    aligned = union_files(log_lines, names=("DATE", "TIME"))
    return aligned.select(*LINE_KEY, parse_timestamp(F.col("DATE"), F.col("TIME")).alias("ts"))


def file_inventory(log_lines: DataFrame) -> DataFrame:
    """One row per landed file: line counts by outcome, accepted time range
    and header text."""
    lines = decoded_lines(log_lines)
    per_file = lines.groupBy(*FILE_KEY).agg(
        F.first("site").alias("site"),
        F.count("*").alias("n_lines"),
        F.count(F.when(F.size("fields") == 0, 1)).alias("n_blank"),
    )
    parsed = parsed_lines(log_lines)
    outcome = parsed.groupBy(*FILE_KEY).agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_readings"),
        F.count(F.col("reason")).alias("n_rejected"),
        F.min(F.when(F.col("reason").isNull(), F.col("ts"))).alias("first_ts"),
        F.max(F.when(F.col("reason").isNull(), F.col("ts"))).alias("last_ts"),
    )
    headers = file_layouts(lines, names=()).select(*FILE_KEY, "header")
    return (
        per_file.join(outcome, list(FILE_KEY), "left")
        .join(headers, list(FILE_KEY), "left")
        .select(
            "site", *FILE_KEY, "n_lines", "n_blank",
            F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
            F.coalesce("n_rejected", F.lit(0)).alias("n_rejected"),
            "first_ts", "last_ts", "header",
        )
    )


def header_variants(log_lines: DataFrame) -> DataFrame:
    """Each site's distinct header layouts with how many files used them and
    when they arrived."""
    headers = decoded_lines(log_lines.where(F.col("line_no") == 1)).select(
        "site", *FILE_KEY, F.array_join("fields", " ").alias("header")
    )
    return (
        headers.groupBy("site", "header")
        .agg(
            F.count("*").alias("n_files"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
