"""Schema-checked reading of the raw on-time CSV extract files.

The extract files share the fact columns in a fixed order: a quoted header,
quoted strings, two-decimal numbers, empty fields for NULL and a trailing comma
on every line (so a well-formed line has 35 fields, the last one empty).  Real
deliveries are dirty: truncated lines, a header repeated mid-file, ``NA`` in a
numeric field, repeated lines, an empty last line.

A line is checked entirely with built-in expressions: one anchored regular
expression decides whether it splits into exactly 35 fields (comma separated,
double-quote quoting, doubled quotes inside quotes), ``regexp_extract_all``
splits it, and each field is typed with ``try_cast`` against the declared fact
schema.  Valid lines become typed flight rows; the others go to a quarantine
with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolap.schema import ONTIME_COLUMNS
from aerolap.session import stored

SUPPLEMENTARY_FOLDER = "SupplementaryCSVs/"
FIELD_COUNT = len(ONTIME_COLUMNS) + 1

# One CSV field: a quoted text with doubled quotes inside, or unquoted text.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"]*+)'
# A well-formed extract line: 34 fields, each followed by a comma, then the empty 35th.
LINE_SHAPE = rf"^(?:{_FIELD},){{{FIELD_COUNT - 1}}}$"
# Each field with its trailing comma, capturing the field.
_FIELD_WITH_COMMA = rf'("(?:[^"]|"")*+"|[^,"]*+),'

_INT_TEXT = r"^[+-]?[0-9]+$"
_DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def text_lines(reader, root: str) -> DataFrame:
    """Every line of the files under ``root`` with its file and the start of its split.

    ``reader`` is ``spark.read`` or ``spark.readStream``.
    """
    return (reader.text(root, lineSep="\n", recursiveFileLookup=True)
            .select(F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_block_start").alias("_split"), "value"))


def number_lines(lines: DataFrame, root: str) -> DataFrame:
    """``text_lines`` as file_name (relative to ``root``), line_no (1-based), line and header.

    Large files are read by many tasks, each of which sees only its own split.  So lines
    are first numbered within their split as the task reads them, and stored; the totals of
    all earlier splits of the file are then added.
    """
    read = stored(lines.select(
        "_path", "_split", F.monotonically_increasing_id().alias("_at"),
        F.regexp_replace("value", "\r$", "").alias("line")), "text-lines")
    splits = read.groupBy("_path", "_split").agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    number = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return lines_with_header(read.join(splits, ["_path", "_split"]).select(
        _relative_name(F.col("_path"), root.rstrip("/")).alias("file_name"),
        number.alias("line_no"), "line"))


def _relative_name(path: Column, root: str) -> Column:
    """Path relative to ``root``, whatever URI scheme prefix the reader added.

    The reader gives paths as URIs; their escapes are undone, and a plus stays a plus.
    """
    bare = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    bare = "/" + bare.strip("/") + "/"
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(plain, "^.*?" + _regex_quote(bare), "")


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)


def lines_with_header(lines: DataFrame) -> DataFrame:
    """Attach each file's first line to a table of (file_name, line_no, line)."""
    headers = lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_hf"), F.col("line").alias("header")).distinct()
    out = lines.join(headers, lines["file_name"] == headers["_hf"], "left").drop("_hf")
    return out.select("file_name", F.col("line_no").cast("int"), "line", "header")


def flight_lines(lines: DataFrame) -> DataFrame:
    """Lines of flight extract files: everything not under the supplementary folder."""
    return lines.where(~F.col("file_name").startswith(SUPPLEMENTARY_FOLDER))


def _unquoted(field: Column) -> Column:
    """Text of one split field: quotes removed and doubled quotes undone; NULL when empty."""
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return (F.when(field.startswith('"'), inner)
            .when(field == "", F.lit(None).cast("string")).otherwise(field))


def _kind(dtype: T.DataType) -> str:
    for kind, cls in (("int", T.IntegerType), ("double", T.DoubleType), ("date", T.DateType),
                      ("string", T.StringType)):
        if isinstance(dtype, cls):
            return kind
    raise TypeError(f"no parser for {dtype}")


def _parse(text: Column, kind: str) -> Column:
    """Typed value of an unquoted field text; NULL when empty or not of the type."""
    if kind == "string":
        return text
    if kind == "int":
        return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))
    if kind == "double":
        return F.when(text.rlike(_DOUBLE_TEXT), text.try_cast("double"))
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def _parses(text: Column, kind: Column) -> Column:
    """Whether a field text is empty or parses as its column kind."""
    return (text.isNull() | (kind == "string")
            | ((kind == "int") & _parse(text, "int").isNotNull())
            | ((kind == "double") & _parse(text, "double").isNotNull())
            | ((kind == "date") & _parse(text, "date").isNotNull()))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Check every line after the first: adds ``reason`` (NULL when valid) and typed columns.

    Input columns: file_name, line_no, line, header.  Empty lines and each
    file's first line are dropped.  reason is ``header`` for a repeated header,
    ``field_count`` when the line does not split into exactly 35 fields, and
    ``bad_value`` when a field does not parse as its column type.

    The split texts are one array column and the type check is a single
    ``zip_with``/``forall`` over it with the column kinds, so a line is split and
    checked once however many columns it has.
    """
    body = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    shaped = F.col("line").rlike(LINE_SHAPE)
    fields = F.regexp_extract_all(F.col("line"), F.lit(_FIELD_WITH_COMMA), 1)
    body = body.select("file_name", "line_no", "line", "header", shaped.alias("_shape_ok"),
                       F.when(shaped, F.transform(fields, _unquoted)).alias("_texts"))
    kinds = F.array(*[F.lit(_kind(dtype)) for _, dtype in ONTIME_COLUMNS])
    all_ok = F.forall(F.zip_with(F.col("_texts"), kinds, _parses), lambda ok: ok)
    reason = (F.when(F.col("line") == F.col("header"), F.lit("header"))
              .when(~F.col("_shape_ok"), F.lit("field_count"))
              .when(~all_ok, F.lit("bad_value")))
    return body.select("file_name", "line_no", "line", "_texts", reason.alias("reason"))


def typed_rows(classified: DataFrame) -> DataFrame:
    """Valid lines as typed flight rows keyed by (file_name, line_no)."""
    valid = classified.where(F.col("reason").isNull())
    return valid.select(
        "file_name", "line_no",
        *[_parse(F.col("_texts")[i], _kind(dtype)).alias(name)
          for i, (name, dtype) in enumerate(ONTIME_COLUMNS)])


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejected lines with the reason, text unchanged."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line")


def read_extract_files(spark: SparkSession, root: str) -> DataFrame:
    """Classified lines of every flight extract file under ``root``."""
    return classify_lines(flight_lines(number_lines(text_lines(spark.read, root), root)))


def read_extract_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed flight rows from the well-formed lines of the extract files under ``root``."""
    return typed_rows(read_extract_files(spark, root))


def extract_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the extract files under ``root`` that the typed read rejects."""
    return quarantine_rows(read_extract_files(spark, root))
