"""Landed CSV extracts, one physical line per row.

Input rows are ``(file_path, landed_at, line_no, line)``.  A *delivery* is
one ``(file_path, landed_at)``; its line 1 is a header naming the columns in
any order.  A file may be delivered again; the newest delivery replaces the
older ones.

Everything here is column expressions plus one join of the lines with their
delivery's header (one row per delivery), so the work is spread over all
lines of all files and no delivery is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import decimal_price, invoice_timestamp, truncated_integer

# Header names of the eight extract columns, paired with our field names.
EXTRACT_HEADER = [
    ("InvoiceNo", "invoice_no"),
    ("StockCode", "stock_code"),
    ("Description", "description"),
    ("Quantity", "quantity"),
    ("InvoiceDate", "invoice_date"),
    ("UnitPrice", "unit_price"),
    ("CustomerID", "customer_id"),
    ("Country", "country"),
]
DELIVERY = ["file_path", "landed_at"]

# A comma and the field after it, in a line read from its end: commas between quotes belong to the field.
_FIELD_FROM_END = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
_BOM = "\ufeff"


def clean_line(line: str | Column, line_no: str | Column) -> Column:
    """Drop one trailing carriage return, and a byte-order mark on line 1."""
    raw = F.col(line) if isinstance(line, str) else line
    no = F.col(line_no) if isinstance(line_no, str) else line_no
    text = F.when(raw.endswith("\r"), raw.substr(F.lit(1), F.length(raw) - 1)).otherwise(raw)
    return F.when((no == 1) & text.startswith(_BOM), F.substring(text, 2, 1 << 30)).otherwise(text)


def _fields_with_quotes(text: Column) -> Column:
    """Fields as written of a line that holds quotes, matched in one pass from the end."""
    from_end = F.regexp_extract_all(F.concat(F.lit(","), F.reverse(text)), F.lit(_FIELD_FROM_END), 1)
    return F.transform(F.reverse(from_end), F.reverse)


def raw_fields(text: Column) -> Column:
    """Fields of one CSV line as written, quotes included; joined by commas they give the line again."""
    return F.when(text.contains('"'), _fields_with_quotes(text)).otherwise(F.split(text, ",", -1))


def unquoted(field: Column) -> Column:
    """A field's text: outer quotes removed, doubled quotes undone."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')).otherwise(field)


def split_fields(text: Column) -> Column:
    """Texts of the fields of one CSV line.

    Lines without a quote take a plain split on commas.  In a line cut off within quotes
    the fields before the open quote form one.
    """
    return F.when(text.contains('"'), F.transform(_fields_with_quotes(text), unquoted)).otherwise(F.split(text, ",", -1))


def _with_clean_text(csv_lines: DataFrame) -> DataFrame:
    return csv_lines.withColumn("_text", clean_line("line", "line_no"))


def delivery_headers(csv_lines: DataFrame) -> DataFrame:
    """One row per delivery: its header width and the position of each field."""
    heads = _with_clean_text(csv_lines).filter(F.col("line_no") == 1)
    heads = heads.withColumn("_hdr", split_fields(F.col("_text")))
    cols = [F.size("_hdr").alias("_width")]
    cols += [F.array_position("_hdr", header).cast("int").alias(f"_pos_{name}") for header, name in EXTRACT_HEADER]
    return heads.select(*DELIVERY, *cols)


def _data_lines(csv_lines: DataFrame) -> DataFrame:
    """Non-empty, non-header lines, split, joined with their delivery's header."""
    body = _with_clean_text(csv_lines).filter((F.col("line_no") != 1) & (F.col("_text") != ""))
    body = body.withColumn("_fields", split_fields(F.col("_text")))
    return body.join(delivery_headers(csv_lines), DELIVERY, "inner")


def _named_fields(df: DataFrame) -> list[Column]:
    out = []
    for _, name in EXTRACT_HEADER:
        pos = F.col(f"_pos_{name}")
        value = F.when(pos > 0, F.try_element_at("_fields", pos))
        out.append(F.when(value != "", value).alias(name))
    return out


def _fields_fit() -> Column:
    return F.size("_fields") == F.col("_width")


def parse_csv_lines(csv_lines: DataFrame) -> DataFrame:
    """Lines split into the eight named text fields by their delivery's header.

    Lines whose field count differs from the header's give no row here; they
    are listed by :func:`quarantine_csv_rows`.
    """
    parsed = _data_lines(csv_lines).filter(_fields_fit())
    return parsed.select("file_path", "landed_at", "line_no", *_named_fields(parsed))


TYPED = [
    ("quantity", "quantity", lambda t: truncated_integer(t, "int"), "bad_quantity"),
    ("invoice_date", "invoice_ts", invoice_timestamp, "bad_date"),
    ("unit_price", "unit_price", decimal_price, "bad_price"),
    ("customer_id", "customer_id", lambda t: truncated_integer(t, "bigint"), "bad_customer"),
]


def classified_lines(csv_lines: DataFrame) -> DataFrame:
    """Data lines with text fields, typed values (``_v_<name>``) and the first reason, if any."""
    data = _data_lines(csv_lines)
    named = data.select("file_path", "landed_at", "line_no", "line", "_fields", "_width", *_named_fields(data))
    typed = named.select(
        *named.columns, *[convert(F.col(text)).alias(f"_v_{out}") for text, out, convert, _ in TYPED]
    )
    reason = F.when(~_fields_fit(), F.lit("field_count"))
    for text, out, _, label in TYPED:
        reason = reason.when(F.col(text).isNotNull() & F.col(f"_v_{out}").isNull(), F.lit(label))
    return typed.withColumn("reason", reason)


def typed_from_text() -> list[Column]:
    """The eight invoice-line columns from text columns with the names of ``EXTRACT_HEADER``; invalid values are null."""
    typed = {text: convert(F.col(text)).alias(out) for text, out, convert, _ in TYPED}
    return [typed.get(name, F.col(name)) for _, name in EXTRACT_HEADER]


def typed_columns() -> list[Column]:
    """The eight invoice-line columns of :func:`classified_lines`."""
    return [
        "invoice_no",
        "stock_code",
        "description",
        F.col("_v_quantity").alias("quantity"),
        F.col("_v_invoice_ts").alias("invoice_ts"),
        F.col("_v_unit_price").alias("unit_price"),
        F.col("_v_customer_id").alias("customer_id"),
        "country",
    ]


def normalize_lines(csv_lines: DataFrame) -> DataFrame:
    """Parsed lines typed: INT quantity, TIMESTAMP_NTZ time, DECIMAL price, BIGINT customer."""
    fit = classified_lines(csv_lines).filter(_fields_fit())
    return fit.select("file_path", "landed_at", "line_no", *typed_columns())


def quarantine_csv_rows(csv_lines: DataFrame) -> DataFrame:
    """Malformed data lines with the first reason that applies and the raw text."""
    return classified_lines(csv_lines).filter(F.col("reason").isNotNull()).select(
        "file_path", "landed_at", "line_no", "reason", "line"
    )


def latest_deliveries(csv_lines: DataFrame) -> DataFrame:
    """Lines of the newest delivery of each file; older deliveries are dropped.

    The newest ``landed_at`` per file is a grouped ``max`` (one row per file)
    and is applied with a left-semi join.
    """
    newest = csv_lines.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
    return csv_lines.join(newest, DELIVERY, "left_semi")


def clean_lines(csv_lines: DataFrame) -> DataFrame:
    """Typed lines of every delivery, without the malformed ones."""
    return classified_lines(csv_lines).filter(F.col("reason").isNull()).select("file_path", "landed_at", "line_no", *typed_columns())


def ingest_csv_lines(csv_lines: DataFrame) -> DataFrame:
    """Clean typed lines of the newest delivery of every file (a multiset)."""
    return clean_lines(latest_deliveries(csv_lines)).drop("landed_at")


def late_csv_lines(csv_lines: DataFrame, min_lag_seconds: int = 3 * 86400) -> DataFrame:
    """Typed lines (every delivery) that landed more than ``min_lag_seconds`` after their invoice time.

    The invoice time is read as UTC; ``lag_hours`` is whole hours, rounded down.
    """
    from tillroll.functions.lines import ntz_epoch_seconds

    typed = normalize_lines(csv_lines).filter(F.col("invoice_ts").isNotNull())
    lag_micros = F.unix_micros("landed_at") - ntz_epoch_seconds("invoice_ts") * F.lit(1_000_000)
    return (
        typed.withColumn("_lag", lag_micros)
        .filter(F.col("_lag") > F.lit(min_lag_seconds * 1_000_000))
        .select(
            "file_path",
            "landed_at",
            "line_no",
            "invoice_ts",
            F.floor(F.col("_lag") / F.lit(3_600_000_000)).cast("bigint").alias("lag_hours"),
        )
    )


def delivery_summary(csv_lines: DataFrame) -> DataFrame:
    """Per file: deliveries, the newest one, and its data, good and bad line counts."""
    per_file = csv_lines.groupBy("file_path").agg(
        F.count_distinct("landed_at").alias("deliveries"),
        F.max("landed_at").alias("latest_landed_at"),
    )
    latest = classified_lines(latest_deliveries(csv_lines)).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("good_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
    )
    return per_file.join(latest, "file_path", "left").select(
        "file_path",
        "deliveries",
        "latest_landed_at",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("good_lines", F.lit(0)).cast("bigint").alias("good_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
    )


def read_landed_lines(spark, folder: str, *, single_files: bool = False) -> DataFrame:
    """Landed extract files under ``folder`` as extract lines: (file_path, landed_at, line_no, line).

    ``file_path`` is the extract's folder (a re-landed archive replaces the
    folder's part file, so the folder names the file across deliveries) and
    ``landed_at`` is the part file's modification time.  With ``single_files``
    every file is an extract of its own under its own path.  Lines are numbered
    without gathering a file into one task: the text source reads a file in
    splits, each split keeps file order, so a line's number is its position
    in its split plus the line counts of the file's earlier splits.
    """
    path = F.col("_metadata.file_path")
    raw = spark.read.text(folder).select(
        (path if single_files else F.regexp_extract(path, r"^(.*)/[^/]+$", 1)).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_path", "landed_at", "_split").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_path", "landed_at").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path", "landed_at", "_split", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("file_path", "landed_at", "_split").orderBy("_seq")
    numbered = raw.join(offsets, ["file_path", "landed_at", "_split"]).withColumn(
        "line_no", (F.col("_offset") + F.row_number().over(within)).cast("int")
    )
    return numbered.select("file_path", F.col("landed_at").cast("timestamp"), "line_no", "line")
