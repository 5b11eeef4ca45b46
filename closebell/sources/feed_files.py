"""Parse raw feed files: CSV text with a header row that lists the columns in any order.

Column layouts vary between files, which Spark's CSV reader cannot handle in one scan. Each file's header is
resolved to field positions once, and its lines are then split and cast with built-in expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    count_if,
    floor,
    get,
    instr,
    least,
    length,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    when,
)

from closebell.functions.barrier import expand_struct_once
from closebell.functions.dates import trade_date
from closebell.schemas import DOUBLE, FEED_FILES, LONG, PRICE_FEED, TIMESTAMP
from closebell.settings import EQUITY_SERIES

# Maps each feed column to its header name in the source files.
COLUMN_HEADERS = {
    "symbol": "SYMBOL",
    "series": "SERIES",
    "bar_ts": "DATE",
    "open": "OPEN",
    "high": "HIGH",
    "low": "LOW",
    "close": "CLOSE",
    "prev_close": "PREV. CLOSE",
    "vwap": "VWAP",
    "volume": "VOLUME",
}
OPTIONAL_COLUMNS = ("prev_close",)

_LINES_PER_CHUNK = 10_000

# Required format for each data type. Spark's casts alone would also accept "1d" or a bare year.
_TYPE_PATTERNS = {
    TIMESTAMP: r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?Z",
    DOUBLE: r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)|NaN",
    LONG: r"[+-]?\d+",
}
_PARSE_ERROR_REASONS = {TIMESTAMP: "bad_date", DOUBLE: "bad_price", LONG: "bad_volume"}
_COLUMN_TYPES = {
    name: PRICE_FEED[name].dataType
    for name in COLUMN_HEADERS
    if PRICE_FEED[name].dataType in _TYPE_PATTERNS
}
_TYPED_FIELDS_PATTERN = (
    r"\A"
    + ",".join(
        f"(?:{_TYPE_PATTERNS[data_type]})?" for data_type in _COLUMN_TYPES.values()
    )
    + r"\z"
)


def read_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files under a directory into the ``feed_files`` table's columns, using their paths as sortable IDs."""
    files_df = spark.read.text(input_dir, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_modification_time").cast(TIMESTAMP).alias("landed_at"),
        col("value").alias("content"),
    )


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Parse each line after the header into a row of typed feed columns. A file with no data lines still produces one row.

    ``readable`` is true if the file has every required column. ``is_good`` is true if the line is a
    well-formed record, and is null for blank lines and unreadable files. ``reason`` explains
    why a line or file is skipped. An unreadable file produces a single row with its header in ``line``.
    """
    raw_fields = (
        get("cells", col("at")[name] - 1).alias(name) for name in COLUMN_HEADERS
    )
    is_record = col("readable") & (col("line") != "")
    is_complete = when(is_record, size("cells") == col("width")).alias("complete")
    # Repartition so that a very large file is not parsed by a single task. Parsing a line costs far more than shuffling it.
    repartitioned_df = _explode_lines(files_df).repartition(
        "file_id", floor(col("line_number") / _LINES_PER_CHUNK)
    )
    split_df = repartitioned_df.withColumn("cells", split("line", ","))
    source_cols = "file_id", "file_name", "landed_at", "readable", "line_number", "line"
    fields_df = split_df.select(
        *source_cols, expand_struct_once(struct(is_complete, *raw_fields))
    )
    typed_cols = {
        name: when(col(name) != "", col(name).try_cast(PRICE_FEED[name].dataType))
        for name in COLUMN_HEADERS
    }
    is_well_formed = array_join(array(*_COLUMN_TYPES), ",", "").rlike(
        _TYPED_FIELDS_PATTERN
    )
    # These columns can match the pattern and still fail to cast, e.g. 30 February or an integer that overflows 64 bits.
    for name in ("bar_ts", "volume"):
        is_well_formed &= (col(name) == "") | typed_cols[name].isNotNull()
    is_good = when(col("complete"), is_well_formed).otherwise(col("complete"))

    def get_parse_error(name: str) -> Column:
        is_parseable = (
            col(name).rlike(rf"\A(?:{_TYPE_PATTERNS[_COLUMN_TYPES[name]]})\z")
            & typed_cols[name].isNotNull()
        )
        return when(
            (col(name) != "") & ~is_parseable, _PARSE_ERROR_REASONS[_COLUMN_TYPES[name]]
        )

    skip_reason = (
        when(
            ~col("readable"),
            when(col("line").isNull(), "empty_file").otherwise("missing_columns"),
        )
        .when(~col("complete"), "field_count")
        .when(~is_good, coalesce(*map(get_parse_error, _COLUMN_TYPES)))
    )
    return fields_df.withColumns(
        {"is_good": is_good, "reason": skip_reason, **typed_cols}
    ).drop("complete")


def get_skipped_lines(lines_df: DataFrame) -> DataFrame:
    """Return the ``reason`` and ``raw_text`` of skipped lines and files. The header is line 1; line 0 denotes a whole file."""
    line_number = (
        when(col("readable"), col("line_number") + 2)
        .otherwise(0)
        .cast("long")
        .alias("line_number")
    )
    skipped_df = lines_df.filter(col("reason").isNotNull())
    return skipped_df.select(
        "file_id", "file_name", line_number, "reason", col("line").alias("raw_text")
    )


def get_valid_records(lines_df: DataFrame) -> DataFrame:
    """Return the well-formed records as feed rows, with a ``feed_id`` that sorts by file and then by line."""
    return lines_df.filter("is_good").select(
        struct("file_id", "line_number").alias("feed_id"), "landed_at", *COLUMN_HEADERS
    )


def build_file_report(lines_df: DataFrame) -> DataFrame:
    """Summarize each file: read status, valid and malformed record counts, and its equity rows' date range and volume."""
    is_good = col("is_good")
    is_equity = is_good & (col("series") == EQUITY_SERIES)
    equity_trade_date = when(is_equity, trade_date(col("bar_ts")))
    return lines_df.groupBy("file_id").agg(
        when(bool_or("readable"), "read").otherwise("skipped").alias("status"),
        count_if(is_good).alias("good_records"),
        count_if(~is_good).alias("bad_records"),
        count_if(is_equity).alias("eq_records"),
        F.min(equity_trade_date).alias("first_date"),
        F.max(equity_trade_date).alias("last_date"),
        F.sum(when(is_equity, col("volume"))).alias("total_volume"),
    )


def _explode_lines(files_df: DataFrame) -> DataFrame:
    """Explode each readable file into its data lines, along with the header's field count and column positions."""
    header = regexp_extract("content", r"\A([^\n]*?)(\r?\n|\z)", 1)
    positions = [
        array_position("header", header_name).cast("int").alias(name)
        for name, header_name in COLUMN_HEADERS.items()
    ]
    layout = struct(size("header").alias("width"), struct(*positions).alias("at"))
    layout_df = files_df.withColumn("header", split(header, ",")).select(
        *FEED_FILES.names, expand_struct_once(layout)
    )
    required_positions = [
        col("at")[name] for name in COLUMN_HEADERS if name not in OPTIONAL_COLUMNS
    ]
    body = substring(
        "content", nullif(instr("content", "\n"), lit(0)) + 1, length("content")
    )
    lines = when(col("readable"), split(body, r"\r?\n")).when(
        col("content") != "", array(header)
    )
    return layout_df.withColumn(
        "readable", coalesce(least(*required_positions) > 0, lit(False))
    ).select(
        "file_id",
        "file_name",
        "landed_at",
        "readable",
        "width",
        "at",
        posexplode_outer(lines).alias("line_number", "line"),
    )
