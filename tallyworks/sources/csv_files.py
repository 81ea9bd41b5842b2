"""Read and write UTF-8 CSV files with a header, in the dialect used by spreadsheets and pandas.

A file is splittable at any line unless a quoted field contains a line break. Embedded quotes are escaped by doubling,
so a multiline record starts and ends on lines with an odd number of quotes. One parallel scan counts those lines to
choose a read strategy for each file:

- files without multiline records are split as usual;
- small files with multiline records are each read by a single task;
- large files with multiline records are still split, and records are reassembled using a running count of those lines.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    ceil,
    col,
    collect_list,
    concat,
    from_csv,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    sort_array,
    struct,
    to_csv,
    trim,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tallyworks.operators.ordering import with_running_totals
from tallyworks.operators.prepare import (
    conform_to_schema,
    get_column_types,
    nan_to_null,
    union_by_name,
)

QUOTE_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = QUOTE_OPTIONS | {
    "mode": "FAILFAST",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}
INDEX_HEADER = ""
ROWS_PER_FILE = 250_000
# Up to this size, reading a file in a single task is faster than shuffling its lines.
MAX_SINGLE_TASK_BYTES = 256 << 20


def write_csv(df: DataFrame, output_dir: str, name: str, index: bool = False) -> str:
    """Write a directory of CSV files and return its path. ``index`` prepends an unnamed row ID column."""
    path = f"{output_dir}/{name}"
    if index:
        df = df.select(monotonically_increasing_id().alias(INDEX_HEADER), "*")
    df.write.mode("overwrite").options(
        **QUOTE_OPTIONS,
        emptyValue="",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path, header=True)
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    index: bool = False,
    line_breaks: bool | None = None,
    one_task_bytes: int = MAX_SINGLE_TASK_BYTES,
) -> DataFrame:
    """Read a CSV file or directory, failing on a header mismatch or a malformed value.

    Empty strings and NaN become null, and ``index`` drops a leading unnamed column. The scan for multiline records
    is skipped if ``line_breaks`` is False, or if it is None and the schema has no string columns.
    """
    # pandas writes integer columns as floats (1.0, 0.0) when they contain missing values.
    int_columns = {field.name for field in schema if field.dataType == IntegerType()}
    fields = [
        StructField(field.name, DoubleType()) if field.name in int_columns else field
        for field in schema
    ]
    file_schema = StructType([StructField(INDEX_HEADER, StringType())] * index + fields)
    if line_breaks is None:
        line_breaks = any(field.dataType == StringType() for field in schema)

    # Safe to collect: one small row per file, comparable to the file listing Spark keeps for any scan.
    files = profile_csv_files(spark, path).collect() if line_breaks else []
    splittable, small_multiline, large_multiline = [], [], []
    for file in files:
        group = (
            splittable
            if not file.broken_records
            else small_multiline if file.size <= one_task_bytes else large_multiline
        )
        group.append(_escape_glob_path(file.uri))
    if not small_multiline and not large_multiline:
        splittable = [path]
    dfs = [
        spark.read.options(**READ_OPTIONS).csv(
            paths,
            file_schema,
            header=True,
            enforceSchema=False,
            multiLine=paths is small_multiline,
        )
        for paths in (splittable, small_multiline)
        if paths
    ]
    dfs += (
        [_read_multiline_csv(spark, large_multiline, file_schema)]
        if large_multiline
        else []
    )
    return union_by_name(
        conform_to_schema(nan_to_null(df), get_column_types(schema)) for df in dfs
    )


def profile_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``uri``, ``size`` and multiline record count (``broken_records``) of each non-empty file."""
    return (
        _read_lines(spark, [path])
        .groupBy("uri", "size")
        .agg(ceil(F.sum("is_odd") / 2).alias("broken_records"))
    )


def _read_lines(
    spark: SparkSession, paths: Sequence[str], ending: str | None = None
) -> DataFrame:
    return spark.read.text(list(paths), lineSep=ending).selectExpr(
        "_metadata.file_path as uri",
        "_metadata.file_size as size",
        "_metadata.file_block_start as split",
        "value as line",
        """regexp_count(value, '"') % 2 as is_odd""",
    )


def _read_multiline_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Parse CSV files containing multiline records, distributing every step across tasks."""
    lines = _read_lines(spark, paths, ending="\n").withColumn(
        "order", monotonically_increasing_id()
    )
    numbered = with_running_totals(
        lines, ["uri"], [asc("split"), asc("order")], number=lit(1), odd=col("is_odd")
    )
    is_fragment = (col("is_odd") == 1) | (col("odd") % 2 == 1)
    merged = array_join(
        sort_array(collect_list(struct("number", "line")))["line"], "\n"
    )
    fragments = numbered.where(is_fragment).groupBy(
        "uri", ceil(col("odd") / 2).alias("pair")
    )
    records = union_by_name(
        [
            numbered.where(~is_fragment),
            fragments.agg(F.min("number").alias("number"), merged.alias("line")),
        ]
    )

    record = regexp_replace("line", r"\r\z", "")
    column_names = [f"column_{i}" for i in range(len(schema))]
    ddl = ", ".join(
        f"{name} {field.dataType.simpleString()}"
        for name, field in zip(column_names, schema)
    )
    header = from_csv(
        record, ", ".join(f"{name} string" for name in column_names), READ_OPTIONS
    )
    expected_header = struct(
        *(lit(name.lower() or None).cast("string") for name in schema.names)
    )
    header_matches = lower(to_csv(header)) == to_csv(expected_header)
    header_error = raise_error(
        concat(lit(f"The header is not {','.join(schema.names)} in "), "uri")
    )
    is_data_row = (
        when(col("number") > 1, trim(record) != "")
        .when(header_matches, False)
        .otherwise(header_error)
    )
    return (
        records.where(is_data_row)
        .select(inline(array(from_csv(record, ddl, READ_OPTIONS))))
        .toDF(*schema.names)
    )


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob metacharacters so that Spark treats it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))
