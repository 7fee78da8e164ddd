"""The report's CSV export: ';'-separated, with a header, encoded in Windows-1251.

The export is written as sorted part files (one per id range, read in name
order), the header sorted in as the first line of the first part. Text that
Windows-1251 cannot encode keeps the whole export from being written.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell import runtime
from dwell import statuses as st
from dwell.functions.labels import not_windows_1251
from dwell.functions.timefns import format_duration
from dwell.operators.sequence import global_rank

ENCODING = "windows-1251"
_NULL_MARK = "\u0001"
_WRITE_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "encoding": ENCODING,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


@contextmanager
def _legacy_charsets(spark: SparkSession):
    key = "spark.sql.legacy.javaCharsets"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def export_text(report: DataFrame) -> DataFrame:
    """The report as twelve text columns, durations as ``[-]HH:MM:SS``."""
    text = {
        "id": F.col("id").cast("string"),
        "close_date": F.col("close_date").cast("string"),
        "wrk_t_minstr": format_duration("wrk_t_minstr"),
        "wrk_t_all": format_duration("wrk_t_all"),
    }
    return report.select(*[text.get(c, F.col(c)).alias(c) for c in st.REPORT_COLUMNS])


def export_lines(report: DataFrame) -> DataFrame:
    """The lines of an export: ``line_no`` (2 for the first row), the text columns, and ``blocked``.

    A row is blocked if any of its fields has a character outside Windows-1251.
    """
    blocked = not_windows_1251(F.concat_ws("", *st.REPORT_COLUMNS))
    # written first, since a global sort reads its input twice
    text = runtime.write_and_reload(export_text(report).withColumn("blocked", blocked), "export-text")
    ranked = global_rank(text, [F.col("id").cast("long")], "_rank")
    return ranked.select((F.col("_rank") + 1).alias("line_no"), *st.REPORT_COLUMNS, "blocked")


def sink_report_csv(report: DataFrame, path: str) -> DataFrame:
    """Write the export to ``path``, replacing it, and return its lines as ``export_lines`` does.

    One blocked row fails the export as a whole: then nothing is written, and
    the returned lines tell which rows are to blame. After a successful export
    they are read back from the files.
    """
    spark = report.sparkSession
    lines = export_lines(report)
    if not lines.filter("blocked").isEmpty():
        return lines
    header = spark.range(1).select(F.lit(1).cast("long").alias("line_no"), *[F.lit(c).alias(c) for c in st.REPORT_COLUMNS])
    ordered = header.unionByName(lines.drop("blocked")).orderBy("line_no").drop("line_no")
    with _legacy_charsets(spark):
        ordered.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    return read_report_csv(spark, path).withColumn("blocked", F.lit(False))


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of an export, quotes honoured, with ``line_no`` (2 for the first data line)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in st.REPORT_COLUMNS])
    with _legacy_charsets(spark):
        rows = (
            spark.read.schema(schema)
            .options(sep=";", quote='"', escape='"', encoding=ENCODING, multiLine="true", nullValue=_NULL_MARK)
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path)
            .select("*", F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_pos"))
        )
        ranked = global_rank(rows, [F.col("_file"), F.col("_pos")], "line_no")
    return ranked.filter(F.col("line_no") > 1).select("line_no", *st.REPORT_COLUMNS)
