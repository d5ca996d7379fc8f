"""Update-run logs: de-duplication, noise flags and error alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorlens.functions.columns import NOISE_LINE, utc_date


def is_noise(stream: str = "stream", line: str = "line") -> Column:
    """Known-noise output: the clean-tree message on the out stream."""
    return F.coalesce(
        (F.col(stream) == "out") & (F.trim(F.col(line)) == NOISE_LINE), F.lit(False)
    )


def log_rows(log_lines: DataFrame) -> DataFrame:
    """One row per (run, stream, line_no) with the noise flag and UTC day."""
    return log_lines.dropDuplicates(["run", "stream", "line_no"]).select(
        "run",
        "stream",
        "line_no",
        "logged_at",
        "line",
        is_noise().alias("noise"),
        utc_date("logged_at").alias("day"),
    )


def error_text(lines: Column) -> Column:
    """Lines of an ``array<struct<line_no, line>>`` joined in line order."""
    return F.array_join(
        F.transform(F.array_sort(lines), lambda x: x["line"]), "\n"
    )


def backup_run_alerts(log_lines: DataFrame) -> DataFrame:
    """Runs with error output: ``run, n_lines, text, n_out``.

    ``n_out`` counts the run's out lines that are neither noise nor blank;
    equal text on two lines counts twice, as it does among the errors.
    """
    rows = log_rows(log_lines)
    per_run = rows.groupBy("run").agg(
        F.count_if(F.col("stream") == "err").alias("n_lines"),
        F.collect_list(
            F.when(F.col("stream") == "err", F.struct("line_no", "line"))
        ).alias("err"),
        F.count_if(
            (F.col("stream") == "out") & ~F.col("noise") & (F.trim(F.col("line")) != "")
        ).alias("n_out"),
    )
    return per_run.filter(F.col("n_lines") > 0).select(
        "run", "n_lines", error_text(F.col("err")).alias("text"), "n_out"
    )


def filtered_update_output(log_lines: DataFrame) -> DataFrame:
    """Out lines of every run without the known noise, in line order."""
    return (
        log_rows(log_lines)
        .filter((F.col("stream") == "out") & ~F.col("noise"))
        .select("run", "line_no", "line")
    )


# --------------------------------------------------------------------------
# Test SQL (DuckDB dialect over the input tables) stating the same results
# --------------------------------------------------------------------------

BACKUP_RUN_ALERTS_SQL = """
WITH r AS (
  SELECT run, stream, line_no, any_value(line) AS line FROM log_lines GROUP BY ALL
)
SELECT run,
  count(*) FILTER (WHERE stream = 'err') AS n_lines,
  string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE stream = 'err') AS text,
  count(*) FILTER (WHERE stream = 'out' AND trim(line) <> ''
                   AND trim(line) <> 'nothing to save, working tree clean') AS n_out
FROM r GROUP BY run HAVING count(*) FILTER (WHERE stream = 'err') > 0"""

BACKUP_LOG_INGEST_SQL = """
SELECT run, stream, line_no, any_value(logged_at) AS logged_at, any_value(line) AS line,
  stream = 'out' AND trim(any_value(line)) = 'nothing to save, working tree clean' AS noise
FROM log_lines GROUP BY run, stream, line_no"""
