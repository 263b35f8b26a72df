"""Report writers: ordered CSV with a header, or plain bracketed text.

A report is small (one row per artist, year or term), so a single output
file is practical: the sorted result is coalesced to one partition, which
keeps the sort order, written, and its one part file moved to the final
name.  Without ``single_file`` the ordered parts are left as Spark wrote
them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.functions.text import bracket_line, pair_line
from songlake.sinks import files


def run_stamp(now: dt.datetime | None = None) -> str:
    """``yyyyMMddHHmm`` stamp shared by all reports of one run."""
    return (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d%H%M")


_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "quoteAll": "false",
}


def _single_file(df: DataFrame, base: str, filename: str, writer, empty_text: str = "") -> str:
    spark = df.sparkSession
    target = f"{base.rstrip('/')}/{filename}"
    if files.path_exists(spark, target):  # said before any work is done
        raise FileExistsError(target)
    tmp = files.temp_sibling(base, "writing")
    try:
        writer(df.coalesce(1).write.mode("errorifexists"), tmp)
        parts = [n for n in files.list_names(spark, tmp) if n.startswith("part-")]
        if len(parts) == 1:
            if not files.rename(spark, f"{tmp}/{parts[0]}", target):
                raise OSError(f"could not move report to {target}")
        else:  # an empty result writes no part file
            files.write_text_file(spark, target, empty_text, overwrite=False)
    finally:
        files.remove_own_folder(spark, tmp)
    return target


def write_report_csv(df: DataFrame, base: str, name: str, stamp: str | None = None, single_file: bool = False) -> str:
    """Write an ordered report as CSV with a header.

    As one file it is ``<base>/<name>_output_<stamp>.txt``.  Returns the path.
    """
    stamp = stamp or run_stamp()
    if not single_file:
        out = f"{base.rstrip('/')}/{name}_output_{stamp}"
        df.write.options(**_CSV_OPTIONS).csv(out)
        return out
    header = ",".join(df.columns) + "\n"
    return _single_file(
        df, base, f"{name}_output_{stamp}.txt", lambda w, p: w.options(**_CSV_OPTIONS).csv(p), header
    )


def report_lines(df: DataFrame, style: str = "row") -> DataFrame:
    """One text line per row: ``[a,b,c]`` (style ``row``) or ``(a,b)``
    (style ``pair``), NULL written as ``null``, nothing quoted."""
    cols = [F.col(c) for c in df.columns]
    if style == "row":
        line = bracket_line(*cols)
    elif style == "pair":
        if len(cols) != 2:
            raise ValueError("pair style needs exactly two columns")
        line = pair_line(*cols)
    else:
        raise ValueError(f"unknown style {style!r}")
    return df.select(line.alias("value"))


def write_report_text(df: DataFrame, base: str, name: str, style: str = "row", single_file: bool = False) -> str:
    """Write an ordered report as plain lines; as one file it is
    ``<base>/<name>_output.txt``.  Returns the path."""
    lines = report_lines(df, style)
    if not single_file:
        out = f"{base.rstrip('/')}/{name}_output"
        lines.write.text(out)
        return out
    return _single_file(lines, base, f"{name}_output.txt", lambda w, p: w.text(p))
