"""Removes a site's boilerplate lines: menus, banners and notices.

For every site, the pages that contain a line are divided by the site's pages.
Lines above a ratio are dropped from the site's texts. A page that a site
serves several times counts once on both sides, so that an often copied page
does not turn into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.staging import stored

# Share of a site's pages above which a line is boilerplate, and how sure that must
# be, in standard deviations. One page can't prove a share of a tenth, two can.
RATIO = 0.1
CERTAINTY = 3.01


def least_share(found: Column, pages: Column, certainty: float = CERTAINTY) -> Column:
    """The lower confidence bound (Wilson's) of the share of a site's pages
    that have a line, which ``found`` of the ``pages`` seen have."""
    square = certainty * certainty
    share = found / pages
    spread = certainty * F.sqrt(share * (1 - share) / pages + F.lit(square) / (4 * pages * pages))
    return (share + F.lit(square) / (2 * pages) - spread) / (1 + F.lit(square) / pages)


def _hashed(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def drop_boilerplate(
    pages: DataFrame,
    host: Column,
    text_column: str = "text",
    ratio: float = RATIO,
) -> DataFrame:
    """``pages`` without the lines that more than ``ratio`` of the pages of
    their ``host`` contain, and ``lines_dropped``, how many each page lost.

    A line goes if the lower confidence bound of its share exceeds ``ratio`` (see
    :func:`least_share`), and it is on two pages at least. This one law serves hosts of
    every size: menus of two pages go, and so do lines on a fifth of a hundred pages.

    Lines compare without outer spaces; blank lines always stay. Pages with a
    null host or null text are returned as they are. A page that holds nothing
    but boilerplate keeps its row with an empty text. Other columns stay.

    Only hashes of lines are shuffled to be counted. What comes back per host
    is short: at most the mean number of lines of a page, divided by ``ratio``.
    """
    text = F.col(text_column)
    blank = F.xxhash64(F.lit(""))
    distinct = stored(
        pages.where(text.isNotNull())
        .select(
            host.alias("host"),
            F.unhex(F.md5(text)).alias("page"),
            F.array_remove(F.array_distinct(F.transform(F.split(text, "\n"), _hashed)), blank).alias("lines"),
        )
        .where("host is not null")
        .groupBy("host", "page")
        .agg(F.first("lines").alias("lines")),
        "lines",
    )
    totals = distinct.groupBy("host").agg(F.count("*").alias("pages"))
    boilerplate = (
        distinct.select("host", F.explode("lines").alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("found"))
        .where(F.col("found") >= 2)
        .join(totals, "host")
        .where(least_share(F.col("found"), F.col("pages")) > ratio)
        .groupBy(F.col("host").alias("_host"))
        .agg(F.collect_list("line").alias("_boilerplate"))
    )
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("_boilerplate", _hashed(line)))
    return (
        pages.withColumn("_site", host)
        .join(stored(boilerplate, "boilerplate"), F.col("_site") == F.col("_host"), "left")
        .withColumn("_kept", F.when(F.col("_boilerplate").isNotNull(), kept))
        .withColumn("lines_dropped", F.when(F.col("_kept").isNotNull(), F.size(lines) - F.size("_kept")).otherwise(0))
        .withColumn(text_column, F.coalesce(F.array_join("_kept", "\n"), text))
        .drop("_site", "_host", "_boilerplate", "_kept")
    )


def html_lines(html: Column) -> Column:
    """The visible text of raw HTML, one line per element, without outer white
    space and empty lines.

    Scripts, styles and comments are hidden; one that is never closed hides the rest,
    as it does in browsers. No pattern reads a part of the page twice, so broken pages
    of any length take linear time.
    """
    hidden = r"(?is)<(script|style)\b.*?(?:</\1\s*+>|\z)|<!--.*?(?:-->|\z)"
    bare = F.regexp_replace(F.regexp_replace(html, hidden, "\n"), r"<[^<>]*+>", "\n")
    lines = F.transform(F.split(bare, "\n"), lambda line: F.trim(line, F.lit(" \t\r\f\u000b")))
    return F.array_join(F.array_remove(lines, ""), "\n")
