"""Drop lines that many pages of one site repeat: menus, banners, notices.

Each site is judged by itself: a line's number of pages over the site's number of pages. Both
counts are combined in every task before they are shuffled, so a site that holds a third of
all pages costs no more than its distinct lines. The dropped lines of a site are few by
construction, at most its lines per page over ``max_ratio``, and travel as hashes.

Copies of one text repeat its lines too, but those are content. A second look at the repeated lines
tells them apart. Pages made up almost wholly of such lines are left out of a second count, which a
menu passes by the site's other pages and the text of a copied article does not. Where menus fill
almost all of every page, lines that stand in most of the site's different texts are dropped as
well: exact copies are one text, and near copies of one article are not most of a site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.steps import Steps

MAX_RATIO = 0.08
MIN_PAGES = 5
#: A line in so many of a site's different texts belongs to the site, whatever else they hold.
MOST_TEXTS = 0.5
#: Pages that share six sevenths of their text with each other are near duplicates.
COPIED = 6 / 7


def _line_keys(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def _common_lines(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """host and those of its pages' ``keys`` that more than ``max_ratio`` of the pages hold."""
    totals = pages.groupBy("host").agg(F.count("*").alias("total"))
    lines = pages.select("host", F.explode(F.array_distinct("keys")).alias("line")).where("line is not null")
    counts = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    return counts.join(totals, "host").where(F.col("n") > max_ratio * F.col("total")).groupBy("host").agg(F.collect_list("line").alias("lines"))


def _has_own_text(text: Column, lines: Column) -> Column:
    """Whether more than copies usually differ in is left of a text without ``lines``."""
    every = F.transform(F.split(text, "\n"), lambda line: F.trim(line))
    own = F.filter(every, lambda line: ~F.array_contains(lines, F.xxhash64(line)))
    return F.coalesce(F.length(F.array_join(own, "")) >= (1 - COPIED) * F.length(F.array_join(every, "")), F.lit(True))


def repeated_lines(docs: DataFrame, host_column: str = "source", text_column: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """host and the hashes of its lines that more than ``max_ratio`` of its pages contain.

    A line counts once for a page, without the spaces around it, and from ``min_pages`` pages
    on; blank lines never count. It must also pass among the pages that have text of their own
    beside such lines, or stand in more than ``MOST_TEXTS`` of the site's different texts. Rows
    without a host belong to no site.
    """
    pages = docs.select(F.col(host_column).alias("host"), F.col(text_column).alias("text")).where("host is not null")
    steps, keys = Steps(docs, "repeated-lines"), _line_keys(F.col("text"))
    found = steps.keep("lines", _common_lines(pages.select("host", keys.alias("keys")), max_ratio, min_pages))
    marked = pages.join(found, "host").select(
        "host", F.xxhash64("text").alias("print"), F.array_intersect(keys, "lines").alias("keys"), _has_own_text(F.col("text"), F.col("lines")).alias("own")
    )
    # One row for each different text of a site; copies of it only add to the counts.
    texts = steps.keep("texts", marked.groupBy("host", "print", "own", "keys").agg(F.count("*").alias("pages")))
    totals = texts.groupBy("host").agg(F.count("*").alias("texts"), F.sum(F.when(F.col("own"), F.col("pages"))).alias("own_pages"))
    lines = texts.select("host", "own", "pages", F.explode("keys").alias("line"))
    lines = lines.groupBy("host", "line").agg(F.count("*").alias("n_texts"), F.sum(F.when(F.col("own"), F.col("pages"))).alias("n_own")).join(totals, "host")
    on_pages = (F.col("n_own") >= min_pages) & (F.col("n_own") > max_ratio * F.col("own_pages"))
    in_texts = (F.col("n_texts") >= min_pages) & (F.col("n_texts") > MOST_TEXTS * F.col("texts"))
    return lines.where(on_pages | in_texts).groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, host_column: str = "source", text_column: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES, dropped_column: str | None = None) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` finds; no row is lost.

    ``dropped_column`` adds the number of lines dropped. Null texts, pages without a host and
    pages that consist of such lines alone stay as they are.
    """
    found = Steps(docs, "boilerplate").keep("lines", repeated_lines(docs, host_column, text_column, max_ratio, min_pages))
    packed = docs.select(F.struct("*").alias("page"))
    page, lines = F.col("page"), F.split(F.col("page")[text_column], "\n")
    joined = packed.join(found, page[host_column] == F.col("host"), "left")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("lines", F.xxhash64(F.trim(line))), F.lit(False)))
    changed = F.col("lines").isNotNull() & F.exists(kept, lambda line: F.trim(line) != "")
    text = F.when(changed, F.array_join(kept, "\n")).otherwise(page[text_column])
    columns = [(text if c == text_column else page[c]).alias(c) for c in docs.columns if c != dropped_column]
    if dropped_column:
        columns.append(F.when(changed, F.size(lines) - F.size(kept)).otherwise(0).alias(dropped_column))
    return joined.select(*columns)
