"""Boilerplate lines: lines that stand on a large share of one site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablescope.session import stored


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _mark(line: Column) -> Column:
    """A hash of the line without white space around it."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\f\x0b")))


def common_lines(docs: DataFrame, site_col: str, text_col: str, ratio: float, unseen: float) -> DataFrame:
    """``(site, common)``: hashes of the lines on more than ``ratio`` of a site's pages.

    Every site counts as having ``unseen`` more pages, without the line. Pages
    of a site with equal texts count as one page. ``common`` holds at most
    (lines of an average page / ratio) hashes, whatever the site's size.
    """
    text = docs[text_col]
    marks = F.filter(F.transform(_lines(text), lambda x: F.when(F.btrim(x, F.lit(" \t\r\f\x0b")) != "", _mark(x))),
                     lambda x: x.isNotNull())
    pages = docs.select(docs[site_col].alias("site"), F.xxhash64(text).alias("page"), F.array_distinct(marks).alias("marks"))
    pages = pages.where("marks IS NOT NULL").dropDuplicates(["site", "page"])
    # The NULL mark of every page counts the site's pages.
    counts = (pages.select("site", F.explode(F.concat("marks", F.array(F.lit(None).cast("long")))).alias("mark"))
              .groupBy("site", "mark").agg(F.count("*").alias("n")))
    total = counts.where("mark IS NULL").select(F.col("site").alias("s"), F.col("n").alias("total"))
    return (counts.where(F.col("mark").isNotNull() & (F.col("n") > ratio * unseen))
            .join(total, F.col("site").eqNullSafe(F.col("s"))).where(F.col("n") > ratio * (F.col("total") + unseen))
            .groupBy("site").agg(F.collect_list("mark").alias("common")))


def drop_common_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text", ratio: float = 0.1,
                      unseen: float = 25, dropped_col: str | None = None) -> DataFrame:
    """``docs`` with the boilerplate lines of each site cut from its texts.

    A line goes if (pages with it) / (pages + ``unseen``) is more than
    ``ratio``, over the site's distinct pages. The pages added to every site
    stand for those not seen: the fewer pages there are, the larger the share
    of them that must hold the line. By default that is all of 3 pages, 4 of
    14 and 103 of 1,000; two pages never say enough, since near copies would
    lose their text. White space around a line does not matter, and blank lines
    stay. Rows keep their other columns and are never dropped, even if nothing
    is left of the text. A NULL site is a site of its own; a NULL
    text stays NULL. ``dropped_col`` names a column for the number of lines cut.
    """
    # Stored, its size is known before the join: while it is small, the texts need no shuffle.
    found = stored(common_lines(docs, site_col, text_col, ratio, unseen), "common-lines").select(
        F.col("site").alias("__site"), F.col("common").alias("__common"))
    joined = docs.join(found, docs[site_col].eqNullSafe(F.col("__site")), "left")
    lines = _lines(docs[text_col])
    kept = F.when(F.col("__common").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains("__common", _mark(x))))
    text = F.when(F.col("__common").isNull(), docs[text_col]).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == text_col else docs[c] for c in docs.columns if c != dropped_col]
    if dropped_col:
        columns.append(F.coalesce(F.size(lines) - F.size(kept), F.lit(0)).cast("long").alias(dropped_col))
    return joined.select(*columns)
