"""Drop lines that many pages of a site repeat, such as menus and footers.

A line is judged by the share of its own host's pages that contain it, so the
same words can be boilerplate on one site and content on another. Lines travel
as hashes. The visible text is taken out of the html once and written to shared
storage, and page texts move once, for the final clean-up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.storage import saved

# elements that start a new line of visible text
BLOCKS = ("address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
          "head header hr html li main nav ol option p pre section table td th title tr ul").split()


def visible_lines(html: Column) -> Column:
    """Non-empty lines of visible text; scripts, styles, comments and tags are left out, to the end if unclosed."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)", " ")
    text = F.regexp_replace(text, rf"(?i)</?(?:{'|'.join(BLOCKS)})\b[^>]*>", "\n")
    text = F.regexp_replace(F.regexp_replace(text, r"<[/!?a-zA-Z][^>]*>", ""), r"[ \t\r\f\xA0]+", " ")
    return F.array_remove(F.split(F.trim(text), r" ?\n[ \n]*"), "")


def host_of(url: Column) -> Column:
    """Lower-case host name, or an empty string where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def drop_site_lines(pages: DataFrame, most: float = 0.15, fewest_pages: int = 3) -> DataFrame:
    """Visible text of each page without its site's boilerplate.

    Returns page_id, host, text, n_lines and n_dropped. A line goes from every
    page if more than the share ``most`` of its host's pages contain it, and at
    least ``fewest_pages`` do; on smaller sites repetition says little. Articles
    rarely share a line with one page in seven, while menus and footers often
    differ between the sections of a site and so miss a higher share. Lines are
    compared without regard to case and runs of blanks. Pages without a host
    form one site. Null html has no lines and an empty text. Repeated rows count
    as pages of their own. An empty table gives an empty result.
    """
    rows = saved(pages.select("page_id", host_of(F.col("url")).alias("host"), F.xxhash64("url", "html").alias("page_key"),
                              visible_lines(F.coalesce("html", F.lit(""))).alias("lines")), "page-lines")
    hashed = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(F.lower(line))))
    lines = rows.select("host", "page_key", F.explode_outer(hashed).alias("line"))
    frequent = lines.groupBy("host", "line").agg(F.count("line").alias("n")).where(F.col("n") >= fewest_pages)
    totals = rows.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    boilerplate = frequent.join(totals, "host").where(F.col("n") > most * F.col("pages")).select("host", "line")
    # a page's own boilerplate lines, no more than it has lines
    drops = lines.join(boilerplate, ["host", "line"]).groupBy("page_key").agg(F.collect_set("line").alias("drops"))
    cleaned = rows.join(drops, "page_key", "left").select(
        "page_id", "host", F.coalesce("drops", F.array().cast("array<bigint>")).alias("drops"),
        "lines")
    kept = F.filter("lines", lambda line: ~F.array_contains("drops", F.xxhash64(F.lower(line))))
    return cleaned.select("page_id", "host", kept.alias("kept"), F.size("lines").alias("n_lines")).select(
        "page_id", "host", F.array_join("kept", "\n").alias("text"), "n_lines",
        (F.col("n_lines") - F.size("kept")).alias("n_dropped"))


def run_site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages without the lines their sites repeat."""
    return drop_site_lines(spark.read.parquet(f"{tables_dir}/pages.parquet"))
