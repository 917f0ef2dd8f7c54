"""Line dedup by site-relative frequency: lines that a large share of a host's pages repeat are boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.storage import stored
from railyard.sources.tables import read_table

BANDS, BAND_LINES = 16, 3  # a page's sketch, which only names the pages to compare
COPY_LINES = 0.8  # share of their distinct lines that copies have in common


def _line_keys(lines: Column) -> Column:
    """One number per distinct line, blank at its ends or not; blank lines have none."""
    keys = F.transform(lines, lambda x: F.when(F.trim(x) != "", F.xxhash64(F.trim(x))))
    return F.coalesce(F.array_compact(F.array_distinct(keys)), F.array().cast("array<bigint>"))


def _bands(host: Column, lines: Column) -> Column:
    """Hashes of a page's sampled lines; two pages of one host with most lines in common share at least one."""
    sample = lambda i: F.array_min(F.transform(lines, lambda x: F.xxhash64(x, i)))
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.xxhash64(
        host, band, *[sample(band * BAND_LINES + row) for row in range(BAND_LINES)]))


def _counted_pages(pages: DataFrame) -> DataFrame:
    """``host`` and distinct ``lines``, as numbers, of one page from each group of copies.

    Equal sets of lines are one text. Another text is a copy if one with more
    equal pages, or as many and a smaller id, shares a band and enough lines
    with it. Each band's texts meet only the first of them.
    """
    texts = pages.withColumn("id", F.xxhash64("host", F.array_sort("lines"))).groupBy("id").agg(
        F.first("host").alias("host"), F.first("lines").alias("lines"), F.count("*").alias("n"))
    texts = stored(texts.withColumn("bands", _bands(F.col("host"), F.col("lines"))), "page-lines")
    rank = F.struct((-F.col("n")).alias("n"), "id").alias("rank")
    bands = texts.select(rank, F.explode("bands").alias("band"))
    first = bands.groupBy("band").agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = bands.join(first.select("band", "first"), "band").where("rank != first").select(
        F.col("rank.id").alias("id"), F.col("first.id").alias("first")).distinct()
    ours, theirs = texts.select("id", "lines"), texts.select(F.col("id").alias("first"), F.col("lines").alias("others"))
    copies = pairs.join(ours, "id").join(theirs, "first").where(
        F.size(F.array_intersect("lines", "others")) >= COPY_LINES * F.greatest(F.size("lines"), F.size("others")))
    return texts.join(copies.select("id").distinct(), "id", "left_anti").select("host", "lines")


def drop_site_boilerplate(pages: DataFrame, host: str = "source", text: str = "text", max_ratio: float = 0.01,
                          min_pages: int = 3) -> DataFrame:
    """Drop the lines that at least ``max_ratio`` of their host's pages contain.

    A line counts once per page, and pages that have at least ``COPY_LINES`` of
    their lines in common count as one page: a text does not become boilerplate
    by being copied. Lines on fewer than ``min_pages`` pages stay,
    so small hosts keep their own text. Blank lines are never dropped. Pages
    without a host form one host; a null text stays null and an empty one
    empty. A page that consists of boilerplate alone keeps an empty text.

    Returns all columns with ``text`` cleaned, plus ``n_lines`` and
    ``n_dropped``, which replace columns of these names.

    Frequent lines per host number at most the lines of an average page over
    ``max_ratio``, so they travel as one array per host. Line counts are
    combined before the shuffle. The arrays are written before the join, so
    Spark knows their size: it sends them to all tasks while they are small,
    and otherwise shuffles on the host and splits one that has most pages.
    """
    page = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in ("n_lines", "n_dropped")])
    pages = pages.select(page.alias("page"), F.coalesce(F.col(f"`{host}`").cast("string"), F.lit("")).alias("host"))
    lines = F.split(F.col("page")[text], "\n", -1)
    counted = stored(_counted_pages(pages.select("host", _line_keys(lines).alias("lines"))), "counted-pages")
    totals = counted.groupBy("host").agg(F.count("*").alias("n_pages"))
    counts = counted.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(
        F.count("*").alias("n")).where(F.col("n") >= min_pages)
    frequent = counts.join(totals, "host").where(F.col("n") >= max_ratio * F.col("n_pages")).groupBy("host").agg(
        F.collect_list("line").alias("frequent"))
    found = pages.join(stored(frequent, "frequent-lines"), "host", "left").select(
        "page", lines.alias("lines"),
        F.array_intersect(_line_keys(lines), F.coalesce("frequent", F.array().cast("array<bigint>"))).alias("drop"))
    kept = F.when(F.size("drop") <= 0, F.col("lines")).otherwise(F.filter("lines", lambda x: ~F.coalesce(
        F.array_contains("drop", F.xxhash64(F.trim(x))) & (F.trim(x) != ""), F.lit(False))))
    n_lines = F.coalesce(F.array_size("lines"), F.lit(0))
    return found.withColumn("kept", kept).select(
        "page.*", F.array_join("kept", "\n").alias("_text"), n_lines.alias("n_lines"),
        (n_lines - F.coalesce(F.array_size("kept"), F.lit(0))).alias("n_dropped")).withColumn(
        text, F.col("_text")).drop("_text")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the boilerplate lines of its source."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_site_boilerplate(docs)
