"""Removing the lines that a site repeats on many of its pages, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    md5,
    nullif,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    zeroifnull,
)

from idlewatt.errors import ConfigurationError
from idlewatt.llm.documents import let, pack, row_key, unpack
from idlewatt.operators.joins import lookup_join

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 3


def extract_url_host(url: Column | str) -> Column:
    """Give the host of a URL in lower case and without ``www.``; null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def _prepare_pages(docs: DataFrame, site: Column | str) -> DataFrame:
    # In a struct, a null site joins like any other.
    host = struct(
        (col(site) if isinstance(site, str) else site).cast("string").alias("name")
    )
    return pack(docs, host=host, key=row_key("text", host))


def _hash_lines() -> Column:
    def digest(line: Column) -> Column:
        return md5(nullif(btrim(line, lit(" \t\v\f\r")), lit("")))

    return transform(split("doc.text", "\n"), digest)


def _explode_lines(pages: DataFrame) -> DataFrame:
    """List the ``place`` and 128-bit ``digest`` of each line that isn't blank."""
    numbered = posexplode(_hash_lines()).alias("place", "digest")
    return pages.select("key", "host", numbered).where(isnotnull("digest"))


def _find_boilerplate_lines(
    pages: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """List the ``host`` and ``digest`` of the lines that are on too many of a site's pages."""
    totals = pages.groupBy("host").agg(count("*").alias("site_pages"))
    repeated = (
        pages.select("host", explode(array_distinct(_hash_lines())).alias("digest"))
        .groupBy("host", "digest")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages)
    )
    shares = lookup_join(repeated, totals, ["host"], "inner")
    return shares.where(col("pages") / col("site_pages") > ratio).select(
        "host", "digest"
    )


def remove_boilerplate_lines(
    docs: DataFrame,
    site: Column | str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Drop from ``text`` each line that is on more than ``ratio`` of its site's pages.

    ``site`` is a column, or an expression such as ``url_host("url")``. A line must also be on
    ``min_pages`` pages, or a small site would lose everything. Lines end at line feeds, compare
    without their outer white space, and count once a page. Adds ``n_lines``, as it was, and
    ``n_lines_removed``.

    Blank lines stay, and so does a line whose share equals the ratio. A page that loses all its
    lines stays with an empty text; a null text stays null and has no lines. Every row counts as
    a page, repeated or not, and rows without a site form one site. An empty table gives no rows.

    Lines are shuffled as digests and counted before the shuffle. Texts are shuffled once, by
    row, so a large site is never gathered.
    """
    if not 0 <= ratio <= 1:
        raise ConfigurationError("the boilerplate ratio must be between 0 and 1")
    pages = _prepare_pages(docs, site)
    boilerplate = _find_boilerplate_lines(pages, ratio, min_pages)
    dropped = (
        lookup_join(_explode_lines(pages), boilerplate, ["host", "digest"], "left_semi")
        .groupBy("key")
        .agg(collect_set("place").alias("dropped"))
    )

    def remaining(lines: Column) -> Column:
        places = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(places, lambda place: lines[place]), "\n")

    text = col("doc.text")
    lines = split(text, "\n")
    return unpack(
        lookup_join(pages, dropped, ["key"]),
        text=when(isnull("dropped"), text).otherwise(let(lines, remaining)),
        n_lines=zeroifnull(array_size(lines)).cast("long"),
        n_lines_removed=zeroifnull(array_size("dropped")).cast("long"),
    )
