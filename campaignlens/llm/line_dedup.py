"""Boilerplate lines by their frequency within a site.

A line that many pages of a host share is a menu, a notice or a footer, not text of the page.
Sites vary these by section, language or campaign, so each variant may stand on a few percent
of the pages only. Pages are counted per host, and pages containing a line per host and line;
a line above the ratio goes from every page of that host. The same line may be boilerplate on
one site and text on another.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.storage import materialize


def page_host(url: str) -> Column:
    """Lower-case host of a web address, without user, port or a leading ``www.``; null without one."""
    host = F.regexp_extract(F.lower(F.trim(F.col(url))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:@]+)", 1)
    return F.when(host != "", host)


def html_lines(html: str) -> Column:
    """Visible text of a page, one array element per block of the page.

    Scripts, styles, comments and tags go; block-level tags end a line; character references
    are replaced. White space is collapsed and empty lines are left out.
    """
    text = F.regexp_replace(F.coalesce(F.col(html), F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    text = F.regexp_replace(text, r"[\r\n]+", " ")
    text = F.regexp_replace(text, r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|title|nav|header|footer|article|section|aside|body|head|html|main|pre|blockquote|td|th)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    return text_lines(decode_references(text))


def decode_references(text: Column) -> Column:
    """A text with its HTML 4 named and its numeric character references replaced.

    References to white space become a space, and numbers that stand for no character become
    U+FFFD. Unknown names, and references without their semicolon, stay as they are.
    """
    names = F.create_map(*(F.lit(x) for pair in name2codepoint.items() for x in pair))

    def character(reference):
        code = (
            F.when(F.lower(F.substring(reference, 1, 2)) == "#x", F.conv(F.substring(reference, 3, 6), 16, 10).cast("int"))
            .when(reference.startswith("#"), F.substring(reference, 2, 7).try_cast("int"))
            .otherwise(F.try_element_at(names, reference))
        )
        valid = code.between(33, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        encoded = F.unhex(F.lpad(F.hex(F.when(valid, code).otherwise(0xFFFD)), 8, "0"))
        return F.when(code.isin(*range(9, 14), 32, 160), " ").when(code.isNotNull(), F.decode(encoded, "UTF-32"))

    def decoded(part, at):  # every part but the first follows an ampersand
        reference = F.regexp_extract(part, "^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);", 1)
        rest = part.substr(F.length(reference) + 2, F.length(part))
        replaced = F.when(reference != "", F.concat(character(reference), rest))
        return F.when(at == 0, part).otherwise(F.coalesce(replaced, F.concat(F.lit("&"), part)))

    return F.array_join(F.transform(F.split(text, "&"), decoded), "")


def text_lines(text: Column) -> Column:
    """Lines of a text with white space collapsed, empty ones left out."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(F.regexp_replace(line, r"\s+", " ")))
    return F.filter(lines, lambda line: line != "")


def line_key(line: str) -> Column:
    """128 bits that stand for a line where it is counted and joined, so that its text is not shuffled."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def drop_site_boilerplate(
    pages: DataFrame, ratio: float = 0.01, least_pages: int = 3, id_col: str = "page_id", url_col: str = "url", lines: Column | None = None,
    high_ratio: float = 0.2,
) -> DataFrame:
    """Remove lines that stand on more than ``ratio`` of their host's pages.

    ``lines`` gives a page's lines as an array, by default those of column ``html``. A line
    must also stand on ``least_pages`` pages, so that small sites lose nothing by chance;
    two pages are enough if they are more than ``high_ratio`` of the host's pages. With a
    floor of two the ratio alone decides, which finds menus and footers in many variants. A
    page counts once for a line it repeats. A line goes only if it stands beside different articles:
    sites serve one article at several addresses, often with another menu or footer, and its
    lines are text however many copies there are. Pages whose three longest lines agree are
    taken for copies, so one or two long notices on every page do not make all pages alike.
    Pages without a host form no site and keep all lines. Returns one row per input row:
    ``page_id``, ``host``, ``n_lines``, ``n_dropped`` and ``text``, the remaining lines in
    order (empty if none is left).
    """
    lines = html_lines("html") if lines is None else lines
    cut = pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("page_id"), page_host(url_col).alias("host"), lines.alias("lines")
    )
    by_length = F.sort_array(F.transform(F.array_distinct("lines"), lambda line: F.struct(F.length(line), line)), asc=False)
    cut = materialize(cut.withColumn("article", F.xxhash64(F.slice(by_length, 1, 3))), "page-lines")
    sites = cut.where("host is not null").groupBy("host").agg(F.count("*").alias("site_pages"))
    # Partial sums leave each task once per line, however many pages share it.
    seen = cut.where("host is not null").select("host", "article", F.explode(F.array_distinct("lines")).alias("line"))
    seen = seen.select("host", "article", line_key("line").alias("key"))
    counts = seen.groupBy("host", "key").agg(F.count("*").alias("line_pages"), F.min("article").alias("low"), F.max("article").alias("high"))
    common = counts.where("low < high").join(sites, "host")
    share = F.col("line_pages") / F.col("site_pages")
    common = common.where((share > ratio) & ((F.col("line_pages") >= least_pages) | (share > high_ratio))).select("host", "key")
    common = materialize(common, "site-boilerplate")

    placed = cut.where("host is not null").select("row", "host", F.posexplode("lines").alias("position", "line"))
    placed = placed.select("row", "host", "position", line_key("line").alias("key"))
    drops = placed.join(common, ["host", "key"]).groupBy("row").agg(F.collect_set("position").alias("drops"))
    kept = F.filter(F.col("lines"), lambda _, at: ~F.array_contains(F.coalesce("drops", F.array().cast("array<int>")), at))
    return cut.join(drops, "row", "left").select(
        "page_id", "host", F.size("lines").alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).alias("n_dropped"), F.array_join(kept, "\n").alias("text"),
    )
