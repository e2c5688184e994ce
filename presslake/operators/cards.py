"""Listing pages to article cards, and other per-page HTML jobs.

One Arrow-batched Python pass reads each page's HTML; everything before it
(column pruning, the source and null-HTML filters) and after it is Spark.
Publisher rules travel in the task closure (see :mod:`presslake.rules`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presslake import schemas
from presslake.functions import html as H
from presslake.functions.urls import resolve
from presslake.rules import PublisherRule

#: Characters of card markup that a task gathers before it hands them on, to bound its memory.
MARKUP_AT_ONCE = 4 << 20


def cards_of_page(markup: str, rule: PublisherRule):
    """Split one page by ``rule``.

    Returns ``(matched, cards)`` where ``matched`` counts the elements that
    match the card selector and ``cards`` lists ``(article_url, raw_html)``
    for those with a usable link, in document order.
    """
    root = H.parse(markup)
    found = H.find_all(root, rule.card)
    cards = []
    for card in found:
        links = H.find_all(card, rule.link)
        if not links:
            continue
        link = links[0] if rule.link_pick == "first" else links[-1]
        href = link.attrs.get("href")
        if href is None or (href == "" and not rule.keep_empty_href):
            continue
        url = resolve(rule.site_root, href) if rule.resolve_links else href
        cards.append((url, H.to_html(card, inner=rule.card_html == "inner")))
    return len(found), cards


def _pages_with_rules(pages: DataFrame, rules: dict[str, PublisherRule]) -> DataFrame:
    return pages.where(F.col("html").isNotNull() & F.col("source").isin(list(rules)))


def split_batches(batches, rules: dict[str, PublisherRule], carry=()):
    """The cards of Arrow batches of pages, handed on whenever ``MARKUP_AT_ONCE`` is reached.

    One page at a time becomes Python objects, so memory doesn't grow with the number of pages in a batch.
    """
    import pyarrow as pa

    def rows(pages, at, positions, urls, markup):
        of_page = pages.take(pa.array(at, pa.int64()))
        columns = {
            "page_seq": of_page.column("page_seq"), "card_pos": pa.array(positions, pa.int32()), "source": of_page.column("source"),
            "article_url": pa.array(urls, pa.string()), "raw_html": pa.array(markup, pa.string()),
        }
        return pa.RecordBatch.from_arrays([*columns.values(), *[of_page.column(c) for c in carry]], [*columns, *carry])

    for batch in batches:
        html, pages = batch.column("html"), batch.select(["page_seq", "source", *carry])
        found, size = [], 0
        for at, source in enumerate(pages.column("source").to_pylist()):
            _, cards = cards_of_page(html[at].as_py(), rules[source])
            found += [(at, pos, url, raw) for pos, (url, raw) in enumerate(cards)]
            size += sum(len(raw) for _, raw in cards)
            if size >= MARKUP_AT_ONCE:
                yield rows(pages, *zip(*found))
                found, size = [], 0
        if found:
            yield rows(pages, *zip(*found))


def card_split(pages: DataFrame, rules: dict[str, PublisherRule], carry=()) -> DataFrame:
    """One row per article card with a usable link.

    ``pages`` needs ``page_seq``, ``source`` and ``html``. ``card_pos`` is the
    card's 0-based position among the page's cards. Page columns named in
    ``carry`` are added to each card.
    """
    carry = list(carry)
    todo = _pages_with_rules(pages.select(F.col("page_seq").cast("long"), "source", "html", *carry), rules)
    schema = T.StructType(schemas.CARDS.fields + [todo.schema[c] for c in carry])

    return todo.mapInArrow(lambda batches: split_batches(batches, rules, carry), schema)


PAGE_STATS = T.StructType([
    T.StructField("page_seq", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("html_missing", T.BooleanType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("cards", T.LongType()),
    T.StructField("matched", T.LongType()),
])


def page_card_counts(pages: DataFrame, rules: dict[str, PublisherRule], carry=()) -> DataFrame:
    """Per page: cards found, card-selector matches, and whether a rule read it.

    Every page gives exactly one row, failed and unsupported ones included,
    in a single pass with no join back to the pages. Columns named in
    ``carry`` are passed through unchanged.
    """
    carry = [c for c in carry if c not in PAGE_STATS.fieldNames()]
    cols = pages.select(
        "page_seq", "source",
        (F.col("run_id") if "run_id" in pages.columns else F.lit(None).cast("bigint")).alias("run_id"),
        (F.col("error") if "error" in pages.columns else F.lit(None).cast("string")).alias("error"),
        "html", *carry,
    )
    out_schema = T.StructType(PAGE_STATS.fields + [cols.schema[c] for c in carry])

    def count(batches):
        import pandas as pd

        for pdf in batches:
            readable, n_cards, n_matched = [], [], []
            for source, markup in zip(pdf["source"], pdf["html"]):
                rule = rules.get(source)
                if markup is None or rule is None:
                    readable.append(False)
                    n_cards.append(0)
                    n_matched.append(0)
                    continue
                matched, cards = cards_of_page(markup, rule)
                readable.append(True)
                n_cards.append(len(cards))
                n_matched.append(matched)
            out = pd.DataFrame({
                "page_seq": pdf["page_seq"], "source": pdf["source"], "run_id": pdf["run_id"],
                "error": pdf["error"], "html_missing": pdf["html"].isna(), "readable": readable, "cards": n_cards, "matched": n_matched,
            })
            for c in carry:
                out[c] = pdf[c]
            yield out

    return cols.mapInPandas(count, out_schema)


def cards_per_page(pages: DataFrame, rules: dict[str, PublisherRule]) -> DataFrame:
    return page_card_counts(pages, rules).select("page_seq", "source", "run_id", "cards", "matched")


def page_failures(pages: DataFrame, rules: dict[str, PublisherRule]) -> DataFrame:
    """Pages that give no card, with the first reason that applies."""
    stats = page_card_counts(pages, rules)
    reason = (
        F.when(F.col("html_missing"), F.lit("fetch_failed"))
        .when(~F.col("readable"), F.lit("unsupported_source"))
        .otherwise(F.lit("no_cards"))
    )
    return stats.where(F.col("cards") == 0).select("page_seq", "source", reason.alias("reason"), "error")


LINKS = T.StructType([
    T.StructField("page_seq", T.LongType()),
    T.StructField("link_pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("url", T.StringType()),
])


def page_links(pages: DataFrame) -> DataFrame:
    """Every ``a`` element with an ``href``, resolved against the page URL."""
    todo = pages.select("page_seq", "url", "html").where(F.col("html").isNotNull())

    def links(batches):
        import pandas as pd

        for pdf in batches:
            out = {"page_seq": [], "link_pos": [], "href": [], "url": []}
            for seq, base, markup in zip(pdf["page_seq"], pdf["url"], pdf["html"]):
                pos = 0
                for el in H.descendants(H.parse(markup)):
                    if el.tag != "a" or "href" not in el.attrs:
                        continue
                    href = el.attrs["href"]
                    out["page_seq"].append(seq)
                    out["link_pos"].append(pos)
                    out["href"].append(href)
                    out["url"].append(resolve(base, href))
                    pos += 1
            if out["href"]:
                yield pd.DataFrame(out)

    return todo.mapInPandas(links, LINKS)


PAGE_TEXT = T.StructType([T.StructField("page_seq", T.LongType()), T.StructField("text", T.StringType())])


def page_text(pages: DataFrame) -> DataFrame:
    """Visible text of each page, as the field extraction reads it."""
    todo = pages.select("page_seq", "html").where(F.col("html").isNotNull())

    def text(batches):
        import pandas as pd

        for pdf in batches:
            yield pd.DataFrame({
                "page_seq": pdf["page_seq"],
                "text": [H.text_of(H.parse(m)) for m in pdf["html"]],
            })

    return todo.mapInPandas(text, PAGE_TEXT)
