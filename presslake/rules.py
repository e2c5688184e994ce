"""Publisher rules and stop words: the two small configuration tables.

A publisher rule says how to find article cards on that publisher's listing
page, which link names the article, and where its title and teaser live. The
rule table and the stop-word list are configuration: they have one row per
publisher or word and do not grow with the crawl. Both are brought to the
driver once, behind an explicit size check, and shipped to tasks inside the
job's closure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

Selector = tuple  # (tag, attr, value); any part may be None


@dataclass(frozen=True)
class PublisherRule:
    source: str
    site_root: str
    card: Selector
    card_html: str
    link: Selector
    link_pick: str
    keep_empty_href: bool
    resolve_links: bool
    title_path: tuple
    teaser_path: tuple
    teaser_fallback: tuple | None


def _selector(row) -> Selector:
    if row is None:
        return (None, None, None)
    return (row["tag"], row["attr"], row["value"])


def _path(rows):
    if rows is None:
        return None
    return tuple(_selector(r) for r in rows)


def load_rules(publishers: DataFrame) -> dict[str, PublisherRule]:
    """Read the publishers table into rules keyed by exact source label."""
    rows = publishers.collect()
    rules = {}
    for r in rows:
        rule = PublisherRule(
            source=r["source"],
            site_root=r["site_root"],
            card=_selector(r["card"]),
            card_html=r["card_html"],
            link=_selector(r["link"]),
            link_pick=r["link_pick"],
            keep_empty_href=bool(r["keep_empty_href"]),
            resolve_links=bool(r["resolve_links"]),
            title_path=_path(r["title_path"]),
            teaser_path=_path(r["teaser_path"]),
            teaser_fallback=_path(r["teaser_fallback"]),
        )
        if rule.source in rules:
            raise ValueError(f"publisher {rule.source!r} has two rules")
        rules[rule.source] = rule
    return rules


def load_stop_words(stop_words: DataFrame) -> list[str]:
    """All stop words, of every origin."""
    rows = stop_words.select("word").distinct().collect()
    return sorted(r["word"] for r in rows if r["word"] is not None)
