"""Fetching scheduled listing pages over HTTP, as a distributed job.

Targets are spread over tasks; each task opens one HTTP session (cookie
jar) and, per target, first visits the publisher's home page for cookies and
then fetches the listing page, each with a timeout. The result is one row
per target with the HTML, the HTTP status and the error, if any; failures
are rows, never task failures.

Fetching is a side effect, so :func:`fetch_pages` alone would request every
page again whenever its result is read. Jobs store it once: see
:mod:`presslake.plans.fetching`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMEOUT_SECONDS = 10.0

FETCHED = T.StructType([
    T.StructField("target_id", T.LongType()),
    T.StructField("page_seq", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()),
])


def urllib_transport(timeout: float = TIMEOUT_SECONDS):
    """A transport: ``open_session()`` returns ``get(url) -> (status, text)`` sharing cookies."""

    def open_session():
        import http.cookiejar
        import urllib.error
        import urllib.request

        opener = urllib.request.build_opener(urllib.request.HTTPCookieProcessor(http.cookiejar.CookieJar()))

        def get(url):
            try:
                with opener.open(url, timeout=timeout) as resp:
                    body = resp.read()
                    charset = resp.headers.get_content_charset() or "utf-8"
                    return resp.status, body.decode(charset, "replace")
            except urllib.error.HTTPError as e:
                return e.code, None

        return get

    return open_session


def fetch_pages(targets: DataFrame, transport=None) -> DataFrame:
    """One row per target: fetched HTML, HTTP status and error.

    The home page (``base_url``) is requested first for cookies; its failure
    is not fatal. A listing page answered with status 400 or above is a
    failure with no HTML. ``targets`` are numbered by ``page_seq``.
    """
    open_session = transport or urllib_transport()

    def fetch(batches):
        import datetime

        import pandas as pd

        get = open_session()
        for pdf in batches:
            out = {k: [] for k in FETCHED.fieldNames()}
            for row in pdf.itertuples(index=False):
                status = html = error = None
                try:
                    if row.base_url is not None:
                        try:
                            get(row.base_url)
                        except Exception:
                            pass
                    status, html = get(row.url)
                    if status is not None and status >= 400:
                        html, error = None, "HTTP error status"
                except Exception as e:
                    error = f"{type(e).__name__}: {e}"
                    html = None
                out["target_id"].append(row.target_id)
                out["page_seq"].append(row.page_seq)
                out["run_id"].append(row.run_id)
                out["source"].append(row.source)
                out["url"].append(row.url)
                out["fetched_at"].append(datetime.datetime.now(datetime.timezone.utc))
                out["status"].append(status)
                out["html"].append(html)
                out["error"].append(error)
            frame = pd.DataFrame(out)
            frame["status"] = pd.array(out["status"], dtype="Int32")
            yield frame

    cols = targets.select("target_id", "page_seq", "run_id", "source", "base_url", "url")
    # One task per publisher and crawl run: requests to one host share a session
    # and stay sequential, while different runs and hosts fetch in parallel.
    return cols.repartition(F.col("source"), F.col("run_id")).mapInPandas(fetch, FETCHED)


def replay(pages: DataFrame):
    """A stand-in for :func:`fetch_pages` that answers from captured ``pages`` instead of the network.

    A target gets the first page captured for it, whatever its URL; one without a page timed out.
    """
    answer = F.struct("fetched_at", "status", "html", "error")
    first = pages.where(F.col("target_id").isNotNull()).groupBy("target_id").agg(F.min_by(answer, "page_seq").alias("a"))

    def fetch(targets: DataFrame) -> DataFrame:
        failed = F.coalesce(F.col("a.status") >= 400, F.lit(False)) | F.col("a.html").isNull()
        error = F.when(F.col("a").isNull(), F.lit("timed out")).when(failed, F.coalesce("a.error", F.lit("HTTP error status")))
        return targets.join(first, "target_id", "left").select(
            "target_id", "page_seq", "run_id", "source", "url", "a.fetched_at", "a.status",
            F.when(~failed, F.col("a.html")).alias("html"), error.alias("error"))

    return fetch
