"""Distributed fetching of news API pages.

A request table of (source, endpoint, topic) rows is spread over tasks and
each task fetches its share with ``mapInPandas``, instead of one page at a
time on the driver; the number of partitions bounds concurrency
against the API. Responses are landed as rows (status, body, error) first and
parsed later, so task retries never re-parse half-fetched state and failures
stay isolated per request. The API key is sent as a header, never in the URL,
so it cannot leak into stored error text.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANDED_SCHEMA = ("source string, topic string, requested_at timestamp, "
                 "status_code int, body string, error string")

# Query parameters of one page request: English articles, newest first, 100 per page.
DEFAULT_PARAMS = {"language": "en", "sortBy": "publishedAt", "pageSize": 100}
DEFAULT_TIMEOUT_S = 30

Fetcher = Callable[[str, str, int], tuple[int | None, str | None, str | None]]  # endpoint, topic, page


def http_fetcher(api_key: str, timeout_s: int = DEFAULT_TIMEOUT_S,
                 params: dict | None = None) -> Fetcher:
    """A fetcher that GETs ``endpoint?q=topic&page=...`` and returns (status, body, error)."""
    query = {**DEFAULT_PARAMS, **(params or {})}

    def fetch(endpoint: str, topic: str, page: int):
        url = f"{endpoint}?{urllib.parse.urlencode({'q': topic, 'page': page, **query})}"
        req = urllib.request.Request(url, headers={"X-Api-Key": api_key})
        try:
            with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), None
        except Exception as e:  # network failures become a landed error row
            return None, None, f"{type(e).__name__}: {str(e).replace(api_key, '***')}"

    return fetch


def more_pages(status: int | None, body: str | None, seen: int) -> tuple[bool, int]:
    """Whether articles remain after this page, and how many have been seen with it."""
    try:
        answer = json.loads(body) if status == 200 and body else {}
        articles, total = answer["articles"], answer["totalResults"]
        seen += len(articles)
        return bool(articles) and seen < total, seen
    except (ValueError, KeyError, TypeError):  # failed, or no statement of how many there are
        return False, seen


def fetch_responses(requests: DataFrame, fetcher: Fetcher, concurrency: int | None = None) -> DataFrame:
    """Fetch all pages of each request row (source, endpoint, topic) on the executors.

    Pages are requested until the stated number of articles has been seen or a
    page fails. ``concurrency`` is the number of tasks that fetch side by side.
    """
    reqs = requests.select("source", "endpoint", "topic")
    if concurrency:
        reqs = reqs.repartition(concurrency)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for source, endpoint, topic in pdf[["source", "endpoint", "topic"]].itertuples(index=False):
                page, seen, more = 1, 0, True
                while more:
                    at = dt.datetime.now(dt.timezone.utc)
                    status, body, error = fetcher(endpoint, topic, page)
                    out.append((source, topic, pd.Timestamp(at), status, body, error))
                    more, seen = more_pages(status, body, seen)
                    page += 1
            yield pd.DataFrame(out, columns=["source", "topic", "requested_at", "status_code",
                                             "body", "error"]).astype({"status_code": "Int32"})

    return reqs.mapInPandas(run, LANDED_SCHEMA)


def offline_fetcher(reason: str = "no API key configured") -> Fetcher:
    """A fetcher that lands every request as failed with ``reason`` (no network use)."""
    def fetch(endpoint: str, topic: str, page: int):
        return None, None, reason
    return fetch


def request_table(sources: DataFrame, topics: Sequence[str] | None = None,
                  wanted: DataFrame | None = None) -> DataFrame:
    """One request per active registry source and topic.

    Topics come either as a short list (every active source asks for each) or
    as a table of wanted (source, topic) pairs joined to the registry.
    """
    active = sources.where(F.col("active")).select("source", "endpoint")
    if wanted is not None:
        return active.join(wanted.select("source", "topic").distinct(), "source")
    return active.withColumn("topic", F.explode(F.array(*[F.lit(t) for t in (topics or [])])))


__all__ = ["http_fetcher", "offline_fetcher", "fetch_responses", "request_table"]
