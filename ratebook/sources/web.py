"""Transports that fetch URLs, either over HTTP from the executors or from a table of recorded responses."""

import string
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ratebook.workspace import get_partition_count

RETRY_DELAY_SECONDS = 5
REQUEST_KEY = ["run_date", "url"]


class Transport(Protocol):
    def answer(self, requests_df: DataFrame, attempt: int) -> DataFrame:
        """Add ``content`` and ``error`` to deduplicated requests. ``error`` is null if this ``attempt`` succeeded."""


def http_get(url: str, timeout_seconds: float = 120) -> bytes:
    """Return the response body for an HTTP or HTTPS URL. Raise on an error response or any other scheme."""
    # Pages are untrusted, and a file: URL would read from the executor's local disk.
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"Not an HTTP address: {url}")
    with urllib.request.urlopen(
        urllib.parse.quote(url, safe=string.punctuation), timeout=timeout_seconds
    ) as response:
        return response.read()


@dataclass(frozen=True)
class HttpTransport:
    """Fetches URLs in parallel on the executors, waiting ``retry_delay`` seconds once before each retry round."""

    fetch: Callable[[str], bytes] = http_get
    retry_delay: float = RETRY_DELAY_SECONDS

    def answer(self, requests_df: DataFrame, attempt: int) -> DataFrame:
        fetch = self.fetch

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index, url in enumerate(batch["url"].to_pylist()):
                    try:
                        content, error = fetch(url), None
                    except (OSError, ValueError, HTTPException) as exc:
                        content, error = None, f"{type(exc).__name__}: {exc}"
                    result = batch.slice(row_index, 1).append_column(
                        "content", pa.array([content], pa.binary())
                    )
                    yield result.append_column("error", pa.array([error], pa.string()))

        if attempt > 1:
            time.sleep(self.retry_delay)
        schema = f"{requests_df.schema.toDDL()}, content binary, error string"
        return requests_df.repartition(
            get_partition_count(requests_df.sparkSession)
        ).mapInArrow(fetch_batches, schema)


@dataclass(frozen=True)
class ReplayTransport:
    """Replays the ``download_responses`` table to reproduce or dry-run a monthly run without network access.

    A response applies from its ``attempt`` until a later one supersedes it. The highest ``response_id`` breaks ties.
    """

    responses: DataFrame

    def answer(self, requests_df: DataFrame, attempt: int) -> DataFrame:
        latest_response_id = expr(
            "MAX_BY(response_id, STRUCT(attempt, response_id)) AS response_id"
        )
        latest_df = (
            self.responses.filter(col("attempt") <= attempt)
            .groupBy(*REQUEST_KEY)
            .agg(latest_response_id)
        )
        bodies_df = self.responses.selectExpr(
            "response_id",
            "content",
            """CASE WHEN status IS NULL THEN 'The connection failed'
                    WHEN status BETWEEN 400 AND 599 THEN 'HTTP status ' || status END AS error""",
        )
        matched_df = (
            requests_df.join(latest_df, REQUEST_KEY)
            .join(bodies_df, "response_id")
            .drop("response_id")
        )
        unmatched_df = requests_df.join(latest_df, REQUEST_KEY, "left_anti").withColumn(
            "error", lit("No answer")
        )
        return matched_df.unionByName(unmatched_df, allowMissingColumns=True)
