"""Fetch HTTP API endpoints on the executors."""

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import INPUT_SCHEMAS
from tillstar.sources.catalog import Namespace
from tillstar.sources.scratch import materialize, scratch_scope

BASE_URL_SETTING = "spark.tillstar.api.baseUrl"
REPLIES_TABLE = "api_responses"
_REPLY_COLUMNS = {**INPUT_SCHEMAS[REPLIES_TABLE], "error": "string"}

# (status, body, error). The error is set only when no response was received.
Reply = tuple[int | None, str | None, str | None]
Client = Callable[[str], Reply]


def create_http_client(
    base_url: str, timeout_seconds: float = 30, max_attempts: int = 3
) -> Client:
    """Return a client that GETs ``<base_url>/<endpoint>``, retrying on network errors, 429 and 5xx responses.

    The client is serialized by value, so executors need only the standard library to run it.
    """

    def send_request(url: str) -> Reply:
        try:
            try:
                response = urlopen(url, timeout=timeout_seconds)
            except HTTPError as http_error:
                response = http_error
            with response:
                # file: URLs have no status code.
                return (
                    response.status or 200,
                    response.read().decode("utf-8-sig", errors="replace"),
                    None,
                )
        except (OSError, HTTPException) as exc:
            return None, None, str(exc)

    def get_with_retries(endpoint: str) -> Reply:
        url = f"{base_url.rstrip('/')}/{quote(endpoint, safe='')}"
        for attempt in range(1, max_attempts):
            status, body, error = send_request(url)
            if (
                status
                and status != HTTPStatus.TOO_MANY_REQUESTS
                and status < HTTPStatus.INTERNAL_SERVER_ERROR
            ):
                return status, body, error
            time.sleep(0.1 * 2**attempt)
        return send_request(url)

    return get_with_retries


def create_configured_client(spark: SparkSession) -> Client:
    """Return a client for the session's ``BASE_URL_SETTING``. If unset, every request returns a configuration error."""
    base_url = spark.conf.get(BASE_URL_SETTING, None)
    error = f"no service is configured; set {BASE_URL_SETTING}"
    return create_http_client(base_url) if base_url else lambda _: (None, None, error)


def fetch_endpoints(
    endpoints: DataFrame, client: Client, connections: int = 8
) -> DataFrame:
    """Fetch each distinct ``endpoint`` using at most ``connections`` tasks, and return one row per endpoint.

    HTTP errors keep their status and body; requests with no response have a null status and the cause in
    ``error``. Responses are materialized so that downstream actions do not resend the requests.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for endpoint in batch["endpoint"]:
                yield pd.DataFrame(
                    [
                        (
                            endpoint,
                            datetime.now(timezone.utc).replace(tzinfo=None),
                            *client(endpoint),
                        )
                    ]
                )

    requests = endpoints.select("endpoint").distinct().repartition(connections)
    schema = "endpoint string, fetched_at timestamp_ntz, http_status int, body string, error string"
    return materialize(requests.mapInPandas(fetch_partition, schema))


@scratch_scope()
def refetch_replies(
    saved_responses: DataFrame, client: Client, target: Namespace
) -> DataFrame:
    """Refetch every endpoint in ``saved_responses``, append the new responses to the target and return them.

    New response IDs start after the highest ID in ``saved_responses`` and the target table.
    """
    target.create(REPLIES_TABLE, _REPLY_COLUMNS)
    existing_ids = saved_responses.select("response_id").union(
        target.read(REPLIES_TABLE).select("response_id")
    )
    next_id = existing_ids.selectExpr("coalesce(max(response_id), 0) + 1").first()[0]
    responses = fetch_endpoints(saved_responses, client)
    target.append(
        REPLIES_TABLE,
        responses.selectExpr(
            f"{next_id} + monotonically_increasing_id() AS response_id", "*"
        ),
    )
    return target.read(REPLIES_TABLE).where(f"response_id >= {next_id}")
