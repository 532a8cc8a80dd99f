"""Flatten saved API responses into one CSV export per endpoint."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.frames import create_literal_df
from tillstar.operators.records import (
    CATALOGUE_FIELDS,
    FieldMapping,
    count_missing_keys,
    flattened_columns,
)
from tillstar.session import run_concurrently
from tillstar.sources.csv_writer import export_csv
from tillstar.sources.files import escape_glob
from tillstar.sources.json_replies import FAILED_OUTCOMES, scan_replies
from tillstar.sources.scratch import cached

FAILURES_EXPORT = "failed_replies"

logger = logging.getLogger(__name__)


class EndpointExport(NamedTuple):
    """Export metrics for one endpoint. ``defaulted_cells`` counts the values whose JSON key was missing."""

    endpoint: str
    responses: int = 0
    failed_responses: int = 0
    exported_records: int = 0
    defaulted_cells: int = 0


def export_replies(
    responses: DataFrame,
    output_dir: str,
    endpoints: Mapping[str, Sequence[FieldMapping]] = CATALOGUE_FIELDS,
) -> list[EndpointExport]:
    """Overwrite ``<output_dir>/<endpoint>.csv`` for each endpoint with records, leaving other exports untouched.

    Failed responses are written to ``<output_dir>/failed_replies.csv`` and do not fail the job.
    """
    endpoint_filters = {
        endpoint: F.col("endpoint") == endpoint for endpoint in endpoints
    }
    missing_key_count = F.coalesce(
        *(
            F.when(endpoint_filters[endpoint], count_missing_keys(fields))
            for endpoint, fields in endpoints.items()
        )
    )
    parsed_df = scan_replies(
        responses.filter(F.col("endpoint").isin(*endpoints))
    ).withColumns(
        {"failed": F.col("outcome").isin(*FAILED_OUTCOMES), "absent": missing_key_count}
    )
    with cached(parsed_df.drop("record")) as df:
        summaries = _summarise_endpoints(df, list(endpoints))
        tables = {
            FAILURES_EXPORT: df.filter("failed").select(
                "response_id", "endpoint", "http_status", "outcome"
            )
        }
        for endpoint, _, failed_count, record_count, _ in summaries:
            if failed_count:
                logger.warning(
                    "%s: %d replies failed, see %s/%s.csv",
                    endpoint,
                    failed_count,
                    output_dir,
                    FAILURES_EXPORT,
                )
            if record_count:
                valid_df = df.filter(endpoint_filters[endpoint]).filter(
                    "outcome = 'ok'"
                )
                tables[endpoint] = valid_df.select(
                    flattened_columns(endpoints[endpoint])
                )
        run_concurrently(
            responses.sparkSession,
            lambda name: export_csv(tables[name], output_dir, name),
            tables,
        )
    return summaries


def describe_exports(
    spark: SparkSession, output_dir: str, summaries: Sequence[EndpointExport]
) -> DataFrame:
    """Return the summaries with the ``records`` count and ``header`` read back from each newly written export."""

    def describe_export(summary: EndpointExport) -> tuple:
        record_count, header = 0, None
        if summary.exported_records:
            path = escape_glob(f"{output_dir}/{summary.endpoint}.csv")
            export_df = spark.read.csv(path, header=True, multiLine=True, escape='"')
            record_count = export_df.count()
            header = ",".join(export_df.columns)
        return (
            summary.endpoint,
            summary.responses,
            summary.failed_responses,
            record_count,
            summary.defaulted_cells,
            header,
        )

    counts_ddl = "responses bigint, failed_responses bigint, records bigint, defaulted_cells bigint"
    schema = f"endpoint string, {counts_ddl}, header string"
    return create_literal_df(
        spark, run_concurrently(spark, describe_export, summaries), schema
    )


def _summarise_endpoints(
    df: DataFrame, endpoints: Sequence[str]
) -> list[EndpointExport]:
    totals = (
        df.groupBy("endpoint", "response_id", "failed")
        .agg(
            F.expr("count(record_no) AS records"),
            F.expr("coalesce(sum(absent), 0) AS absent"),
        )
        .groupBy("endpoint")
        .agg(F.count("*"), F.count_if("failed"), F.sum("records"), F.sum("absent"))
    )
    summary_by_endpoint = {
        row.endpoint: EndpointExport(*row) for row in totals.collect()
    }
    return [
        summary_by_endpoint.get(endpoint, EndpointExport(endpoint))
        for endpoint in endpoints
    ]
