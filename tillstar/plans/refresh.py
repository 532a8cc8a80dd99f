"""Run a full warehouse refresh, resuming from the last checkpoint after an interruption."""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import DEFAULT_CALENDAR, Calendar
from tillstar.functions.money import money_sum
from tillstar.operators.frames import create_literal_df, union_all
from tillstar.operators.star import DIMENSIONS, FACT_TABLE
from tillstar.plans.clean_layer import CLEANED_TABLES, build_clean_layer
from tillstar.plans.staging_load import load_csv_folder
from tillstar.plans.star_build import Release, StarAudit, draft_star, publish_if_sound
from tillstar.schemas import STAGING_SCHEMAS
from tillstar.sources.catalog import Namespace
from tillstar.sources.files import Folder

STAGING, CLEANED, STAR = LAYERS = ("staging", "cleaned", "star")
_EXTRACT_FILES = [f"{table}.csv" for table in STAGING_SCHEMAS]
_PAYMENT_COLUMNS = {
    "payment_dataset": "payment_value",
    "payment_d": "payment_value",
    "dim_payments": "PaymentValue",
    FACT_TABLE: "PaymentValue",
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Namespaces for the three warehouse layers. Layers may share a namespace."""

    staging: Namespace
    cleaned: Namespace
    star: Namespace

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared workspace."""
        return cls(*(Namespace.fresh(spark, layer) for layer in LAYERS))


class RefreshRun:
    """A single refresh attempt. Run numbers start at 1 and reset once a run completes the star schema audit.

    Completed layers are checkpointed in a journal with fingerprints of their input and output files. A retry
    reuses a layer only if both still match, so it never mixes old and new extracts.
    """

    def __init__(
        self, warehouse: Warehouse, calendar: Calendar = DEFAULT_CALENDAR
    ) -> None:
        self.warehouse = warehouse
        self._calendar = calendar
        self._journal = warehouse.cleaned.journal("refresh")
        checkpoint = self._journal.latest()
        interrupted = checkpoint is not None and STAR not in checkpoint["layers"]
        self.number = checkpoint["run"] + 1 if interrupted else 1
        self._layers = checkpoint["layers"] if interrupted else {}
        self._record()

    def load(self, folder: str) -> None:
        """Load the seven CSV extracts into staging with their declared schemas."""
        staging = self.warehouse.staging
        landing = Folder(staging.spark, folder)
        self._build_layer(
            STAGING,
            inputs=[folder, *(landing.version_of(name) for name in _EXTRACT_FILES)],
            outputs=lambda: staging.fingerprint(STAGING_SCHEMAS),
            build=lambda: load_csv_folder(
                folder, staging, declared=STAGING_SCHEMAS, files=_EXTRACT_FILES
            ),
        )

    def clean(self) -> None:
        """Build the cleaned layer from staging."""
        staging = self.warehouse.staging
        cleaned = self.warehouse.cleaned
        self._build_layer(
            CLEANED,
            inputs=[self._calendar, staging.fingerprint(STAGING_SCHEMAS)],
            outputs=lambda: cleaned.fingerprint(CLEANED_TABLES),
            build=lambda: build_clean_layer(staging, cleaned, self._calendar),
        )

    def draft_star(self) -> Release:
        """Rebuild the star schema as an unpublished release."""
        return draft_star(self.warehouse.cleaned, self.warehouse.star)

    def finish(self, release: Release) -> "RefreshResult":
        """Audit the draft release, publish it if the audit passes, and mark the refresh complete."""
        audit = publish_if_sound(release)
        self._layers[STAR] = {
            "run": self.number,
            "release": release.name,
            "published": audit.passed,
        }
        self._record()
        return RefreshResult(
            self.warehouse,
            audit,
            {layer: record["run"] for layer, record in self._layers.items()},
        )

    def _build_layer(
        self,
        layer: str,
        inputs: object,
        outputs: Callable[[], object],
        build: Callable[[], object],
    ) -> None:
        checkpoint = self._layers.get(layer)
        if checkpoint and checkpoint["fingerprint"] == _fingerprint(inputs, outputs()):
            logger.info("reusing the %s layer of run %d", layer, checkpoint["run"])
            return
        build()
        self._layers[layer] = {
            "run": self.number,
            "fingerprint": _fingerprint(inputs, outputs()),
        }
        self._record()

    def _record(self) -> None:
        self._journal.append({"run": self.number, "layers": self._layers})


@dataclass(frozen=True)
class RefreshResult:
    """The audit result of a refresh and the number of the run that built each layer."""

    warehouse: Warehouse
    audit: StarAudit
    built_in_run: dict[str, int]

    def describe(self) -> DataFrame:
        """Return one row per table in the refreshed layers, with its row count and payment total."""
        release = self.audit.release
        tables_by_layer = {
            STAGING: (
                self.warehouse.staging,
                {table: table for table in STAGING_SCHEMAS},
            ),
            CLEANED: (
                self.warehouse.cleaned,
                {table: table for table in CLEANED_TABLES},
            ),
            STAR: (
                release.namespace,
                {
                    table: release.stored_name(table)
                    for table in (*DIMENSIONS, FACT_TABLE)
                },
            ),
        }
        metadata_rows, payment_dfs = [], []
        for layer, run in self.built_in_run.items():
            namespace, tables = tables_by_layer[layer]
            for table, physical_name in tables.items():
                metadata_rows.append((layer, table, run, table in _PAYMENT_COLUMNS))
                payment_expr = f"double({_PAYMENT_COLUMNS.get(table, 'NULL')}) AS paid"
                payment_dfs.append(
                    namespace.read(physical_name).selectExpr(
                        f"'{table}' AS table_name", payment_expr
                    )
                )
        metrics_df = (
            union_all(payment_dfs)
            .groupBy("table_name")
            .agg(F.expr("count(*) AS row_count"), money_sum("paid").alias("paid"))
        )
        schema = (
            "layer string, table_name string, built_in_run int, has_payments boolean"
        )
        return (
            create_literal_df(release.namespace.spark, metadata_rows, schema)
            .join(metrics_df, "table_name", "left")
            .fillna(0)
            .selectExpr(
                "layer",
                "table_name",
                "row_count",
                "if(has_payments, paid, NULL) AS payment_total",
                "built_in_run",
                f"{self.audit.passed} AS published",
            )
        )


def refresh_warehouse(
    folder: str | None, warehouse: Warehouse, calendar: Calendar = DEFAULT_CALENDAR
) -> RefreshResult:
    """Refresh and audit the warehouse from the CSV extracts in ``folder``, or from staging if ``folder`` is None.

    Missing files raise an error and key violations are reported. In both cases the previous release stays published.
    """
    run = RefreshRun(warehouse, calendar)
    if folder is not None:
        run.load(folder)
    run.clean()
    return run.finish(run.draft_star())


def _fingerprint(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()
