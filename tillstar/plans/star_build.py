"""Write, audit and publish the star schema.

Each build is a release: eight versioned tables that are not yet exposed to readers. Publishing records the release
in the namespace's journal, which switches all tables for jobs, and then alters the single view behind the logical
table names, which switches them for SQL readers. Previous releases are retained until an operator drops them.
"""

import logging
import uuid
from collections import ChainMap
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators import integrity
from tillstar.operators.calendar import calendar_of
from tillstar.operators.frames import LazyTables, union_all
from tillstar.operators.star import (
    DATE_TABLE,
    FACT_TABLE,
    STAR_TABLES,
    Tables,
    build_dimensions,
    build_fact_from_cleaned,
)
from tillstar.plans.clean_layer import read_clean_layer
from tillstar.session import run_concurrently
from tillstar.sources.catalog import MissingTableError, Namespace

VIOLATIONS_TABLE = "star_key_violations"
_RELEASE_JOURNAL = "star_releases"
_PUBLISHED_POINTER = "star__published"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    """A complete, immutable build of the star schema."""

    namespace: Namespace
    name: str

    @classmethod
    def write(cls, star: Tables, namespace: Namespace) -> "Release":
        """Write the star schema tables as a new, unpublished release."""
        release = cls(
            namespace,
            f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}",
        )
        with namespace.replacing() as write:
            run_concurrently(
                namespace.spark,
                lambda table: write(release.stored_name(table), star[table]),
                STAR_TABLES,
            )
        return release

    @classmethod
    def published(cls, namespace: Namespace) -> "Release":
        """Return the currently published release."""
        record = namespace.journal(_RELEASE_JOURNAL).latest()
        if record is None:
            raise MissingTableError(
                f"no star has been published in namespace {namespace.name}"
            )
        return cls(namespace, record["release"])

    def stored_name(self, table: str) -> str:
        """Return the physical name of ``table`` in this release."""
        return f"{table}__{self.name}"

    def tables(self) -> Tables:
        """Return the release's tables, keyed by logical name."""
        return {
            table: self.namespace.read(self.stored_name(table)) for table in STAR_TABLES
        }

    def publish(self) -> None:
        """Make this the current release without validating its keys. Publish an earlier release to roll back."""
        self.namespace.journal(_RELEASE_JOURNAL).append({"release": self.name})
        self.namespace.point_views(
            _PUBLISHED_POINTER,
            {table: self.stored_name(table) for table in STAR_TABLES},
        )


@dataclass(frozen=True)
class StarAudit:
    """Per-table counts of the rows in a release that violate a key constraint."""

    release: Release
    bad_rows: dict[str, int]

    @property
    def passed(self) -> bool:
        """Whether the release has no key violations."""
        return not any(self.bad_rows.values())

    def describe(self) -> DataFrame:
        """Return each table's ``row_count`` and ``bad_rows``, and whether the release was ``published``."""
        return union_all(
            df.selectExpr(
                f"'{table}' AS table_name",
                "count(*) AS row_count",
                f"{self.bad_rows[table]}L AS bad_rows",
                f"{self.passed} AS published",
            )
            for table, df in self.release.tables().items()
        )


def draft_star(cleaned: Namespace, target: Namespace) -> Release:
    """Build an unpublished release from the stored cleaned layer, using its calendar for the date key range."""
    tables = read_clean_layer(cleaned)
    lazy_fact = LazyTables(
        {
            FACT_TABLE: lambda: build_fact_from_cleaned(
                tables, calendar_of(tables[DATE_TABLE])
            )
        }
    )
    return Release.write(ChainMap(lazy_fact, build_dimensions(tables)), target)


def publish_if_sound(release: Release) -> StarAudit:
    """Validate the seven primary and 15 foreign keys, store the violations, and publish only if there are none."""
    audit = StarAudit(release, _count_key_violations(release))
    if audit.passed:
        release.publish()
    else:
        logger.error(
            "release %s not published, see %s.%s",
            release.name,
            release.namespace.name,
            VIOLATIONS_TABLE,
        )
    return audit


def build_star(cleaned: Namespace, target: Namespace | None = None) -> StarAudit:
    """Build the star schema from ``cleaned`` into ``target`` (default: ``cleaned``) and publish it if it is valid."""
    return publish_if_sound(draft_star(cleaned, target or cleaned))


def _count_key_violations(release: Release) -> dict[str, int]:
    star = release.tables()
    release.namespace.replace(VIOLATIONS_TABLE, integrity.star_violations(star))

    violations_df = release.namespace.read(VIOLATIONS_TABLE)
    violation_counts = (
        violations_df.groupBy("table_name", "column_name")
        .agg(F.sum("row_count"))
        .collect()
    )
    bad_row_counts = dict.fromkeys(STAR_TABLES, 0) | {
        table: row_count for table, _, row_count in violation_counts
    }
    violated_keys = [
        column for table, column, _ in violation_counts if table == FACT_TABLE
    ]
    if len(violated_keys) > 1:
        # A fact row can violate several foreign keys but must be counted only once.
        valid_df = integrity.without_orphans(
            star[FACT_TABLE],
            violations_df.withColumnRenamed("key", "missing_id"),
            violated_keys,
        )
        bad_row_counts[FACT_TABLE] = star[FACT_TABLE].count() - valid_df.count()
    return bad_row_counts
