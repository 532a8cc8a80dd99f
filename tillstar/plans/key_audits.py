"""Audit keys on demand, saving every offending key for follow-up. Violations are reported, never raised."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillstar.operators import integrity
from tillstar.operators.star import FACT_TABLE, Tables
from tillstar.sources.catalog import Namespace
from tillstar.sources.scratch import materialize

OFFENDING_KEYS_TABLE = "offending_keys"
ORPHAN_KEYS_TABLE = "orphan_keys"


def audit_primary_keys(
    tables: Tables, primary_keys: Mapping[str, Sequence[str]], output: Namespace
) -> DataFrame:
    """Write the duplicate and null keys of the tables in ``primary_keys``, and return one summary row per table."""
    key_counts = materialize(integrity.key_census(tables, primary_keys))
    output.replace(OFFENDING_KEYS_TABLE, key_counts.filter("key IS NOT NULL"))
    return integrity.primary_key_summary(key_counts, primary_keys)


def audit_foreign_keys(star: Tables, output: Namespace) -> DataFrame:
    """Write the fact table's orphan keys, and return one row of counts per foreign key."""
    output.replace(ORPHAN_KEYS_TABLE, integrity.star_orphans(star))
    return integrity.foreign_key_summary(
        star[FACT_TABLE], output.read(ORPHAN_KEYS_TABLE)
    )
