"""Build a star schema release candidate, publish it if it passes validation, and record the diff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.calendar import calendar_of
from tillstar.operators.fact_diff import find_changed_orders
from tillstar.operators.integrity import without_orphans
from tillstar.operators.joins import bitmap_semi_join
from tillstar.operators.star import DATE_TABLE, FACT_TABLE, build_star_from_extracts
from tillstar.plans.star_build import (
    VIOLATIONS_TABLE,
    Release,
    StarAudit,
    publish_if_sound,
)
from tillstar.sources.catalog import Namespace
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.shop import Shop

CHANGES_TABLE = "star_release_changes"
# Only these foreign keys can be orphaned, because the fact table takes its other keys from the dimensions.
_EXTRACT_KEY_COLUMNS = ("UserID", "ProductID", "SellerID")


@scratch_scope()
def propose_release(shop: Shop, star: Namespace) -> StarAudit:
    """Build a full release from ``shop`` using the published release's calendar, and publish it if its keys are valid.

    The ``find_changed_orders`` diff between the two releases is always written to ``CHANGES_TABLE``, along with each
    order's ``bad_rows`` in the candidate, a ``published`` flag, and its ``visible_rows`` in the release now published.
    """
    current_tables = Release.published(star).tables()
    candidate = Release.write(
        build_star_from_extracts(shop, calendar_of(current_tables[DATE_TABLE])), star
    )
    candidate_fact_df = star.read(candidate.stored_name(FACT_TABLE))
    changes_df = materialize(
        find_changed_orders(current_tables[FACT_TABLE], candidate_fact_df)
    )
    audit = publish_if_sound(candidate)

    def filter_to_changed_orders(fact_df: DataFrame) -> DataFrame:
        return bitmap_semi_join(fact_df, changes_df, "OrderID")

    orphans_df = star.read(VIOLATIONS_TABLE).withColumnRenamed("key", "missing_id")
    valid_df = without_orphans(
        filter_to_changed_orders(candidate_fact_df), orphans_df, _EXTRACT_KEY_COLUMNS
    )
    published_df = filter_to_changed_orders(
        star.read(Release.published(star).stored_name(FACT_TABLE))
    )
    report_df = (
        changes_df.join(
            valid_df.groupBy("OrderID").agg(F.expr("count(*) AS sound_rows")),
            "OrderID",
            "left",
        )
        .join(
            published_df.groupBy("OrderID").agg(F.expr("count(*) AS visible_rows")),
            "OrderID",
            "left",
        )
        .fillna(0)
        .selectExpr(
            *changes_df.columns,
            "rows_after - sound_rows AS bad_rows",
            f"{audit.passed} AS published",
            "visible_rows",
        )
    )
    star.replace(CHANGES_TABLE, report_df)
    return audit
