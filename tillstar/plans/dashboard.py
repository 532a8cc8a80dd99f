"""Write the backing table for each dashboard panel."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstar.operators.frames import union_all
from tillstar.plans.star_build import Release
from tillstar.reports import panels
from tillstar.reports.facts import StarFacts
from tillstar.sources.catalog import Namespace


class _PlotSpec(NamedTuple):
    """SQL expressions that select a chart's labels and values from its panel table."""

    label: str
    value: str
    sublabel: str = "''"


_KPI_PANELS = (
    "total_orders",
    "total_revenue",
    "average_installments",
    "delayed_orders_count",
)
_PLOTS = {
    "payment_distribution": _PlotSpec("PaymentMethod", "Percentage"),
    "payment_by_category": _PlotSpec(
        "PaymentMethod", "TotalOrders", sublabel="ProductCategory"
    ),
    "orders_by_month": _PlotSpec("YearMonth", "OrderCount"),
    "peak_month": _PlotSpec("YearMonth", "OrderCount"),
    "orders_by_hour": _PlotSpec("OrderHour", "OrderCount"),
    "orders_by_season": _PlotSpec("Season", "TotalOrders"),
    "delay_by_feedback": _PlotSpec("FeedbackScore", "AvgDeliveryDelayDays"),
    "route_logistics": _PlotSpec(
        "SellerState", "DelayPercentage", sublabel="UserState"
    ),
    "state_frequency_geo": _PlotSpec("State", "PurchaseFrequency"),
}


def refresh_dashboard(
    star: Namespace, coordinates: DataFrame, output: Namespace
) -> None:
    """Overwrite one table per panel in ``output``, all computed from the same published release."""
    facts = StarFacts(Release.published(star).tables())
    output.replace_all(
        {
            "kpi_summary": panels.kpi_summary(facts),
            "payment_distribution": panels.payment_distribution(facts),
            "payment_by_category": panels.payment_by_category(facts),
            "orders_by_month": panels.orders_by_month(facts),
            "peak_month": panels.peak_month(facts),
            "orders_by_hour": panels.orders_by_hour(facts),
            "orders_by_season": panels.orders_by_season(facts),
            "delay_by_feedback": panels.delay_by_feedback(facts),
            "route_logistics": panels.route_logistics(facts),
            "state_frequency_geo": panels.state_frequency_geo(facts, coordinates),
        }
    )


def read_chart_points(namespace: Namespace) -> DataFrame:
    """Union all panel tables into ``panel``, ``label``, ``sublabel`` and ``value`` columns for a charting tool."""
    kpis = namespace.read("kpi_summary").unpivot(
        [], list(_KPI_PANELS), "figure", "amount"
    )
    sources = {"kpi_summary": (kpis, _PlotSpec("figure", "amount"))}
    sources |= {panel: (namespace.read(panel), plot) for panel, plot in _PLOTS.items()}
    return union_all(
        df.selectExpr(
            f"'{panel}' AS panel",
            f"string({plot.label}) AS label",
            f"{plot.sublabel} AS sublabel",
            f"double({plot.value}) AS value",
        )
        for panel, (df, plot) in sources.items()
    )
