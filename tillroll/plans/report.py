"""End-of-run report with overall metrics and the top categories, regions and products."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc, lit, when

from tillroll.functions.money import dollar_text
from tillroll.functions.rows import build_asc_sort_keys
from tillroll.operators import summaries
from tillroll.operators.joins import union_all
from tillroll.operators.ranking import top_per_group
from tillroll.operators.summaries import Summary
from tillroll.sources.scratch import stage


class Section(NamedTuple):
    """A report section: the top `lines` rows of a summary, with its columns renamed."""

    name: str
    title: str
    summary: Summary
    lines: int
    columns: Mapping[str, str]


_TRANSACTIONS = {"transactions": "total_transactions"}
_UNITS = {"units": "total_units_sold"}
_REVENUE = {"revenue": "total_revenue"}
_VALUE = {"avg_value": "avg_transaction_value"}
_PRICE = {"avg_unit_price": "avg_unit_price"}

SECTIONS = (
    Section(
        "overall",
        "All sales",
        summaries.OVERALL_STATS,
        1,
        _TRANSACTIONS | _REVENUE | _VALUE,
    ),
    Section(
        name="top_categories",
        title="Leading categories",
        summary=summaries.SALES_BY_CATEGORY,
        lines=5,
        columns={"label": "category"}
        | _TRANSACTIONS
        | _UNITS
        | _REVENUE
        | _VALUE
        | _PRICE,
    ),
    Section(
        name="regions",
        title="Regions",
        summary=summaries.SALES_BY_REGION,
        lines=20,
        columns={"label": "region"} | _TRANSACTIONS | _UNITS | _REVENUE | _VALUE,
    ),
    Section(
        name="top_products",
        title="Leading products",
        summary=summaries.PRODUCT_PERFORMANCE,
        lines=5,
        columns={"label": "product_name", "category": "category"} | _UNITS | _REVENUE,
    ),
)
REPORTED_SUMMARIES = tuple(section.summary for section in SECTIONS)


def build_report(sales_df: DataFrame) -> DataFrame:
    """Build one row per report line in a single pass over enriched sales."""
    keys = dict.fromkeys(key for summary in REPORTED_SUMMARIES for key in summary.keys)
    totals_df = stage(summaries.aggregate_totals(sales_df, *keys))
    return build_report_lines(
        {summary.name: summary.from_totals(totals_df) for summary in REPORTED_SUMMARIES}
    )


def build_report_lines(summary_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row per report line from the `REPORTED_SUMMARIES` tables, keyed by name."""
    tiebreak_cols = [
        f"key_{i}"
        for i in range(max(len(summary.keys) for summary in REPORTED_SUMMARIES))
    ]
    candidates_df = union_all(
        summary_dfs[section.summary.name].select(
            lit(section.name).alias("section"),
            lit(section.lines).alias("lines"),
            *(col(source).alias(name) for name, source in section.columns.items()),
            *(
                col(key).alias(alias)
                for key, alias in zip(section.summary.keys, tiebreak_cols)
            ),
        )
        for section in SECTIONS
    )
    max_lines = max(section.lines for section in SECTIONS)
    ranked_df = top_per_group(
        candidates_df,
        ["section"],
        [desc("revenue"), *build_asc_sort_keys(tiebreak_cols)],
        max_lines,
    )
    is_overall = col("section") == "overall"
    return ranked_df.filter(col("position") <= col("lines")).select(
        "section",
        "position",
        "label",
        "category",
        *(_TRANSACTIONS | _UNITS | _REVENUE | _VALUE | _PRICE),
        when(is_overall, dollar_text(col("revenue"))).alias("revenue_text"),
        when(is_overall, dollar_text(col("avg_value"))).alias("avg_value_text"),
    )


def render(report_df: DataFrame, made_at: datetime | None = None) -> str:
    """Render the report as text with a timestamp header. Collects at most a few dozen rows."""
    rows = sorted(report_df.collect(), key=lambda row: row.position)
    made_at = made_at or datetime.now(UTC)
    parts = [f"Sales report, made {made_at.isoformat(sep=' ', timespec='seconds')}"]
    for section in SECTIONS:
        section_rows = [row for row in rows if row.section == section.name]
        parts.append(
            f"{section.title}\n{_format_table(section_rows, list(section.columns))}"
        )
    return "\n\n".join(parts)


def _format_table(rows: Sequence[Row], column_names: Sequence[str]) -> str:
    columns = []
    for name in column_names:
        cells = [name.replace("_", " "), *(_format_cell(row[name]) for row in rows)]
        width = max(map(len, cells))
        align = str.ljust if name in ("label", "category") else str.rjust
        columns.append([align(cell, width) for cell in cells])
    return "\n".join("  " + "  ".join(line) for line in zip(*columns))


def _format_cell(value: object) -> str:
    match value:
        case None:
            return "-"
        case float():
            return f"${value:,.2f}"
        case int():
            return f"{value:,}"
        case _:
            return str(value)
