"""Independent DuckDB SQL, one file per result, used to test the Spark queries.

Each file is a single SELECT over the raw tables (registered as views under their
own names) and over the results it names in ``DEPENDS_ON``, which are prepended as
common table expressions. Exact means and percents use integer arithmetic on cents,
because DuckDB divides decimals in floating point.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent

DEPENDS_ON: dict[str, tuple[str, ...]] = {
    "silver_transactions": ("silver_franchises", "silver_customers"),
    "daily_sales_by_franchise": ("silver_transactions",),
    "sales_by_product": ("silver_transactions",),
    "franchise_performance": ("silver_transactions",),
    "sales_by_country": ("silver_transactions",),
    "top_customers": ("silver_transactions",),
    "kpis": ("daily_sales_by_franchise",),
    "daily_revenue": ("daily_sales_by_franchise",),
    "product_mix": ("sales_by_product",),
    "payment_mix": ("daily_sales_by_franchise",),
    "franchise_map": ("franchise_performance",),
    "franchise_ranking": ("franchise_performance",),
    "country_mix": ("sales_by_country",),
    "top_customer_rows": ("top_customers",),
    "revenue_by_day_of_week": ("silver_transactions",),
    "revenue_by_year_month": ("silver_transactions",),
    "franchise_product_mix": ("silver_transactions",),
    "payment_mix_by_country": ("silver_transactions",),
    "customer_country_revenue": ("silver_transactions",),
    "cross_border_sales": ("silver_transactions",),
    "unmatched_sales_references": ("silver_transactions",),
    "price_total_mismatch": ("silver_transactions",),
    "franchise_coordinate_issues": ("silver_franchises",),
    "supplier_franchise_revenue": ("silver_transactions",),
    "hourly_sales_profile": ("silver_transactions",),
    "product_monthly_prices": ("silver_transactions",),
    "repeat_customers_by_franchise": ("silver_transactions",),
    "customer_retention": ("silver_transactions",),
    "revenue_overstatement": ("silver_transactions", "kept_sales"),
    "shop_distances": ("silver_franchises",),
    "franchise_neighbours": ("shop_distances", "silver_transactions"),
    "revenue_reconciliation": (
        "daily_sales_by_franchise", "sales_by_product", "franchise_performance",
        "sales_by_country", "top_customers",
    ),
}


def _closure(name: str, seen: list[str]) -> None:
    for dep in DEPENDS_ON.get(name, ()):
        _closure(dep, seen)
        if dep not in seen:
            seen.append(dep)


def text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def duckdb_query(name: str) -> str:
    """The complete DuckDB query for result ``name``, dependencies inlined as CTEs."""
    deps: list[str] = []
    _closure(name, deps)
    body = text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{text(d)}\n)" for d in deps)
    return f"WITH {ctes}\n{body}"
