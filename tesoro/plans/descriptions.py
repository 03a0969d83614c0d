"""Table and column descriptions stored with each published table."""

from __future__ import annotations

_SPENDING_COLUMNS = {
    "fecha": "Report date, parsed from the published text with the strict forms; NULL when unreadable.",
    "codigo": "Budget code dddd-dd-dddd as published.",
    "cuarto": "Quarter label as published, such as 2024_Q1.",
    "pagado": "Paid amount, pesos.",
    "seccion": "Section code as published: I non-earmarked, II earmarked.",
    "aprobado": "Approved amount, pesos.",
    "concepto": "Spending chapter as published.",
    "devengado": "Accrued amount, pesos.",
    "modificado": "Amended amount, pesos.",
    "subejercicio": "Under-execution, pesos.",
    "surrogate_key": "Record key assigned by the publisher.",
    "ampliaciones_reducciones": "Budget adjustments, pesos.",
    "create_dttm": "Time of the load that wrote the row (UTC).",
}

_BALANCE_MART_COLUMNS = {
    "year_quarter": "Quarter label as published; NULL forms its own group.",
    "total_balance_presupuestario": "Sum of every amount of the quarter, subtotal lines included.",
    "latest_date": "Latest report date of the quarter.",
    "create_tms": "Time of the build (UTC).",
    "create_by": "Who ran the build.",
}

_SHARE_COLUMNS = {
    "grain": "YEAR or QUARTER: which grouping produced the row.",
    "cuarto": "Quarter label (QUARTER rows); NULL on YEAR rows.",
    "year": "Calendar year of the report date; for a quarter label, the year of its earliest date.",
    "ip_recaudado": "Collected own-source revenue (taxes, fees, products, uses), whole pesos.",
    "ild_recaudado": "Collected freely disposable revenue, whole pesos.",
    "ip_sobre_ild_pct": "Own-source revenue as a percentage of freely disposable revenue.",
    "create_dttm": "Time of the build (UTC).",
}

DESCRIPTIONS: dict[str, tuple[str, dict[str, str]]] = {
    "mart_spending_non_earmarked": (
        "Non-earmarked spending: conformed regular expenditure rows whose section is exactly I.",
        _SPENDING_COLUMNS,
    ),
    "mart_spending_earmarked": (
        "Earmarked spending: conformed regular expenditure rows with any other non-NULL section.",
        _SPENDING_COLUMNS,
    ),
    "mart_real_spending_growth": (
        "Inflation-adjusted growth of non-earmarked spending against five years earlier, as a fourth root.",
        {
            "year": "Calendar year X of the report date.",
            "gne_x": "Non-earmarked amended spending of year X.",
            "gne_x_minus_5": "Non-earmarked amended spending of year X-5; NULL if that year has no rows.",
            "cum_infl_factor_x": "Product of (1 + inflation) over years X-5..X.",
            "adjusted_rate_4yr": "(gne_x / (gne_x_minus_5 * factor))^(1/4) - 1 when every guard holds, else NULL.",
            "quarters_x": "Distinct quarter labels of year X, as published.",
            "quarters_x_minus_5": "Distinct quarter labels of year X-5.",
            "infl_years_in_window_x": "Inflation rate rows found in X-5..X; six are required.",
            "is_complete_year_x": "Year X has exactly four quarter labels.",
            "is_complete_year_x_minus_5": "Year X-5 has exactly four quarter labels.",
            "create_dttm": "Time of the build (UTC).",
        },
    ),
    "mart_budget_balance_quarterly": ("Quarterly budget balance of the regular ledger.", _BALANCE_MART_COLUMNS),
    "mart_budget_balance_quarterly_cp": ("Quarterly budget balance of the CP ledger.", _BALANCE_MART_COLUMNS),
    "mart_own_revenue_share": (
        "Own-source revenue as a share of freely disposable revenue, per year and per quarter label.",
        _SHARE_COLUMNS,
    ),
    "mart_own_revenue_share_annual_cp": (
        "Own-source revenue share per year from the CP edition (signed ratio).",
        _SHARE_COLUMNS,
    ),
    "mart_own_revenue_share_quarterly_cp": (
        "Own-source revenue share per quarter label from the CP edition (signed ratio).",
        _SHARE_COLUMNS,
    ),
}
