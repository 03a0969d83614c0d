"""DuckDB SQL stating what the jobs in ``tesoro.plans.jobs`` return.

Each constant is one SELECT over the raw tables, registered as views under
their table names, written independently of the Spark code so that tests can
compare the two. Expressions repeated across queries (date and amount
parsing, label folding) are built by the small helpers below and spliced into
the constants.
"""

from __future__ import annotations

RUN_TS_SQL = "TIMESTAMP '2026-02-01 00:00:00'"
ACTOR_SQL = "'tesoro'"

_FORMS = {
    "y-M-d": (r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
    "d-MMM-y": (r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}", "%d-%b-%Y"),
    "M/d/y": (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
    "y/M/d": (r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "%Y/%m/%d"),
    "d/M/y": (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
}
_AUTO = ("y-M-d", "d-MMM-y", "M/d/y")
_DEFAULT = _AUTO + ("y/M/d", "d/M/y")


def _date_text(col: str) -> str:
    return f"nullif(regexp_replace(trim({col}, ' '), ' [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}$', ''), '')"


def _date(col: str, forms=_DEFAULT) -> str:
    text = _date_text(col)
    parts = [
        f"CASE WHEN regexp_full_match({text}, '{shape}') THEN CAST(try_strptime({text}, '{fmt}') AS DATE) END"
        for shape, fmt in (_FORMS[f] for f in forms)
    ]
    return "coalesce(" + ", ".join(parts) + ")"


def _blank(col: str) -> str:
    return f"({col} IS NULL OR upper(trim({col}, ' ')) IN ('', 'NULL', 'NAN'))"


def _amount(col: str, scale: int = 0) -> str:
    kept = f"regexp_replace(trim({col}, ' '), '[^0-9.\\-]', '', 'g')"
    number = f"TRY_CAST({kept} AS DECIMAL(38,{scale}))"
    return (
        f"CASE WHEN {_blank(col)} THEN NULL "
        f"WHEN regexp_full_match({kept}, '-?[0-9]*\\.?[0-9]*') AND regexp_matches({kept}, '[0-9]') THEN "
        f"CASE WHEN regexp_full_match({col}, '\\s*\\(.*\\)\\s*') THEN -{number} ELSE {number} END "
        f"END"
    )


def _text(col: str) -> str:
    return f"nullif(trim({col}, ' '), '')"


def _fold(expr: str) -> str:
    return f"upper(translate({expr}, 'ÁÉÍÓÚÄËÏÖÜáéíóúäëïöüÑñ', 'AEIOUAEIOUaeiouaeiouNn'))"


_REVENUE_TEXT = ("cuarto", "seccion", "concepto", "surrogate_key", "clave_primaria", "clave_secundaria")
_REVENUE_AMOUNTS = ("estimado", "devengado", "recaudado", "diferencia", "modificado", "ampliaciones_reducciones")
_REVENUE_ORDER = (
    "fecha", "cuarto", "seccion", "concepto", "estimado", "devengado", "recaudado", "diferencia",
    "modificado", "surrogate_key", "clave_primaria", "clave_secundaria", "ampliaciones_reducciones",
)
_EXPENDITURE = (
    "fecha", "codigo", "cuarto", "pagado", "seccion", "aprobado", "concepto", "devengado",
    "modificado", "subejercicio", "surrogate_key", "ampliaciones_reducciones",
)
_BALANCE = ("type", "amount", "concept", "sublabel", "full_date", "year_quarter", "surrogate_key")


def _staged_revenue_select(table: str, extra: str = "", scale: int = 0) -> str:
    cols = []
    for c in _REVENUE_ORDER:
        if c == "fecha":
            cols.append(f"{_date('fecha')} AS fecha")
        elif c in _REVENUE_TEXT:
            cols.append(f"{_text(c)} AS {c}")
        else:
            cols.append(f"{_amount(c, scale)} AS {c}")
    return f"SELECT {', '.join(cols)}{extra} FROM {table}"


def _conformed_expenditure_select(table: str) -> str:
    cols = [f"{_date('fecha', _AUTO)} AS fecha" if c == "fecha" else c for c in _EXPENDITURE]
    return f"SELECT {', '.join(cols)}, {RUN_TS_SQL} AS create_dttm FROM {table}"


_EXP_COLS = ", ".join(_EXPENDITURE)
_REV_COLS = ", ".join(_REVENUE_ORDER)

# -- cleaning ------------------------------------------------------------------
CLEAN_REVENUE_TEXT_SQL = "SELECT " + ", ".join(f"{_text(c)} AS {c}" for c in _REVENUE_TEXT) + " FROM revenue_ledger"

PARSE_REVENUE_AMOUNTS_SQL = (
    "SELECT " + ", ".join(f"{_amount(c, 0)} AS {c}" for c in _REVENUE_AMOUNTS) + " FROM revenue_ledger"
)
PARSE_REVENUE_AMOUNTS_CENTS_SQL = (
    "SELECT " + ", ".join(f"{_amount(c, 2)} AS {c}" for c in _REVENUE_AMOUNTS) + " FROM revenue_ledger"
)
PARSE_REVENUE_DATES_SQL = (
    f"SELECT fecha AS fecha_raw, {_date('fecha')} AS fecha_default, {_date('fecha', _AUTO)} AS fecha_auto "
    "FROM revenue_ledger"
)
FOLD_REVENUE_LABELS_SQL = (
    f"SELECT {_text('seccion')} AS seccion, {_text('concepto')} AS concepto, "
    f"{_fold(_text('seccion'))} AS seccion_norm, {_fold(_text('concepto'))} AS concepto_norm FROM revenue_ledger"
)

# -- staging and conforming ---------------------------------------------------------
STAGE_BALANCE_SQL = f"SELECT {', '.join(_BALANCE)} FROM balance_ledger"
STAGE_EXPENDITURE_SQL = f"SELECT {_EXP_COLS} FROM expenditure_ledger"
STAGE_REVENUE_SQL = _staged_revenue_select("revenue_ledger")
CONFORM_BALANCE_SQL = f"SELECT {', '.join(_BALANCE)}, {RUN_TS_SQL} AS create_dttm FROM balance_ledger"
CONFORM_EXPENDITURE_SQL = _conformed_expenditure_select("expenditure_ledger")
BUILD_EXPENDITURE_CP_TABLE_SQL = _conformed_expenditure_select("expenditure_ledger_cp")
FULL_REFRESH_REVENUE_SQL = f"SELECT *, {RUN_TS_SQL} AS create_dttm FROM ({STAGE_REVENUE_SQL})"

# -- slices -----------------------------------------------------------------------
NON_EARMARKED_SPENDING_SQL = f"SELECT * FROM ({CONFORM_EXPENDITURE_SQL}) WHERE seccion = 'I'"
EARMARKED_SPENDING_SQL = f"SELECT * FROM ({CONFORM_EXPENDITURE_SQL}) WHERE seccion IS NOT NULL AND seccion <> 'I'"
BUILD_SPENDING_MARTS_SQL = NON_EARMARKED_SPENDING_SQL


def _annual(slice_sql: str) -> str:
    return (
        "SELECT CAST(year(fecha) AS INTEGER) AS year, count(DISTINCT cuarto) AS quarters_cnt, "
        "count(DISTINCT cuarto) = 4 AS is_complete_year, CAST(sum(modificado) AS DECIMAL(30,2)) AS gne "
        f"FROM ({slice_sql}) GROUP BY 1"
    )


ANNUAL_SPENDING_COVERAGE_SQL = _annual(NON_EARMARKED_SPENDING_SQL)


def _prior(slice_sql: str) -> str:
    return (
        f"WITH a AS ({_annual(slice_sql)}) "
        "SELECT x.year, x.gne AS gne_x, x.quarters_cnt AS quarters_x, x.is_complete_year AS is_complete_year_x, "
        "p.gne AS gne_x_minus_5, p.quarters_cnt AS quarters_x_minus_5, p.is_complete_year AS is_complete_year_x_minus_5 "
        "FROM a x LEFT JOIN a p ON p.year = x.year - 5 WHERE x.year IS NOT NULL"
    )


PRIOR_YEAR_SPENDING_SQL = _prior(NON_EARMARKED_SPENDING_SQL)


def _factors(slice_sql: str) -> str:
    return (
        f"WITH y AS (SELECT DISTINCT CAST(year(fecha) AS INTEGER) AS year FROM ({slice_sql}) WHERE fecha IS NOT NULL) "
        "SELECT y.year, CASE WHEN bool_or(r.inflation <= -1) THEN NULL "
        "ELSE product(1 + coalesce(r.inflation, 0)) END AS cum_infl_factor, "
        "count(*) AS infl_years_in_window "
        "FROM y JOIN inflation_rates r ON r.year BETWEEN y.year - 5 AND y.year GROUP BY y.year"
    )


COMPOUND_INFLATION_FACTORS_SQL = _factors(NON_EARMARKED_SPENDING_SQL)


def _growth(slice_sql: str) -> str:
    return (
        f"WITH p AS ({_prior(slice_sql)}), f AS ({_factors(slice_sql)}) "
        "SELECT p.year, p.gne_x, p.gne_x_minus_5, f.cum_infl_factor AS cum_infl_factor_x, "
        "CASE WHEN p.gne_x_minus_5 IS NOT NULL AND f.cum_infl_factor IS NOT NULL "
        "AND CAST(p.gne_x_minus_5 AS DOUBLE) * f.cum_infl_factor > 0 AND f.infl_years_in_window = 6 "
        "AND p.is_complete_year_x AND p.is_complete_year_x_minus_5 AND p.gne_x >= 0 "
        "THEN pow(CAST(p.gne_x AS DOUBLE) / (CAST(p.gne_x_minus_5 AS DOUBLE) * f.cum_infl_factor), 0.25) - 1 "
        "END AS adjusted_rate_4yr, "
        "p.quarters_x, p.quarters_x_minus_5, f.infl_years_in_window AS infl_years_in_window_x, "
        "p.is_complete_year_x, p.is_complete_year_x_minus_5, "
        f"{RUN_TS_SQL} AS create_dttm "
        "FROM p LEFT JOIN f ON f.year = p.year ORDER BY p.year"
    )


BUILD_REAL_SPENDING_GROWTH_SQL = _growth(NON_EARMARKED_SPENDING_SQL)
REAL_SPENDING_GROWTH_CP_SQL = _growth(
    f"SELECT * FROM ({_conformed_expenditure_select('expenditure_ledger_cp')}) WHERE seccion = 'I'"
)

UNCLASSIFIED_SPENDING_SQL = (
    "SELECT cuarto, count(*) AS n_rows, CAST(sum(modificado) AS DECIMAL(30,2)) AS modificado_total "
    f"FROM ({CONFORM_EXPENDITURE_SQL}) WHERE seccion IS NULL GROUP BY cuarto"
)
SPENDING_EXECUTION_BY_SECTION_SQL = (
    "SELECT CAST(year(fecha) AS INTEGER) AS year, seccion, count(*) AS n_rows, "
    + ", ".join(
        f"CAST(sum({c}) AS DECIMAL(30,2)) AS {c}"
        for c in ("aprobado", "ampliaciones_reducciones", "modificado", "devengado", "pagado", "subejercicio")
    )
    + f" FROM ({CONFORM_EXPENDITURE_SQL}) GROUP BY 1, 2"
)
EARMARKED_SHARE_BY_QUARTER_SQL = (
    "WITH t AS (SELECT cuarto, "
    "CAST(sum(CASE WHEN seccion = 'I' THEN coalesce(modificado, 0) ELSE 0 END) AS DECIMAL(30,2)) AS non_earmarked, "
    "CAST(sum(CASE WHEN seccion <> 'I' THEN coalesce(modificado, 0) ELSE 0 END) AS DECIMAL(30,2)) AS earmarked "
    f"FROM ({CONFORM_EXPENDITURE_SQL}) WHERE seccion IS NOT NULL GROUP BY cuarto) "
    "SELECT cuarto, non_earmarked, earmarked, CASE WHEN non_earmarked + earmarked <> 0 "
    "THEN CAST(earmarked AS DOUBLE) / CAST(non_earmarked + earmarked AS DOUBLE) * 100 END AS earmarked_pct FROM t"
)


def _edition_totals(table: str, suffix: str) -> str:
    return (
        "SELECT CAST(year(fecha) AS INTEGER) AS year, "
        "CASE WHEN seccion = 'I' THEN 'non_earmarked' WHEN seccion IS NOT NULL THEN 'earmarked' ELSE 'none' END "
        f"AS section_group, CAST(sum(modificado) AS DECIMAL(30,2)) AS modificado_{suffix}, "
        f"CAST(sum(pagado) AS DECIMAL(30,2)) AS pagado_{suffix} "
        f"FROM ({_conformed_expenditure_select(table)}) GROUP BY 1, 2"
    )


EXPENDITURE_EDITION_RECONCILIATION_SQL = (
    f"WITH r AS ({_edition_totals('expenditure_ledger', 'regular')}), "
    f"c AS ({_edition_totals('expenditure_ledger_cp', 'cp')}) "
    "SELECT coalesce(r.year, c.year) AS year, coalesce(r.section_group, c.section_group) AS section_group, "
    "r.modificado_regular, c.modificado_cp, CAST(c.modificado_cp - r.modificado_regular AS DECIMAL(31,2)) "
    "AS modificado_diff, r.pagado_regular, c.pagado_cp "
    "FROM r FULL OUTER JOIN c ON r.year IS NOT DISTINCT FROM c.year AND r.section_group = c.section_group"
)

# -- balance -----------------------------------------------------------------------


def _quarterly(table: str, ordered: bool) -> str:
    order = " ORDER BY year_quarter ASC NULLS LAST" if ordered else ""
    return (
        "SELECT year_quarter, CAST(sum(amount) AS DECIMAL(30,2)) AS total_balance_presupuestario, "
        f"max(full_date) AS latest_date, {RUN_TS_SQL} AS create_tms, {ACTOR_SQL} AS create_by "
        f"FROM {table} GROUP BY year_quarter{order}"
    )


QUARTERLY_BALANCE_SQL = _quarterly("balance_ledger", False)
QUARTERLY_BALANCE_CP_SQL = _quarterly("balance_ledger_cp", True)
BUILD_BUDGET_BALANCE_INDICATOR_SQL = QUARTERLY_BALANCE_SQL
BUILD_BUDGET_BALANCE_INDICATOR_CP_SQL = QUARTERLY_BALANCE_CP_SQL
STREAM_QUARTERLY_BALANCE_SQL = (
    "SELECT year_quarter, CAST(sum(amount) AS DECIMAL(30,2)) AS total_balance_presupuestario, "
    "max(full_date) AS latest_date FROM balance_ledger GROUP BY year_quarter"
)

_WELLFORMED = "regexp_full_match({c}, '[0-9]{{4}}_Q[1-4]')"


def _outside_quarter(label: str, day: str) -> str:
    return (
        f"(CAST(substr({label}, 1, 4) AS INTEGER) <> year({day}) "
        f"OR CAST(substr({label}, 7, 1) AS INTEGER) <> quarter({day}))"
    )


BALANCE_QUARTER_DATE_MISMATCH_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS ledger, year_quarter, count(*) FILTER (WHERE {_outside_quarter('year_quarter', 'full_date')}) "
    f"AS n_rows, count(*) AS n_total FROM {t} "
    f"WHERE {_WELLFORMED.format(c='year_quarter')} AND full_date IS NOT NULL GROUP BY year_quarter "
    f"HAVING count(*) FILTER (WHERE {_outside_quarter('year_quarter', 'full_date')}) > 0"
    for t in ("balance_ledger", "balance_ledger_cp")
)

# -- revenue shares ---------------------------------------------------------------------
_IP_REGULAR = "('IMPUESTOS', 'DERECHOS', 'PRODUCTOS', 'APROVECHAMIENTOS')"
_IP_CP = "('A. IMPUESTOS', 'D. DERECHOS', 'E. PRODUCTOS', 'F. APROVECHAMIENTOS')"
_ILD_CP = (
    "('INGRESOS DE LIBRE DISPOSICION', "
    "'I. TOTAL DE INGRESOS DE LIBRE DISPOSICION (I=A+B+C+D+E+F+G+H+I+J+K+L)')"
)


def _regular_share(staged_sql: str) -> str:
    ip = f"CASE WHEN {_fold('concepto')} IN {_IP_REGULAR} THEN coalesce(recaudado, 0) ELSE 0 END"
    ild = f"CASE WHEN {_fold('seccion')} = 'INGRESOS DE LIBRE DISPOSICION' THEN coalesce(recaudado, 0) ELSE 0 END"
    return (
        f"WITH s AS ({staged_sql}), "
        f"y AS (SELECT 'YEAR' AS grain, CAST(NULL AS VARCHAR) AS cuarto, CAST(year(fecha) AS INTEGER) AS year, "
        f"CAST(sum({ip}) AS DECIMAL(38,0)) AS ip_recaudado, CAST(sum({ild}) AS DECIMAL(38,0)) AS ild_recaudado "
        "FROM s GROUP BY year(fecha)), "
        f"q AS (SELECT 'QUARTER' AS grain, cuarto, CAST(year(min(fecha)) AS INTEGER) AS year, "
        f"CAST(sum({ip}) AS DECIMAL(38,0)) AS ip_recaudado, CAST(sum({ild}) AS DECIMAL(38,0)) AS ild_recaudado "
        "FROM s GROUP BY cuarto), "
        "u AS (SELECT * FROM y UNION ALL SELECT * FROM q) "
        "SELECT grain, cuarto, year, ip_recaudado, ild_recaudado, CASE WHEN ild_recaudado > 0 "
        "THEN CAST(ip_recaudado AS DOUBLE) / CAST(ild_recaudado AS DOUBLE) * 100 END AS ip_sobre_ild_pct, "
        f"{RUN_TS_SQL} AS create_dttm FROM u"
    )


BUILD_OWN_REVENUE_SHARE_SQL = _regular_share(STAGE_REVENUE_SQL)


def _cp_sums() -> str:
    ip = f"CASE WHEN {_fold('concepto')} IN {_IP_CP} THEN coalesce(recaudado, 0) ELSE 0 END"
    ild = f"CASE WHEN {_fold('concepto')} IN {_ILD_CP} THEN coalesce(recaudado, 0) ELSE 0 END"
    return f"CAST(sum({ip}) AS DECIMAL(38,0)) AS ip_recaudado, CAST(sum({ild}) AS DECIMAL(38,0)) AS ild_recaudado"


_CP_RATIO = (
    "CASE WHEN ild_recaudado <> 0 THEN CAST(ip_recaudado AS DOUBLE) / CAST(ild_recaudado AS DOUBLE) * 100 "
    "ELSE 0 END AS ip_sobre_ild_pct"
)
_STAGED_CP = _staged_revenue_select("revenue_ledger_cp")

BUILD_OWN_REVENUE_SHARE_CP_ANNUAL_SQL = (
    f"WITH t AS (SELECT CAST(year(fecha) AS INTEGER) AS year, {_cp_sums()} FROM ({_STAGED_CP}) GROUP BY 1) "
    f"SELECT year, ip_recaudado, ild_recaudado, {_CP_RATIO}, {RUN_TS_SQL} AS create_dttm FROM t "
    "ORDER BY year ASC NULLS LAST"
)
BUILD_OWN_REVENUE_SHARE_CP_QUARTERLY_SQL = (
    f"WITH t AS (SELECT cuarto, CAST(year(min(fecha)) AS INTEGER) AS year, {_cp_sums()} "
    f"FROM ({_STAGED_CP}) GROUP BY cuarto) "
    f"SELECT cuarto, year, ip_recaudado, ild_recaudado, {_CP_RATIO}, {RUN_TS_SQL} AS create_dttm FROM t "
    "ORDER BY year ASC NULLS LAST, cuarto ASC NULLS LAST"
)
REVENUE_EDITION_RECONCILIATION_SQL = (
    f"WITH r AS (SELECT * FROM ({BUILD_OWN_REVENUE_SHARE_SQL}) WHERE grain = 'YEAR'), "
    f"c AS ({BUILD_OWN_REVENUE_SHARE_CP_ANNUAL_SQL}) "
    "SELECT coalesce(r.year, c.year) AS year, r.ip_recaudado AS ip_regular, c.ip_recaudado AS ip_cp, "
    "CAST(c.ip_recaudado - r.ip_recaudado AS DECIMAL(38,0)) AS ip_diff, r.ild_recaudado AS ild_regular, "
    "c.ild_recaudado AS ild_cp, CAST(c.ild_recaudado - r.ild_recaudado AS DECIMAL(38,0)) AS ild_diff "
    "FROM r FULL OUTER JOIN c ON r.year IS NOT DISTINCT FROM c.year"
)
REVENUE_QUARTER_LABEL_CONFLICTS_SQL = (
    "SELECT cuarto, count(DISTINCT year(fecha)) AS n_years, CAST(min(year(fecha)) AS INTEGER) AS first_year, "
    f"CAST(max(year(fecha)) AS INTEGER) AS last_year, count(*) AS n_rows FROM ({STAGE_REVENUE_SQL}) "
    "WHERE cuarto IS NOT NULL AND fecha IS NOT NULL GROUP BY cuarto HAVING count(DISTINCT year(fecha)) > 1"
)
REVENUE_RESTATEMENTS_SQL = (
    f"WITH s AS ({_staged_revenue_select('revenue_ledger', ', _load_run')}), "
    "k AS (SELECT surrogate_key, min(_load_run) AS first_run, max(_load_run) AS last_run, count(*) AS n_rows "
    "FROM s WHERE surrogate_key IS NOT NULL GROUP BY surrogate_key HAVING count(DISTINCT _load_run) >= 2) "
    "SELECT k.surrogate_key, k.first_run, k.last_run, "
    "(SELECT max(fecha) FROM s WHERE s.surrogate_key = k.surrogate_key AND s._load_run = k.first_run) AS first_fecha, "
    "(SELECT max(fecha) FROM s WHERE s.surrogate_key = k.surrogate_key AND s._load_run = k.last_run) AS last_fecha, "
    "(SELECT max(recaudado) FROM s WHERE s.surrogate_key = k.surrogate_key AND s._load_run = k.first_run) "
    "AS first_recaudado, "
    "(SELECT max(recaudado) FROM s WHERE s.surrogate_key = k.surrogate_key AND s._load_run = k.last_run) "
    "AS last_recaudado, k.n_rows FROM k"
)
REVENUE_ROWS_AFTER_WATERMARK_SQL = (
    f"WITH s AS ({_staged_revenue_select('revenue_ledger', ', _load_run')}), "
    "f AS (SELECT min(_load_run) AS r FROM s), "
    "w AS (SELECT coalesce(max(fecha), DATE '2000-01-01') AS d FROM s WHERE _load_run = (SELECT r FROM f)) "
    f"SELECT {_REV_COLS} FROM s WHERE _load_run > (SELECT r FROM f) AND fecha > (SELECT d FROM w)"
)

# -- quality ------------------------------------------------------------------------
_LEDGER_COLUMNS = {
    "balance_ledger": _BALANCE,
    "balance_ledger_cp": _BALANCE,
    "expenditure_ledger": _EXPENDITURE,
    "expenditure_ledger_cp": _EXPENDITURE,
    "revenue_ledger": _REVENUE_ORDER,
    "revenue_ledger_cp": _REVENUE_ORDER,
}

DUPLICATE_SURROGATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS ledger, {_text('surrogate_key')} AS surrogate_key, count(*) AS n_rows, "
    f"count(DISTINCT ({', '.join(cols)})) AS n_versions, count(DISTINCT _load_run) AS n_runs FROM {t} "
    f"WHERE {_text('surrogate_key')} IS NOT NULL GROUP BY 2 HAVING count(*) > 1"
    for t, cols in _LEDGER_COLUMNS.items()
)
REPEATED_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS ledger, _load_run, count(*) AS records, CAST(sum(n - 1) AS BIGINT) AS extra_rows FROM "
    f"(SELECT _load_run, count(*) AS n FROM {t} GROUP BY ALL_COLUMNS_{t.upper()}) WHERE n > 1 GROUP BY _load_run"
    for t in _LEDGER_COLUMNS
)
_ALL_COLUMNS = {
    t: ", ".join(cols + ("_loader_id", "_load_run", "_extracted_at")) for t, cols in _LEDGER_COLUMNS.items()
}
for _t, _cols in sorted(_ALL_COLUMNS.items(), key=lambda item: -len(item[0])):
    REPEATED_RECORDS_SQL = REPEATED_RECORDS_SQL.replace(f"ALL_COLUMNS_{_t.upper()}", _cols)

REVENUE_AMOUNT_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS ledger, '{c}' AS column_name, {c} AS raw_value, _loader_id, surrogate_key FROM {t} "
    f"WHERE NOT {_blank(c)} AND ({_amount(c)}) IS NULL"
    for t in ("revenue_ledger", "revenue_ledger_cp")
    for c in _REVENUE_AMOUNTS
)
REVENUE_DATE_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS ledger, fecha AS raw_value, _loader_id, surrogate_key FROM {t} "
    f"WHERE {_text('fecha')} IS NOT NULL AND {_date('fecha')} IS NULL"
    for t in ("revenue_ledger", "revenue_ledger_cp")
)
EXPENDITURE_UNPARSED_DATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS ledger, regexp_replace(regexp_replace(fecha, '[0-9]', '9', 'g'), '\\p{{L}}', 'A', 'g') "
    f"AS shape, count(*) AS n_rows, count({_date('fecha')}) AS n_default_ok FROM {t} "
    f"WHERE {_text('fecha')} IS NOT NULL AND {_date('fecha', _AUTO)} IS NULL GROUP BY 2"
    for t in ("expenditure_ledger", "expenditure_ledger_cp")
)


def _anomalies(table: str, label: str, day: str) -> str:
    reason = (
        f"CASE WHEN {label} IS NULL THEN 'null' WHEN NOT {_WELLFORMED.format(c=label)} THEN 'malformed' "
        f"WHEN {day} IS NOT NULL AND {_outside_quarter(label, day)} THEN 'date_mismatch' END"
    )
    return (
        f"SELECT '{table}' AS ledger, label, reason, count(*) AS n_rows FROM "
        f"(SELECT {label} AS label, {reason} AS reason FROM {table}) WHERE reason IS NOT NULL GROUP BY 2, 3"
    )


QUARTER_LABEL_ANOMALIES_SQL = " UNION ALL ".join(
    [
        _anomalies("balance_ledger", "year_quarter", "full_date"),
        _anomalies("balance_ledger_cp", "year_quarter", "full_date"),
        _anomalies("expenditure_ledger", "cuarto", _date("fecha", _AUTO)),
        _anomalies("expenditure_ledger_cp", "cuarto", _date("fecha", _AUTO)),
        _anomalies("revenue_ledger", "cuarto", _date("fecha")),
        _anomalies("revenue_ledger_cp", "cuarto", _date("fecha")),
    ]
)

# -- data tests -------------------------------------------------------------------------
INFLATION_YEAR_DUPLICATES_SQL = (
    "SELECT year, count(*) AS n_rows FROM inflation_rates WHERE year IS NOT NULL GROUP BY year HAVING count(*) > 1"
)
LOAD_INFLATION_RATES_SQL = "SELECT CAST(year AS INTEGER) AS year, CAST(inflation AS DOUBLE) AS inflation FROM inflation_rates"
SPENDING_SECTION_VALUES_CHECK_SQL = (
    "SELECT seccion, count(*) AS n_rows FROM expenditure_ledger "
    "WHERE seccion IS NOT NULL AND seccion NOT IN ('I', 'II') GROUP BY seccion"
)
SPENDING_REQUIRED_FIELDS_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS slice, '{c}' AS column_name, surrogate_key, codigo FROM ({sql}) WHERE {c} IS NULL"
    for name, sql in (("non_earmarked", NON_EARMARKED_SPENDING_SQL), ("earmarked", EARMARKED_SPENDING_SQL))
    for c in ("fecha", "seccion", "modificado", "surrogate_key")
)
GROWTH_YEARS_WITHOUT_RATE_SQL = (
    f"SELECT g.year FROM ({BUILD_REAL_SPENDING_GROWTH_SQL}) g WHERE g.year IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM inflation_rates r WHERE r.year = g.year)"
)


def _test_counts() -> str:
    ne, ea, gr = NON_EARMARKED_SPENDING_SQL, EARMARKED_SPENDING_SQL, BUILD_REAL_SPENDING_GROWTH_SQL
    tests = [
        ("inflation_rates__year__not_null", "SELECT count(*) FROM inflation_rates WHERE year IS NULL"),
        (
            "inflation_rates__year__unique",
            "SELECT count(*) FROM (SELECT year FROM inflation_rates WHERE year IS NOT NULL "
            "GROUP BY year HAVING count(*) > 1)",
        ),
        ("inflation_rates__inflation__not_null", "SELECT count(*) FROM inflation_rates WHERE inflation IS NULL"),
    ]
    for name, sql in (("non_earmarked_spending", ne), ("earmarked_spending", ea)):
        for c in ("fecha", "seccion", "modificado", "surrogate_key"):
            tests.append((f"{name}__{c}__not_null", f"SELECT count(*) FROM ({sql}) WHERE {c} IS NULL"))
        if name == "non_earmarked_spending":
            tests.append(
                (
                    "non_earmarked_spending__seccion__accepted_values",
                    f"SELECT count(*) FROM ({sql}) WHERE seccion IS NOT NULL AND seccion NOT IN ('I')",
                )
            )
    tests.append(("real_spending_growth__year__not_null", f"SELECT count(*) FROM ({gr}) WHERE year IS NULL"))
    tests.append(("real_spending_growth__year__relationship", f"SELECT count(*) FROM ({GROWTH_YEARS_WITHOUT_RATE_SQL})"))
    return " UNION ALL ".join(
        f"SELECT '{name}' AS test_name, ({sql}) AS failures, ({sql}) = 0 AS passed" for name, sql in tests
    )


RUN_DATA_TESTS_SQL = _test_counts()

# -- load control --------------------------------------------------------------------------
_AUDITED = (
    "int_budget_balance", "int_budget_balance_cp", "int_expenditure_detail", "int_expenditure_detail_cp",
    "int_revenue_detail", "int_revenue_detail_cp", "mart_budget_balance_quarterly",
    "mart_budget_balance_quarterly_cp", "mart_spending_non_earmarked", "mart_spending_earmarked",
    "mart_real_spending_growth", "mart_own_revenue_share", "mart_own_revenue_share_annual_cp",
    "mart_own_revenue_share_quarterly_cp",
)
_MODELS_VALUES = ", ".join(f"('{m}')" for m in _AUDITED)
LAST_LOAD_WINDOWS_SQL = (
    f"WITH m(model_name) AS (VALUES {_MODELS_VALUES}), "
    "c AS (SELECT model_name, max(start_time) AS s, max(end_time) AS e FROM load_control GROUP BY model_name) "
    "SELECT m.model_name, strftime(coalesce(timezone('UTC', c.s), TIMESTAMP '2000-01-01 00:00:00'), "
    "'%Y-%m-%d %H:%M:%S') AS start_time, "
    f"strftime(coalesce(timezone('UTC', c.e), {RUN_TS_SQL}), '%Y-%m-%d %H:%M:%S') AS end_time "
    "FROM m LEFT JOIN c ON c.model_name = m.model_name"
)
RECORD_MODEL_LOADS_SQL = (
    f"WITH m(model_name) AS (VALUES {_MODELS_VALUES}), "
    "c AS (SELECT model_name, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, "
    "timezone('UTC', last_updated) AS last_updated FROM load_control) "
    f"SELECT model_name, {RUN_TS_SQL} - INTERVAL 1 HOUR AS start_time, {RUN_TS_SQL} AS end_time, "
    f"{RUN_TS_SQL} AS last_updated FROM m "
    "UNION ALL SELECT * FROM c WHERE model_name NOT IN (SELECT model_name FROM m)"
)

# -- what stands behind published figures -----------------------------------------------
REAL_SPENDING_GROWTH_DRIVERS_SQL = (
    f"WITH g AS ({BUILD_REAL_SPENDING_GROWTH_SQL}), s AS ({NON_EARMARKED_SPENDING_SQL}), "
    "x AS (SELECT g.year, codigo, any_value(cum_infl_factor_x) AS f, "
    "sum(CASE WHEN year(fecha) = g.year THEN coalesce(modificado, 0) ELSE 0 END) AS a, "
    "sum(CASE WHEN year(fecha) = g.year - 5 THEN coalesce(modificado, 0) ELSE 0 END) AS b "
    "FROM g JOIN s ON year(fecha) IN (g.year, g.year - 5) WHERE adjusted_rate_4yr IS NOT NULL GROUP BY 1, 2), "
    "c AS (SELECT *, CAST(a AS DOUBLE) - CAST(b AS DOUBLE) * f AS change FROM x) "
    "SELECT year, codigo, CAST(a AS DECIMAL(30,2)) AS spent_x, CAST(b AS DECIMAL(30,2)) AS spent_x_minus_5, "
    "CAST(b AS DOUBLE) * f AS spent_x_minus_5_real, change AS real_change, "
    "change / nullif(sum(change) OVER (PARTITION BY year), 0) * 100 AS share_of_change_pct FROM c"
)


def _overstated_part(measure: str, rows: str, date: str, amount: str, where: str) -> str:
    return f"SELECT '{measure}' AS measure, year({date}) AS year, CAST(coalesce({amount}, 0) AS DECIMAL(38,2)) AS amount, copy, current FROM {rows} WHERE {where}"


_COPY = "row_number() OVER (PARTITION BY _loader_id) > 1 AS copy"
OVERSTATED_TOTALS_SQL = (
    f"WITH r AS (SELECT *, {_COPY} FROM ({_staged_revenue_select('revenue_ledger', ', _loader_id, _load_run')})), "
    "v AS (SELECT _loader_id, lead(_loader_id) OVER (PARTITION BY coalesce(surrogate_key, chr(10) || _loader_id) "
    "ORDER BY _load_run, fecha NULLS FIRST, _loader_id) IS NULL AS current FROM r WHERE NOT copy), "
    "revenue AS (SELECT * FROM r JOIN v USING (_loader_id)), "
    f"spending AS (SELECT {_date('fecha', _AUTO)} AS day, seccion, modificado, {_COPY}, true AS current FROM expenditure_ledger), "
    f"balance AS (SELECT full_date, amount, {_COPY}, true AS current FROM balance_ledger), "
    "parts AS ("
    + " UNION ALL ".join(
        _overstated_part(*part)
        for part in (
            ("ip_recaudado", "revenue", "fecha", "recaudado", f"{_fold('concepto')} IN {_IP_REGULAR}"),
            ("ild_recaudado", "revenue", "fecha", "recaudado", f"{_fold('seccion')} = 'INGRESOS DE LIBRE DISPOSICION'"),
            ("non_earmarked", "spending", "day", "modificado", "seccion = 'I'"),
            ("earmarked", "spending", "day", "modificado", "seccion <> 'I'"),
            ("total_balance", "balance", "full_date", "amount", "true"),
        )
    )
    + ") SELECT measure, CAST(year AS INTEGER) AS year, CAST(sum(amount) AS DECIMAL(38,2)) AS published, "
    + ", ".join(
        f"CAST(sum(CASE WHEN {rows} THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS {name}"
        for name, rows in (("from_copies", "copy"), ("from_old_versions", "NOT copy AND NOT current"), ("corrected", "NOT copy AND current"))
    )
    + " FROM parts GROUP BY 1, 2"
)


def _plain(expr: str) -> str:
    return f"upper(trim(regexp_replace(strip_accents({expr}), '[\\s\\p{{Z}}\\x{{85}}\\x0B]+', ' ', 'g')))"


def _missed_part(table: str, rule: str, column: str, labels: str) -> str:
    return (
        f"SELECT '{table}' AS ledger, CAST(year(fecha) AS INTEGER) AS year, '{rule}' AS rule, {column} AS label, rule_label, "
        "count(*) AS n_rows, CAST(sum(coalesce(recaudado, 0)) AS DECIMAL(38,0)) AS missed_recaudado "
        f"FROM ({_staged_revenue_select(table)}) JOIN (SELECT unnest([{labels[1:-1]}]) AS rule_label) "
        f"ON {_plain(column)} = {_plain('rule_label')} WHERE {_fold(column)} NOT IN {labels} GROUP BY ALL"
    )


REVENUE_MISSED_BY_SPELLING_SQL = " UNION ALL ".join(
    _missed_part(*part)
    for part in (
        ("revenue_ledger", "IP", "concepto", _IP_REGULAR),
        ("revenue_ledger", "ILD", "seccion", "('INGRESOS DE LIBRE DISPOSICION')"),
        ("revenue_ledger_cp", "IP", "concepto", _IP_CP),
        ("revenue_ledger_cp", "ILD", "concepto", _ILD_CP),
    )
)
