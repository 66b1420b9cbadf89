"""SQL fragments shared by the DuckDB versions of the queries."""


def rounded_ratio_sql(
    numerator: str,
    denominator: str,
    result_type: str = "DECIMAL(12, 2)",
    scale: int = 2,
) -> str:
    """Build SQL for a ratio rounded half away from zero. Uses integers because DuckDB divides decimals as doubles."""
    scaled_num, scaled_denom = (
        f"CAST(({operand}) * 10000 AS HUGEINT)" for operand in (numerator, denominator)
    )
    scaled_ratio = f"sign({scaled_num}) * ((2 * {10**scale} * abs({scaled_num}) + {scaled_denom}) // nullif(2 * {scaled_denom}, 0))"
    return f"CAST(CAST({scaled_ratio} AS DECIMAL(30, 0)) * {10**-scale:.{scale}f} AS {result_type})"


def sql_literal(text: str | None) -> str:
    """Return ``text`` as an escaped SQL string literal, or ``NULL`` for ``None``."""
    return "NULL" if text is None else "'" + text.replace("'", "''") + "'"


def union_all(queries) -> str:
    """Combine the given queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(queries)


N_PURCHASES = "count(*) FILTER (amount_brl > 0)"
N_REFUNDS = "count(*) FILTER (amount_brl < 0)"
PURCHASES = "sum(amount_brl) FILTER (amount_brl > 0)"
REFUNDS = "sum(amount_brl) FILTER (amount_brl < 0)"
AVG_TICKET = rounded_ratio_sql(PURCHASES, N_PURCHASES)
YEAR_MONTH = "strftime(calendar_date, '%Y-%m')"
CARD_LABEL = "holder_name || ' (****' || card_last4 || ')'"


def format_thousands_sql(integer_expr: str) -> str:
    """Build SQL that formats an integer with ``.`` as the thousands separator."""
    return f"replace(format('{{:,}}', CAST({integer_expr} AS BIGINT)), ',', '.')"


def format_brl_sql(amount: str) -> str:
    """Build SQL that formats an amount with two decimal places in Brazilian notation, e.g. ``-1.234,50``."""
    sign = f"if({amount} < 0, '-', '')"
    return f"{sign} || {format_thousands_sql(f'floor(abs({amount}))')} || ',' || right(CAST({amount} AS VARCHAR), 2)"
