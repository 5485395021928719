"""DuckDB spellings of the cleaning rules, for reference SQL of the queries.

The reference SQL states what a query returns, over the same tables
registered as views under their names; tests compare it with the Spark
result. These helpers expand to plain SQL expressions.
"""

# Python's str.isspace() characters, as an RE2 class (see functions.text).
WS = r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# pandas' default missing-value tokens, as in functions.text.MISSING_TOKENS.
TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def strip(x: str) -> str:
    return rf"regexp_replace({x}, '\A{WS}+|{WS}+\z', '', 'g')"


def collapse(x: str) -> str:
    return rf"regexp_replace({strip(x)}, '{WS}+', ' ', 'g')"


def clean(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN {s} IN ({TOKENS}) THEN NULL ELSE {s} END)"


def score(x: str) -> str:
    s = strip(x)
    return rf"(CASE WHEN regexp_full_match({s}, '-?[0-9]+(\.[0-9]+)?') THEN CAST({s} AS DOUBLE) END)"


def kind(x: str) -> str:
    s = strip(x)
    return (
        f"(CASE WHEN {s} IN ({TOKENS}) THEN 'missing' "
        rf"WHEN regexp_full_match({s}, '-?[0-9]+(\.[0-9]+)?') THEN 'numeric' ELSE 'junk' END)"
    )


def recorded(x: str) -> str:
    s = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN TRY_CAST({s} AS TIMESTAMP) END)"
    )


def half_even(x: str, places: int) -> str:
    f = 10**places
    return f"(round_even(round(({x}) * {f}, 6), 0) / {f})"


def tagged_cells(export: str) -> str:
    """Distinct cells of one export with normalized column, subject, field."""
    col = collapse("column_name")
    return f"""
    SELECT DISTINCT submission_seq, column_name, cell, {col} AS col
    FROM answer_cells WHERE export_name = '{export}'"""


def split_cols(src: str) -> str:
    return rf"""
    SELECT *, split_part(col, '_', 1) AS subject,
           regexp_replace(CASE WHEN strpos(col, '_') > 0 THEN substr(col, strpos(col, '_') + 1) ELSE '' END,
                          '_1\z', '') AS field,
           suffix(col, '_1') AS is_score
    FROM ({src})"""
