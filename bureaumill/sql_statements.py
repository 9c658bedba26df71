"""Reference SQL implementations of the queries (DuckDB dialect), used to validate the Spark jobs.

Each statement is a file in a ``sql`` directory next to its query's code. The statements share no
layouts or rules with the Spark code. They read the input tables as views and reference each other
by file name.
"""

import re
from functools import cache
from pathlib import Path

_SPACE = r"[\t-\r\x{85}\pZ]"
_INTEGER = "[+-]?[0-9]+(?:_[0-9]+)*"

# Macros that the SQL files can apply to a column or slice. "@" is the argument placeholder.
_MACROS = {
    "AS_DATE": (
        "try(make_date(nullif(greatest(AS_INTEGER(STRIP(@)[7:]), 0), 0),"
        " AS_INTEGER(STRIP(@)[1:2]), AS_INTEGER(STRIP(@)[4:5])))"
    ),
    "AS_INTEGER": f"CAST(nullif(regexp_extract(STRIP(@), '^{_INTEGER}$'), '') AS BIGINT)",
    "AS_AMOUNT": (
        "(CAST(nullif(regexp_extract(STRIP(@),"
        f" '^[$]?{_SPACE}*({_INTEGER}){_SPACE}*[KM]?$', 1), '')"
        " AS BIGINT) * CASE right(STRIP(@), 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END)"
    ),
    "MONTH_SHAPED": "regexp_full_match(@, '(?s)[0-9]{2}.[0-9]+')",
    "DATE_SHAPED": "regexp_full_match(@, '(?s)[0-9]{2}.[0-9]{2}.[0-9]+')",
    "BLANK_OR_SIX_DIGITS": "regexp_full_match(STRIP(@), '([0-9]{6})?')",
    "BLANK_OR_TWO_LETTERS": r"regexp_full_match(STRIP(@), '(\pL{2})?')",
    "BLANK_OR_MEMBER": r"regexp_full_match(STRIP(@), '([0-9]{3}\pL{2}[0-9]+)?')",
    "BLANK": "(STRIP(@) = '')",
    "STRIP": f"regexp_replace(@, '^{_SPACE}+|{_SPACE}+$', '', 'g')",
}

# Distinguishes duplicate reports in intermediate statements; excluded from the final result.
_WORKING_COLUMN = "report_no"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a statement with the given name exists."""
    return name in _find_sql_files()


def get_statement(name: str) -> str:
    """Return the named statement as a single self-contained SELECT."""
    return expand_sql(_find_sql_files()[name].read_text())


def expand_sql(query: str) -> str:
    """Prepend the statements that a query depends on as CTEs, and expand all macros.

    If the first line is ``-- deliveries: <name>``, reports are read from that statement instead of
    ``raw_reports``.
    """
    source_override = re.match(r"-- deliveries: (\w+)", query)
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _find_sql_files() and name not in ctes:
                cte_body = _find_sql_files()[name].read_text()
                if name == "reports" and source_override:
                    cte_body = cte_body.replace("raw_reports", source_override[1])
                collect_dependencies(cte_body)
                ctes[name] = cte_body

    collect_dependencies(query)
    cte_sql = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in {**ctes, "result": query}.items()
    )
    return _expand_macros(
        f"WITH {cte_sql}\nSELECT * NOT LIKE '{_WORKING_COLUMN}' FROM result"
    )


def _expand_macros(sql: str) -> str:
    pattern = rf"\b({'|'.join(_MACROS)})\(((?:[^()]|\([^()]*\))*)\)"
    return re.sub(
        pattern, lambda m: _expand_macros(_MACROS[m[1]].replace("@", m[2])), sql
    )
