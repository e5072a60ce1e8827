"""Tolerant typing rules for exported text, as Spark SQL expressions.

Each rule has two forms: ``*_sql(expr)`` returns Spark SQL text for any SQL
expression (so rules compose as text), and the plain function takes a column
name and returns a ``Column``. Building a rule as one SQL expression costs one
call into the JVM, where the DataFrame API would cost one per function used;
the evaluated expression is the same and runs inside whole-stage codegen. No
Python UDFs are involved. Malformed input never raises; it becomes NULL, so a
single bad row cannot fail a job, even with ANSI mode on.

Rules
-----
INT    trim white space; an optional sign and digits, or a plain decimal whose
       integer part is taken (``4.0`` is 4); anything else, or a value outside
       the target range, is NULL.
NUM    the profiling variant: trimmed integer text, or a decimal whose fraction
       is all zeros; anything else is NULL.
TS     an ISO-8601 date or date-time (``T`` or a space between), 0 to 6
       fraction digits, optional ``Z`` or ``+HH:MM`` offset (none means UTC).
       A date alone is midnight UTC. Impossible dates and other shapes are NULL.
BOOL   trimmed text equal to ``true`` or ``false`` in any case; else NULL.
TITLE  lower-case everything, then upper-case the first character and every
       character after a space (Spark's ``initcap``).
MISSING  NULL, empty text or one of the usual missing-value tokens.

Instants are ``TimestampType`` and assume the session time zone is UTC, which
:func:`clubflow.session.prepare_session` sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that spreadsheet and dataframe exports write for a missing value.
MISSING_TOKENS = ("null", "NULL", "NaN", "nan", "N/A", "n/a", "NA", "None", "<NA>", "#N/A")

# Regular expressions of the rules. They use character classes instead of backslash
# escapes, so they read the same whatever the session's string-literal escaping.
# "$" alone would also match before a final line break.
TS_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$(?!(?s:.))"
HAS_OFFSET = "(Z|[+-][0-9]{2}:[0-9]{2})$"
DATE_ONLY = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INT_TEXT = "^([+-]?[0-9]+)([.][0-9]*)?$"
NUM_TEXT = "^([+-]?[0-9]+)([.]0*)?$"
LEADING_INT = "^([+-]?[0-9]+)"
# White space: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = "[ \t\n\x0b\x0c\r]"
EDGE_SPACE = f"^{_WS}+|{_WS}+$"
SPACES = f"{_WS}+"


def lit_sql(text: str) -> str:
    """A Spark SQL string literal for ``text`` (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def name_sql(name: str) -> str:
    """A column reference for ``name``, quoted so any column name works."""
    return "`" + name.replace("`", "``") + "`"


def _in_list(values) -> str:
    return "(" + ", ".join(lit_sql(v) for v in values) + ")"


def strip_ws_sql(e: str) -> str:
    return f"regexp_replace({e}, {lit_sql(EDGE_SPACE)}, '')"


def empty_to_null_sql(e: str) -> str:
    return f"nullif({e}, '')"


def is_missing_sql(e: str) -> str:
    return f"({e} IS NULL OR {e} = '' OR {e} IN {_in_list(MISSING_TOKENS)})"


def null_if_missing_sql(e: str) -> str:
    return f"CASE WHEN NOT {is_missing_sql(e)} THEN {e} END"


def _digits_rule(e: str, pattern: str, type_name: str) -> str:
    digits = f"regexp_extract({strip_ws_sql(e)}, {lit_sql(pattern)}, 1)"
    return f"CASE WHEN {digits} <> '' THEN try_cast({digits} AS {type_name}) END"


def int_sql(e: str, type_name: str = "INT") -> str:
    return _digits_rule(e, INT_TEXT, type_name)


def num_sql(e: str) -> str:
    return _digits_rule(e, NUM_TEXT, "BIGINT")


def leading_int_sql(e: str) -> str:
    return _digits_rule(e, LEADING_INT, "INT")


def bool_sql(e: str) -> str:
    t = f"lower({strip_ws_sql(e)})"
    return f"CASE WHEN {t} = 'true' THEN true WHEN {t} = 'false' THEN false END"


def instant_sql(e: str) -> str:
    """TS rule. The shape is checked first because Spark's own cast is more
    lenient (it takes ``2024-5-1``, ``2024-05`` and seven fraction digits).
    Text without an offset is completed with ``Z`` so the result does not
    depend on the session time zone."""
    completed = (
        f"CASE WHEN {e} RLIKE {lit_sql(HAS_OFFSET)} THEN {e} "
        f"WHEN {e} RLIKE {lit_sql(DATE_ONLY)} THEN concat({e}, 'T00:00:00Z') "
        f"ELSE concat({e}, 'Z') END"
    )
    return f"CASE WHEN {e} RLIKE {lit_sql(TS_SHAPE)} THEN try_to_timestamp({completed}) END"


def title_sql(e: str) -> str:
    return f"initcap({e})"


def _column(name: str, builder, *args) -> Column:
    return F.expr(builder(name_sql(name), *args))


def strip_ws(name: str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return _column(name, strip_ws_sql)


def empty_to_null(name: str) -> Column:
    """Empty text becomes NULL; everything else, blank text included, is kept."""
    return _column(name, empty_to_null_sql)


def is_missing(name: str) -> Column:
    """True for NULL, empty text or an exact missing-value token (never NULL)."""
    return _column(name, is_missing_sql)


def null_if_missing(name: str) -> Column:
    """MISSING rule: NULL for missing-value tokens and empty text, else the value."""
    return _column(name, null_if_missing_sql)


def parse_int(name: str, type_name: str = "INT") -> Column:
    """INT rule: integer part of trimmed integer or plain decimal text."""
    return _column(name, int_sql, type_name)


def parse_num(name: str) -> Column:
    """NUM rule (bigint): trimmed integer text, or a decimal with zero fraction."""
    return _column(name, num_sql)


def parse_leading_int(name: str) -> Column:
    """Leading integer of trimmed text: ``10 days`` is 10, ``7 Days`` is 7."""
    return _column(name, leading_int_sql)


def parse_bool(name: str) -> Column:
    """BOOL rule: trimmed ``true``/``false`` in any case, else NULL."""
    return _column(name, bool_sql)


def parse_instant(name: str) -> Column:
    """TS rule: strict ISO-8601 text to a UTC instant (``TimestampType``)."""
    return _column(name, instant_sql)


def present(name: str) -> Column:
    """The value itself, or NULL where it is blank or the word ``null`` in any case, which name nobody."""
    return F.expr(f"CASE WHEN lower({strip_ws_sql(name_sql(name))}) NOT IN ('', 'null') THEN {name_sql(name)} END")


def title_case(name: str) -> Column:
    """TITLE rule: ``4-RATI WA`` gives ``4-rati Wa``; only spaces split words."""
    return _column(name, title_sql)
