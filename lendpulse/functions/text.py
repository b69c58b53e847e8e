"""Text cleaning, lead-source parsing and display formatting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Provider whose lead sources carry a two-part routing prefix.
PREFIXED_PROVIDER = 81
# Providers whose lead source passes through unchanged.
PASS_THROUGH_PROVIDERS = (16, 23)
# Provider whose "Xpart"/"Xinter" sources end in an X marker and a short suffix.
X_MARKER_PROVIDER = 30
# Providers whose lead source is cut at the first delimiter.
DELIMITED_PROVIDERS = (30, 37, 44, 51, 58, 65, 72, 79)

_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_number(c: str | Column) -> Column:
    """Number from spreadsheet text; NULL for junk.

    The cell is trimmed and thousands commas removed; a trailing ``%``
    divides by 100. Anything that is then not a plain finite number
    (``n/a``, ``-``, ``#DIV/0!``, empty, ``nan``, ``inf``) is NULL.
    """
    text = F.regexp_replace(F.trim(_c(c)), ",", "")
    is_pct = text.endswith("%")
    body = F.when(is_pct, F.regexp_replace(text, "%$", "")).otherwise(text)
    value = body.try_cast("double")
    number = F.when(body.rlike(_NUMBER) & (F.abs(value) < float("inf")), value)
    return F.when(is_pct, number / 100.0).otherwise(number)


def strip_source_prefix(lead_source: str | Column, provider_id: str | Column) -> Column:
    """For the prefixed provider, the text after the second underscore."""
    src = _c(lead_source)
    stripped = F.regexp_replace(src, r"^[^_]*_[^_]*_", "")
    return F.when(_c(provider_id) == PREFIXED_PROVIDER, stripped).otherwise(src)


def _x_marker_cut(s: Column) -> Column:
    """Cut after an X found 1, 2 or 3 places before the last character."""
    n = F.length(s)
    expr = None
    for back in (1, 2, 3):
        pos = n - back
        hit = (pos >= 1) & (F.substring(s, pos, 1) == "X")
        cut = F.left(s, pos)
        expr = F.when(hit, cut) if expr is None else expr.when(hit, cut)
    return expr


def _delimited_cut(s: Column) -> Column:
    first = F.substring(s, 1, 1)
    rest = F.substring(s, 2, 1 << 30)
    lead = first.isin("-", "_")
    dash_rest = F.instr(rest, "-")
    under_rest = F.instr(rest, "_")
    dash = F.instr(s, "-")
    under = F.instr(s, "_")
    return (
        F.when(lead & (dash_rest > 0), F.left(rest, dash_rest - 1))
        .when(lead & (under_rest > 0), F.left(rest, under_rest - 1))
        .when(dash == 1, s)
        .when(dash > 1, F.left(s, dash - 1))
        .when(under == 1, s)
        .when(under > 1, F.left(s, under - 1))
        .otherwise(s)
    )


def canonical_source(
    lead_source: str | Column,
    provider_id: str | Column,
    pass_through: Iterable[int] = PASS_THROUGH_PROVIDERS,
    x_marker: int = X_MARKER_PROVIDER,
    delimited: Iterable[int] = DELIMITED_PROVIDERS,
) -> Column:
    """Canonical lead source by provider-specific rules; first match wins. Text between two leading delimiters may be empty."""
    pid = _c(provider_id)
    s = strip_source_prefix(lead_source, provider_id)
    low = F.lower(s)
    x_prefixed = low.startswith("xpart") | low.startswith("xinter")
    x_cut = _x_marker_cut(s)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(pid.isin(*list(pass_through)), s)
        .when((pid == x_marker) & x_prefixed & x_cut.isNotNull(), x_cut)
        .when(pid.isin(*list(delimited)), _delimited_cut(s))
        .otherwise(s)
    )


def _grouped(number: Column, decimals: int) -> Column:
    return F.format_number(number, decimals)


def format_value(value: str | Column, value_type: str | Column) -> Column:
    """Display text of a metric value by its type.

    Counts are truncated toward zero and grouped in thousands; ratio, rate
    and percent types print as percent with two decimals; other types print
    two decimals. NULL and NaN print as ``-``.
    """
    v = _c(value)
    vt = F.lower(F.trim(_c(value_type)))
    missing = v.isNull() | F.isnan(v)
    as_count = _grouped(v.try_cast("long"), 0)
    as_pct = F.concat(F.regexp_replace(_grouped(v * 100.0, 2), ",", ""), F.lit("%"))
    plain = F.regexp_replace(_grouped(v, 2), ",", "")
    return (
        F.when(missing, F.lit("-"))
        .when(vt == "count", as_count)
        .when(vt.isin("ratio", "rate", "percent"), as_pct)
        .otherwise(plain)
    )
