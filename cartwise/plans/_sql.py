"""Fragments for the DuckDB reference queries that check the analyses.

DuckDB's plain round on doubles differs from rounding an exact decimal, so the
reference queries round in integer arithmetic: a quotient is scaled to whole
units of the last kept place and rounded half away from zero with
sign(n) * sign(d) * ((2|n| + |d|) // (2|d|)).
"""

from __future__ import annotations


def _int(expr: str, cents: bool) -> str:
    return f"CAST(({expr}) * 100 AS HUGEINT)" if cents else f"CAST(({expr}) AS HUGEINT)"


def rdiv(
    n: str,
    d: str,
    places: int = 2,
    scale: int = 1,
    n_money: bool = False,
    d_money: bool = False,
) -> str:
    """DOUBLE expression for round(scale * n / d, places); NULL when d is 0 or NULL."""
    num = f"({_int(n, n_money)} * {scale * 10 ** places * (100 if d_money else 1)})"
    den = f"({_int(d, d_money)} * {100 if n_money else 1})"
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"CAST(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))) AS DOUBLE)"
        f" / {10 ** places} END)"
    )


def pct(n: str, d: str, n_money: bool = False, d_money: bool = False) -> str:
    """DOUBLE expression for 100 * n / d rounded half away from zero to 2 places."""
    return rdiv(n, d, 2, 100, n_money, d_money)


def r(expr: str, places: int) -> str:
    """Round a DECIMAL half away from zero and report it as DOUBLE."""
    return f"CAST(round({expr}, {places}) AS DOUBLE)"


def mean(col: str, places: int = 2) -> str:
    """Mean of a money column rounded half away from zero."""
    return rdiv(f"sum({col})", f"count({col})", places, 1, n_money=True)


FULFILLED = "order_status IN ('completed', 'shipped')"
ACTIVE = "order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'returned')"
