"""Parsing of delivered text and the derived keys of the star schema.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation and behave the same whether ANSI mode is on or off
(they use ``try_*`` functions and never raise on bad input).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Round codes that count as late rounds. Matching is exact and case-sensitive:
# 'QF' and 'sf' are early rounds.
LATE_ROUND_CODES = ("F", "SF", "Q")
LATE_ROUND = "Late Round"
EARLY_ROUND = "Early Round"
ROUND_GROUPS = (LATE_ROUND, EARLY_ROUND)

_DATE_TEXT = r"^[0-9]{8}$"


def ci(c: str | Column) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column) -> Column:
    """Text to int: a base-10 integer in the 32-bit range after trimming white
    space, else NULL. Values such as ``'bad'``, ``'12a'`` or ``'1.0'`` become
    NULL instead of failing the job.

    Spark's ``try_cast`` implements exactly this rule natively (no regular
    expression per value).
    """
    return ci(c).try_cast("int")


def parse_yyyymmdd(c: str | Column) -> Column:
    """Eight-digit ``yyyyMMdd`` text to a date; anything else (month 13, day 32,
    seven digits, white space) gives NULL."""
    c = ci(c)
    return F.when(c.rlike(_DATE_TEXT), F.try_to_date(c, "yyyyMMdd"))


def round_group(round_col: str | Column, late_codes: Sequence[str] = LATE_ROUND_CODES) -> Column:
    """'Late Round' when the round code is exactly one of ``late_codes``, else
    'Early Round' (a NULL round is early)."""
    return F.when(ci(round_col).isin(list(late_codes)), F.lit(LATE_ROUND)).otherwise(F.lit(EARLY_ROUND))


def match_key(
    date: str | Column = "date",
    tournament: str | Column = "tournament",
    player1: str | Column = "player1_name",
    player2: str | Column = "player2_name",
) -> Column:
    """Lower-case hex SHA-256 of ``date|tournament|player1|player2``.

    The date renders as ``yyyy-MM-dd``; NULL parts are left out together with
    their separator. The round is not part of the key.
    """
    return F.sha2(
        F.concat_ws("|", F.date_format(ci(date), "yyyy-MM-dd"), ci(tournament), ci(player1), ci(player2)),
        256,
    )


def safe_rate(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator * 100`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(ci(numerator).cast("double"), ci(denominator)) * F.lit(100.0)
