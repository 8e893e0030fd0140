"""Rally-code tests.

A rally code is text such as ``4+f2v1*``: a serve direction digit, an optional
``+`` marking serve-and-volley, then shots; ``*`` marks a winner or ace, ``@`` an
unforced error and ``+`` before a shot an approach. The tests here are literal,
case-sensitive substring checks, and every one returns ``false`` (never NULL)
for a NULL code, so they can be summed or used in ``count_if`` directly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.functions.parsing import ci

# Shot letters that count as a volley or overhead for serve-and-volley success.
VOLLEY_SHOTS = ("v", "z", "o", "p", "j", "k")
ACE_MARK = "*"
APPROACH_MARK = "+"
UNFORCED_ERROR_MARK = "@"
# Game scores (server first) on which the returner can win the game.
BREAK_POINT_SCORES = ("0-40", "15-40", "30-40", "40-AD")


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def first_serve_has(first: str | Column, pattern: str | None) -> Column:
    """The first-serve code contains ``pattern`` literally; no pattern means every row."""
    if pattern is None:
        return F.lit(True)
    return _false_if_null(ci(first).contains(pattern))


def is_ace(first: str | Column = "rally_1st_serve") -> Column:
    """'Ace' as the report counts it: ``*`` anywhere in the first-serve code,
    however long the rally; the second-serve code is not consulted."""
    return first_serve_has(first, ACE_MARK)


def sv_attempt(code: str | Column) -> Column:
    """Serve-and-volley attempt: the code's second character is ``+``."""
    return _false_if_null(F.substring(ci(code), 2, 1) == F.lit(APPROACH_MARK))


def contains_any(code: str | Column, letters: Sequence[str]) -> Column:
    """The code contains at least one of ``letters`` (literal, case-sensitive)."""
    return _false_if_null(ci(code).rlike("[" + "".join(re.escape(c) for c in letters) + "]"))


def sv_success(code: str | Column, volley_shots: Sequence[str] = VOLLEY_SHOTS) -> Column:
    """An attempt whose own code also holds a volley or overhead letter.

    The point's winner is not consulted."""
    return sv_attempt(code) & contains_any(code, volley_shots)


def sv_attempt_point(first: str | Column = "rally_1st_serve", second: str | Column = "rally_2nd_serve") -> Column:
    """Either serve's code is a serve-and-volley attempt."""
    return sv_attempt(first) | sv_attempt(second)


def sv_success_point(
    first: str | Column = "rally_1st_serve",
    second: str | Column = "rally_2nd_serve",
    volley_shots: Sequence[str] = VOLLEY_SHOTS,
) -> Column:
    """Either serve's code is a success on its own; ``+`` in one code and the
    volley in the other does not count."""
    return sv_success(first, volley_shots) | sv_success(second, volley_shots)


def is_approach(first: str | Column = "rally_1st_serve") -> Column:
    """Approach attempt: ``+`` anywhere in the first-serve code."""
    return first_serve_has(first, APPROACH_MARK)


def approach_won_side1(first: str | Column = "rally_1st_serve", winner: str | Column = "point_winner_id") -> Column:
    """Approach won by side 1, whoever served."""
    return is_approach(first) & _false_if_null(ci(winner) == F.lit(1))


def approach_won_server(
    first: str | Column = "rally_1st_serve",
    winner: str | Column = "point_winner_id",
    server: str | Column = "server_id",
) -> Column:
    """Approach won by the serving side; a NULL winner or server does not count."""
    return is_approach(first) & _false_if_null(ci(winner) == ci(server))


def is_second_serve(second: str | Column = "rally_2nd_serve") -> Column:
    """A second serve was played."""
    return ci(second).isNotNull()


def second_serve_error(second: str | Column = "rally_2nd_serve", pattern: str = UNFORCED_ERROR_MARK) -> Column:
    """The second-serve code contains ``pattern`` (the unforced-error mark by default)."""
    return _false_if_null(ci(second).contains(pattern))


def is_break_point(score: str | Column = "game_score", scores: Sequence[str] = BREAK_POINT_SCORES) -> Column:
    """The server-first game score is a break point."""
    return _false_if_null(ci(score).isin(list(scores)))
