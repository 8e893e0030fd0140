"""Column expressions shared by every job: value parsing, rally tests, keys and rates."""

from courtline.functions.parsing import (
    ci,
    match_key,
    parse_int,
    parse_yyyymmdd,
    round_group,
    safe_rate,
)
from courtline.functions.rally import (
    approach_won_server,
    approach_won_side1,
    first_serve_has,
    is_ace,
    is_approach,
    is_break_point,
    is_second_serve,
    second_serve_error,
    sv_attempt,
    sv_attempt_point,
    sv_success,
    sv_success_point,
)

__all__ = [
    "approach_won_server",
    "approach_won_side1",
    "ci",
    "first_serve_has",
    "is_ace",
    "is_approach",
    "is_break_point",
    "is_second_serve",
    "match_key",
    "parse_int",
    "parse_yyyymmdd",
    "round_group",
    "safe_rate",
    "second_serve_error",
    "sv_attempt",
    "sv_attempt_point",
    "sv_success",
    "sv_success_point",
]
