"""Yearly counts and rates over the point fact, and the same counts taken from
the raw delivery.

Every report entry is a conditional count, so all of them come out of one scan
and one small aggregation: the fact is filtered on its partition column
``year`` (partition pruning), each row is turned into 0/1 counters, and the
counters are summed per (year, round_group). Map-side partial aggregation
leaves at most one row per task and group before the shuffle, so a hot year or
match costs nothing extra. A grid of zero rows for every requested
(year, round_group) is unioned into the same aggregation, so empty years
appear with zero counts without a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtline.functions.literals import literal_rows
from courtline.functions.parsing import EARLY_ROUND, LATE_ROUND, ROUND_GROUPS, parse_int, safe_rate
from courtline.functions.rally import (
    approach_won_server,
    approach_won_side1,
    is_ace,
    is_approach,
    is_break_point,
    is_second_serve,
    second_serve_error,
    sv_attempt_point,
    sv_success_point,
)
from courtline.schemas import REPORT_YEARS

ALL_ROUNDS = "All Rounds"
# The report's seven entries per year: (query, scope).
REPORT_ENTRIES = (
    ("Q1", ALL_ROUNDS),
    ("Q2", ALL_ROUNDS),
    ("Q3", LATE_ROUND),
    ("Q4", ALL_ROUNDS),
    ("Q5", LATE_ROUND),
    ("Q6", LATE_ROUND),
    ("Q6", EARLY_ROUND),
)


def break_converted() -> Column:
    """A break point won by the returner (a NULL winner does not count)."""
    return is_break_point() & F.coalesce(
        F.col("point_winner_id").isNotNull() & (F.col("point_winner_id") != F.col("server_id")), F.lit(False)
    )


# Counters the yearly report and the reconciliation read.
REPORT_COUNTERS = (
    "points",
    "aces",
    "sv_attempts",
    "sv_successes",
    "second_serves",
    "second_serve_errors",
    "approaches",
    "approach_won_side1",
)


_COUNTER_CACHE: dict[str, Column] = {}


def fact_counters(names: Sequence[str] | None = None) -> dict[str, Column]:
    """Per-row tests over the fact that the yearly reports count (all, or the
    named ones). Column expressions are unresolved and reusable, so each is
    built once per process."""
    builders = {
        "points": lambda: F.lit(True),
        "aces": is_ace,
        "sv_attempts": sv_attempt_point,
        "sv_successes": sv_success_point,
        "second_serves": is_second_serve,
        "second_serve_errors": second_serve_error,
        "approaches": is_approach,
        "approach_won_side1": approach_won_side1,
        "approach_won_server": approach_won_server,
        "break_points": is_break_point,
        "breaks_converted": break_converted,
    }
    wanted = list(names or builders)
    for n in wanted:
        if n not in _COUNTER_CACHE:
            _COUNTER_CACHE[n] = builders[n]()
    return {n: _COUNTER_CACHE[n] for n in wanted}


def _grid(spark, years: Sequence[int], groups: Sequence[str]) -> DataFrame:
    return literal_rows(spark, [(int(y), g) for y in years for g in groups], "year int, round_group string")


def year_group_counters(
    fact: DataFrame,
    years: Sequence[int] = REPORT_YEARS,
    groups: Sequence[str] = ROUND_GROUPS,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """(year, round_group) -> the requested counters of :func:`fact_counters`,
    one row for each requested year and group, zeros included. Each row's
    tests are evaluated once, as 0/1 flags."""
    counters = fact_counters(names)
    flags = fact.where(F.col("year").isin([int(y) for y in years])).select(
        F.col("year").cast("int").alias("year"),
        "round_group",
        *[F.when(c, 1).otherwise(0).alias(n) for n, c in counters.items()],
    )
    zeros = _grid(fact.sparkSession, years, groups).select(
        "year", "round_group", *[F.lit(0).alias(n) for n in counters]
    )
    return (
        flags.unionByName(zeros)
        .groupBy("year", "round_group")
        .agg(*[F.sum(n).cast("long").alias(n) for n in counters])
    )


def year_counters(
    fact: DataFrame, years: Sequence[int] = REPORT_YEARS, names: Sequence[str] | None = None
) -> DataFrame:
    """Counters per year over all rounds, plus per-group copies prefixed
    ``late_`` and ``early_``; one row per requested year. The second
    aggregation runs over at most two rows per year."""
    c = year_group_counters(fact, years, names=names)
    counted = [n for n in c.columns if n not in ("year", "round_group")]
    late = F.col("round_group") == F.lit(LATE_ROUND)
    early = F.col("round_group") == F.lit(EARLY_ROUND)
    return c.groupBy("year").agg(
        *[F.sum(n).cast("long").alias(n) for n in counted],
        *[F.sum(F.when(late, F.col(n)).otherwise(0)).cast("long").alias(f"late_{n}") for n in counted],
        *[F.sum(F.when(early, F.col(n)).otherwise(0)).cast("long").alias(f"early_{n}") for n in counted],
    )


def points_per_year(fact: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Fact rows per year over all rounds."""
    return year_counters(fact, years, ["points"]).select("year", "points")


def aces_per_year(fact: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Fact rows per year whose first-serve code holds the winner mark."""
    return year_counters(fact, years, ["aces"]).select("year", "aces")


def late_round_points_per_year(fact: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Late-round fact rows per year. The round scope is a partition filter."""
    scoped = fact.where(F.col("round_group") == F.lit(LATE_ROUND))
    return year_counters(scoped, years, ["points"]).select("year", "points")


def _rate(df: DataFrame, num: str, den: str) -> DataFrame:
    return df.select(
        "year",
        *([c for c in ("round_group",) if c in df.columns]),
        F.col(num).alias("numerator"),
        F.col(den).alias("denominator"),
        safe_rate(num, den).alias("rate_pct"),
    )


def serve_volley_rate_per_year(fact: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Serve-and-volley successes over attempts per year, all rounds."""
    return _rate(year_counters(fact, years, ["sv_successes", "sv_attempts"]), "sv_successes", "sv_attempts")


def second_serve_error_rate_late(fact: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Late-round second-serve unforced errors over second serves per year."""
    scoped = fact.where(F.col("round_group") == F.lit(LATE_ROUND))
    return _rate(
        year_counters(scoped, years, ["second_serve_errors", "second_serves"]), "second_serve_errors", "second_serves"
    )


def approach_rate_by_round_group(fact: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Approaches won by side 1 over approaches, per year and round group."""
    return _rate(
        year_group_counters(fact, years, names=["approach_won_side1", "approaches"]), "approach_won_side1", "approaches"
    )


def approach_rate_server_wins(fact: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Approaches won by the server over approaches, per year and round group."""
    return _rate(
        year_group_counters(fact, years, names=["approach_won_server", "approaches"]), "approach_won_server", "approaches"
    )


def break_points_by_year(fact: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Break points faced and converted per year and round group."""
    c = year_group_counters(fact, years, names=["break_points", "breaks_converted"])
    return c.select(
        "year",
        "round_group",
        F.col("break_points"),
        F.col("breaks_converted").alias("converted"),
        safe_rate("breaks_converted", "break_points").alias("rate_pct"),
    )


def _entries(per_year: DataFrame, entries: list[tuple[str, str, Column, Column]], value_name: str, with_rate=True):
    """Unpivot per-year columns into one row per (year, query, scope)."""
    structs = [
        F.struct(
            F.lit(q).alias("query"),
            F.lit(s).alias("scope"),
            v.cast("long").alias(value_name),
            *([r.cast("double").alias("rate_pct")] if with_rate else []),
        )
        for q, s, v, r in entries
    ]
    return per_year.select("year", F.inline(F.array(*structs)))


def yearly_report(fact: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Seven entries per year from one scan of the fact.

    ``points`` is the count for Q1-Q3 and the denominator for Q4-Q6;
    ``rate_pct`` is NULL for counts and for a zero denominator.
    """
    per_year = year_counters(fact, years, REPORT_COUNTERS)
    null = F.lit(None).cast("double")
    entries = [
        ("Q1", ALL_ROUNDS, F.col("points"), null),
        ("Q2", ALL_ROUNDS, F.col("aces"), null),
        ("Q3", LATE_ROUND, F.col("late_points"), null),
        ("Q4", ALL_ROUNDS, F.col("sv_attempts"), safe_rate("sv_successes", "sv_attempts")),
        ("Q5", LATE_ROUND, F.col("late_second_serves"), safe_rate("late_second_serve_errors", "late_second_serves")),
        ("Q6", LATE_ROUND, F.col("late_approaches"), safe_rate("late_approach_won_side1", "late_approaches")),
        ("Q6", EARLY_ROUND, F.col("early_approaches"), safe_rate("early_approach_won_side1", "early_approaches")),
    ]
    return _entries(per_year, entries, "points")


def curated_counts(fact: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """The fact-side count of each report entry, numerators for the rates."""
    per_year = year_counters(fact, years, REPORT_COUNTERS)
    entries = [
        ("Q1", ALL_ROUNDS, F.col("points"), None),
        ("Q2", ALL_ROUNDS, F.col("aces"), None),
        ("Q3", LATE_ROUND, F.col("late_points"), None),
        ("Q4", ALL_ROUNDS, F.col("sv_successes"), None),
        ("Q5", LATE_ROUND, F.col("late_second_serve_errors"), None),
        ("Q6", LATE_ROUND, F.col("late_approach_won_side1"), None),
        ("Q6", EARLY_ROUND, F.col("early_approach_won_side1"), None),
    ]
    return _entries(per_year, entries, "curated_count", with_rate=False)


def raw_counts(raw: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Report counts straight from the raw text delivery: no cleaning, no round scope.

    A row belongs to year Y when its match id starts with Y. The prefix tests are
    pushed to the scan, and the rows are counted in one aggregation.
    """
    texts = [str(int(y)) for y in years]
    mid = F.col("match_id")
    in_years = reduce(lambda a, b: a | b, [mid.startswith(t) for t in texts])
    first, second = F.col("first_serve"), F.col("second_serve")
    flags = {
        "q1": F.lit(True),
        "q2": is_ace(first),
        "q4": sv_success_point(first, second),
        "q5": second_serve_error(second),
        "q6": approach_won_side1(first, parse_int("pt_winner")),
    }
    rows = raw.where(in_years).select(
        F.substring(mid, 1, 4).cast("int").alias("year"), *[F.when(c, 1).otherwise(0).alias(n) for n, c in flags.items()]
    )
    zeros = literal_rows(raw.sparkSession, [(int(y),) for y in years], "year int").select(
        "year", *[F.lit(0).alias(n) for n in flags]
    )
    per_year = rows.unionByName(zeros).groupBy("year").agg(*[F.sum(n).cast("long").alias(n) for n in flags])
    entries = [
        ("Q1", ALL_ROUNDS, F.col("q1"), None),
        ("Q2", ALL_ROUNDS, F.col("q2"), None),
        ("Q3", LATE_ROUND, F.col("q1"), None),
        ("Q4", ALL_ROUNDS, F.col("q4"), None),
        ("Q5", LATE_ROUND, F.col("q5"), None),
        ("Q6", LATE_ROUND, F.col("q6"), None),
        ("Q6", EARLY_ROUND, F.col("q6"), None),
    ]
    return _entries(per_year, entries, "raw_count", with_rate=False)


def raw_vs_curated_counts(raw_counts_df: DataFrame, curated_counts_df: DataFrame) -> DataFrame:
    """Pair raw and curated counts entry by entry (a union and a small
    aggregation, no join) and report their difference."""
    keys = ["year", "query", "scope"]
    both = raw_counts_df.select(*keys, "raw_count", F.lit(0).cast("long").alias("curated_count")).unionByName(
        curated_counts_df.select(*keys, F.lit(0).cast("long").alias("raw_count"), "curated_count")
    )
    return (
        both.groupBy(*keys)
        .agg(F.sum("raw_count").cast("long").alias("raw_count"), F.sum("curated_count").cast("long").alias("curated_count"))
        .withColumn("difference", F.col("raw_count") - F.col("curated_count"))
    )


def yoy_rate_changes(report: DataFrame) -> DataFrame:
    """Each report entry next to the same entry of the previous year."""
    w = Window.partitionBy("query", "scope").orderBy("year")
    prev_is_last_year = F.lag("year").over(w) == F.col("year") - 1
    prev_points = F.when(prev_is_last_year, F.lag("points").over(w))
    prev_rate = F.when(prev_is_last_year, F.lag("rate_pct").over(w))
    return (
        report.withColumns({"prev_points": prev_points, "prev_rate_pct": prev_rate})
        .withColumns(
            {
                "points_change": F.col("points") - F.col("prev_points"),
                "rate_change_pct": F.col("rate_pct") - F.col("prev_rate_pct"),
            }
        )
        .select(
            "year",
            "query",
            "scope",
            "points",
            "prev_points",
            "points_change",
            "rate_pct",
            "prev_rate_pct",
            "rate_change_pct",
        )
    )


def points_rollup_year_round_group(fact: DataFrame) -> DataFrame:
    """Points and aces by (year, round group), by year, by group and in total."""
    gid = F.col("_gid")
    level = F.when(gid == 0, "year_group").when(gid == 1, "year").when(gid == 2, "group").otherwise("total")
    # The fact is reduced to one row per year and group before rows are repeated for each level.
    counts = fact.groupBy("year", "round_group").agg(
        F.count(F.lit(1)).alias("points"), F.count_if(is_ace()).alias("aces")
    )
    return (
        counts.cube("year", "round_group")
        .agg(F.sum("points").alias("points"), F.sum("aces").alias("aces"), F.grouping_id("year", "round_group").alias("_gid"))
        .select(level.alias("level"), F.col("year").cast("int"), "round_group", "points", "aces")
    )


def rally_point_flags(fact: DataFrame) -> DataFrame:
    """Every fact row with the rally tests as booleans (never NULL)."""
    return fact.select(
        "match_key",
        "year",
        "round_group",
        "point_id",
        is_ace().alias("is_ace"),
        sv_attempt_point().alias("sv_attempt"),
        sv_success_point().alias("sv_success"),
        is_approach().alias("is_approach"),
        approach_won_side1().alias("approach_won_side1"),
        approach_won_server().alias("approach_won_server"),
        is_second_serve().alias("is_second_serve"),
        second_serve_error().alias("second_serve_error"),
    )


def round_code_inventory(cleaned: DataFrame, dim_match: DataFrame) -> DataFrame:
    """Every round code (NULL included) with its group, match rows and points."""
    from courtline.functions.parsing import round_group

    both = dim_match.select("round", F.lit(1).alias("m"), F.lit(0).alias("p")).unionByName(
        cleaned.select("round", F.lit(0).alias("m"), F.lit(1).alias("p"))
    )
    return (
        both.groupBy("round")
        .agg(F.sum("m").cast("long").alias("matches"), F.sum("p").cast("long").alias("points"))
        .select("round", round_group("round").alias("round_group"), "matches", "points")
    )


def tournament_late_round_share(cleaned: DataFrame) -> DataFrame:
    """Per tournament and year: points, late-round points and their share."""
    from courtline.functions.parsing import round_group

    late = round_group("round") == F.lit(LATE_ROUND)
    return (
        cleaned.groupBy("tournament", F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("points"), F.count_if(late).alias("late_points"))
        .withColumn("late_share_pct", safe_rate("late_points", "points"))
    )
