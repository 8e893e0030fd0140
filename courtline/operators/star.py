"""Star schema: match and player dimensions and the point fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.parsing import LATE_ROUND_CODES, match_key, round_group
from courtline.schemas import DIM_MATCH_COLUMNS, FACT_COLUMNS, MATCH_COLUMNS, MATCH_JOIN_COLUMNS


def build_dim_match(cleaned: DataFrame, late_codes=LATE_ROUND_CODES, key_includes_round: bool = False) -> DataFrame:
    """One row per distinct (date, tournament, round, player1_name, player2_name).

    ``match_key`` hashes date, tournament and both players but not the round, so
    a pairing recorded under two round codes yields two rows sharing one key.
    ``key_includes_round`` adds the round to the key for callers who want one
    key per row.
    """
    key = match_key()
    if key_includes_round:
        key = F.sha2(
            F.concat_ws(
                "|", F.date_format("date", "yyyy-MM-dd"), "tournament", "player1_name", "player2_name", "round"
            ),
            256,
        )
    return (
        cleaned.select(*MATCH_COLUMNS)
        .distinct()
        .withColumns(
            {
                "match_key": key,
                "year": F.year("date"),
                "round_group": round_group("round", late_codes),
            }
        )
        .select(*DIM_MATCH_COLUMNS)
    )


def distinct_player_names(cleaned: DataFrame) -> DataFrame:
    """Every distinct name from either player column, NULL included, in one scan
    and one shuffle (both columns are exploded, then deduplicated)."""
    return cleaned.select(F.explode(F.array("player1_name", "player2_name")).alias("player_name")).distinct()


def build_dim_player(cleaned: DataFrame) -> DataFrame:
    """Player dimension: name, SHA-256 key of the name and a unique numeric id.

    The id is unique but neither dense nor stable between runs; the key is the
    stable identifier.
    """
    return distinct_player_names(cleaned).select(
        "player_name",
        F.sha2("player_name", 256).alias("player_key"),
        F.monotonically_increasing_id().alias("player_id"),
    )


def build_fact(cleaned: DataFrame, dim_match: DataFrame, join_on_round: bool = False) -> DataFrame:
    """Join every cleaned point to the match rows with equal date, tournament and
    players, and project the 14 fact columns.

    NULL keys never match. The round is not a join column by default, so a
    pairing with two round codes gives each of its points twice. Spark chooses
    the strategy from the dimension's measured size: a broadcast hash join when
    the written dimension is under the broadcast threshold, otherwise a
    sort-merge join whose skewed partitions adaptive execution splits.
    """
    keys = list(MATCH_JOIN_COLUMNS) + (["round"] if join_on_round else [])
    dim = dim_match.select(*keys, "match_key", "year", "round_group")
    return _as_fact(cleaned.join(dim, keys, "inner"))


def shared_pairings(dim_match: DataFrame) -> DataFrame:
    """The pairings (date, tournament and both players) that have several match rows,
    as under two round codes, with what these rows give the fact."""
    row = F.struct("match_key", "year", "round_group")
    rows = dim_match.dropna(subset=list(MATCH_JOIN_COLUMNS)).groupBy(*MATCH_JOIN_COLUMNS)
    return rows.agg(F.collect_list(row).alias("matches")).where(F.size("matches") > 1)


def build_own_fact(cleaned: DataFrame, shared: DataFrame) -> DataFrame:
    """:func:`build_fact` for points that :func:`build_dim_match` built the dimension from.

    Each of these points has its own match row there, which follows from the point.
    So only the few pairings with more rows (``shared``, from :func:`shared_pairings`)
    have to be joined, and the points need no shuffle however many matches there are.
    """
    own = F.struct(match_key().alias("match_key"), F.year("date").alias("year"), round_group("round").alias("round_group"))
    points = cleaned.dropna(subset=list(MATCH_JOIN_COLUMNS)).join(shared, list(MATCH_JOIN_COLUMNS), "left")
    return _as_fact(points.select("*", F.inline(F.coalesce("matches", F.array(own)))))


def _as_fact(joined: DataFrame) -> DataFrame:
    return joined.select(
        "match_key",
        "year",
        "round_group",
        "point_id",
        "set1",
        "set2",
        "gm1",
        "gm2",
        F.col("pts").alias("game_score"),
        F.col("gm_num").alias("game_number_in_match"),
        F.col("svr").alias("server_id"),
        F.col("first_serve").alias("rally_1st_serve"),
        F.col("second_serve").alias("rally_2nd_serve"),
        F.col("pt_winner").alias("point_winner_id"),
    )


def fact_in_order(fact: DataFrame) -> DataFrame:
    """Fact columns in schema order (a partitioned read puts partition columns last)."""
    return fact.select(*FACT_COLUMNS)
