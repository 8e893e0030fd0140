"""Results that must hold after a stop, for late or reversed messages, and for every row."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from compare import assert_same, duck

from courtline.operators import graph, metrics_sql
from courtline.plans import fs, jobs
from courtline.plans.pipeline import STAGE_COUNTS, Warehouse, run_load, stage_row_counts
from courtline.schemas import RAW_COLUMNS
from courtline.sources.files import CHARTING_HEADER, DeliveryHeaderError, read_delivery_csv, read_delivery_text_csv


@pytest.mark.parametrize("lost", ["cleaned", "fact"])
def test_missing_counts_are_made_up(spark, sf0001, tmp_path, lost):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    run_load(wh, lambda: jobs.read_point_rows(spark, sf0001))
    # As a stop between a stage's write and its count leaves it.
    counts = {k: v for k, v in wh.stage_counts().items() if k not in STAGE_COUNTS[lost]}
    fs.write_text(spark, wh.path("_stage_counts.json"), str(counts).replace("'", '"'))
    assert run_load(wh, lambda: jobs.read_point_rows(spark, sf0001)) == []
    assert_same(stage_row_counts(wh), duck(sf0001), metrics_sql.STAGE_ROW_COUNTS_SQL, None, "counts")


def test_long_path_is_one_group(spark):
    names = ["a", *(f"m{i:03d}" for i in range(120, -1, -1)), "b"]
    links = spark.createDataFrame([p for a, b in zip(names, names[1:]) for p in ((a, b), (b, a))], "src string, dst string")
    assert {tuple(r) for r in graph.connected_components(links).collect()} == {(n, "a") for n in names}


def test_player_groups_cover_all_linked_players(spark, sf0001):
    groups = jobs.player_graph_components(spark, sf0001).collect()
    links = graph.player_links(jobs.raw_ingestion(spark, sf0001)).collect()
    found = {r["player"]: r["component"] for r in groups}
    assert found.keys() == {r["src"] for r in links}
    assert all(found[r["src"]] == found[r["dst"]] for r in links)
    for r in groups:
        members = [p for p, c in found.items() if c == r["component"]]
        assert (r["component"], r["component_size"]) == (min(members), len(members))


def test_distinct_match_estimates_are_near(spark, sf0001):
    cleaned = jobs.raw_ingestion(spark, sf0001)
    estimates = jobs.approx_distinct_matches_by_tournament(spark, sf0001)
    value = next(c for c in estimates.columns if c != "tournament")
    matches = cleaned.select("tournament", "date", "round", "player1_name", "player2_name").distinct()
    exact = {r["tournament"]: r["count"] for r in matches.groupBy("tournament").count().collect()}
    found = {r["tournament"]: r[value] for r in estimates.collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[t] - n) <= 0.05 * n for t, n in exact.items())


def test_csv_header_names_decide(spark, tmp_path):
    """Made-up delivery lines."""
    values = dict(zip(RAW_COLUMNS, ["20240501-M-Open-F-Ann-Bea", "1", "0", "0", "0", "0", "0-0", "1", "0", "1", "4*", "", 'a ""b"", c', "2"]))

    def write(name, header, columns):
        path = tmp_path / name
        path.write_text(",".join(header) + "\n" + ",".join(f'"{values[c]}"' for c in columns) + "\n")
        return str(path)

    swapped = list(reversed(RAW_COLUMNS))
    for path in (write("a.csv", swapped, swapped), write("b.csv", CHARTING_HEADER, RAW_COLUMNS)):
        for reader in (read_delivery_csv, read_delivery_text_csv):
            row = reader(spark, path).first()
            assert (row["match_id"], str(row["pt_winner"]), row["notes"]) == (values["match_id"], "2", 'a "b", c')
    with pytest.raises(DeliveryHeaderError):
        read_delivery_csv(spark, write("c.csv", ["x", *RAW_COLUMNS[1:]], RAW_COLUMNS))


def test_csv_delivery_to_report(spark, sf0001, tmp_path):
    path = str(tmp_path / "delivery")
    jobs.read_point_rows(spark, sf0001).write.option("header", True).option("escape", '"').csv(path)
    assert_same(jobs.yearly_report_from_csv(spark, path), duck(sf0001), metrics_sql.YEARLY_REPORT_SQL, None, "report")
