from __future__ import annotations

from courtline.__main__ import job_names, main


def test_every_job_is_listed():
    names = job_names()
    assert {"yearly_report", "raw_ingestion", "stream_point_ingest", "player_elo_ratings"} <= set(names)
    assert "read_point_rows" not in names and "warehouse_for" not in names


def test_list_prints_jobs(capsys):
    assert main(["--list"]) == 0
    assert "points_per_year" in capsys.readouterr().out.split()
