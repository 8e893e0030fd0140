"""Loading a delivery from CSV files writes every table and keeps fields as they are."""

from __future__ import annotations

import pytest

from courtline.plans import jobs
from courtline.sources.files import DeliveryHeaderError

# Made-up points: a quoted comma, doubled quotes, a line break, edge white space and empty fields.
HEADER = "match_id,Pt,Set1,Set2,Gm1,Gm2,Pts,Gm#,Tbset,Svr,1st,2nd,Notes,PtWinner"
ROWS = [
    '20220710-M-Alpha-F-Ann-Bo,1,0,0,0,0,0-0,1,1,1, 4* ,,"let, ""again""\nreplayed",1',
    '20220710-M-Alpha-F-Ann-Bo,2,0,0,0,0,15-0,1,1,1,"6f1b2*","",,2',
    "20220711-M-Alpha -F-Ann-Bo,1,0,0,0,0,0-0,1,1,1,4n,4*,,1",
]


def test_all_tables_are_written(spark, tmp_path):
    for name, rows in (("a", ROWS[:1]), ("b", ROWS[1:])):
        (tmp_path / f"{name}.csv").write_text("\n".join([HEADER, *rows]) + "\n")
    tables = jobs.load_csv_delivery(spark, str(tmp_path))
    fact = {(r["year"], r["point_id"], r["rally_1st_serve"], r["rally_2nd_serve"]) for r in tables.fact().collect()}
    assert fact == {(2022, 1, " 4* ", None), (2022, 2, "6f1b2*", None), (2022, 1, "4n", "4*")}
    assert {r["tournament"] for r in tables.dim_match().collect()} == {"Alpha", "Alpha "}
    assert tables.dim_player().count() == 2 and tables.cleaned().count() == 3
    assert jobs.yearly_report_from_csv(spark, str(tmp_path)).where("year = 2022").count() > 0


def test_unknown_headers_stop_the_load(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER.replace("Svr", "Server") + "\n" + ROWS[2] + "\n")
    with pytest.raises(DeliveryHeaderError):
        jobs.load_csv_delivery(spark, str(tmp_path))
