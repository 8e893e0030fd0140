from __future__ import annotations

import pytest

from courtline.sources import files
from courtline.sources.files import read_partitions, spread, write_partitioned


def test_spread_only_under_split_inputs(spark):
    target = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == target
    many = spark.range(100).repartition(target)
    assert spread(many) is many


def test_partition_read_falls_back_to_all_rounds(spark, tmp_path):
    rows = spark.sql(
        "SELECT * FROM VALUES (2023, 'Late Round', 1), (2023, 'Early Round', 2), (2024, 'Late Round', 3) "
        "AS t(year, round_group, v)"
    )
    path = str(tmp_path / "t")
    write_partitioned(rows, path, ("year", "round_group"))
    assert sorted(r.v for r in read_partitions(spark, path, 2023, "Late Round").collect()) == [1]
    assert sorted(r.v for r in read_partitions(spark, path, 2023, "late round").collect()) == [1, 2]
    assert sorted(r.v for r in read_partitions(spark, path, 2023).collect()) == [1, 2]


@pytest.mark.parametrize("read", [files.read_delivery_csv, files.read_delivery_text_csv])
def test_files_with_different_headers_are_refused(spark, tmp_path, read):
    for name, columns in (("a", files.RAW_COLUMNS), ("b", files.RAW_COLUMNS[::-1])):
        (tmp_path / f"{name}.csv").write_text(",".join(columns) + "\n" + ",".join("1" for _ in columns) + "\n")
    with pytest.raises(Exception, match="(?i)header"):
        read(spark, str(tmp_path)).collect()
