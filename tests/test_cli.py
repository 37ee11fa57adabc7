"""The command-line runner lists reports and runs one into a Parquet folder."""

from __future__ import annotations

import os

from slicewise.__main__ import available, main
from slicewise.session import cluster_settings


def test_list(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "delivery_report:" in out and len(out.splitlines()) == len(available())


def test_run_to_parquet(spark, tiny_dir, scratch_dir):
    out = os.path.join(scratch_dir, "spend")
    assert main(["customer_total_spend", tiny_dir, "--output", out]) == 0
    purchases = spark.read.parquet(os.path.join(tiny_dir, "purchases.parquet"))
    menu = spark.read.parquet(os.path.join(tiny_dir, "menu.parquet"))
    buyers = purchases.join(menu, "product_id", "left_semi").select("customer_id").distinct()
    assert spark.read.parquet(out).count() == buyers.count()


def test_cluster_settings_scale_with_cores():
    settings = cluster_settings(4000)
    assert settings["spark.sql.shuffle.partitions"] == "12000"
    assert settings["spark.sql.adaptive.enabled"] == "true"
