"""Dashboard tiles and directions on hand-built monthly series."""

from __future__ import annotations

from carepulse.operators import dashboard

SUMMARY = ("year_month string, active_users bigint, nps_score double, telehealth_adoption_pct double, "
           "avg_csat double, no_show_rate_pct double")


def test_tile_changes_and_directions(spark):
    summary = spark.createDataFrame(
        [("2026-06", 1000, -10.0, 30.0, 4.1, 9.0), ("2026-07", 12000, -28.6, 0.0, 4.2, 10.7),
         ("2026-08", 12345, -30.6, 35.0, None, 10.3)], SUMMARY)
    participation = spark.createDataFrame([("2026-07", 0.0), ("2026-08", 12.5)],
                                          "year_month string, participation_rate_pct double")
    tiles = {r.kpi: r for r in dashboard.kpi_tiles(summary, participation).collect()}
    assert tiles["nps_score"].delta_pct == -7.0 and tiles["no_show_rate_pct"].delta_pct == -3.7
    assert tiles["telehealth_adoption_pct"].delta_pct is None and tiles["avg_csat"].delta_pct is None
    assert tiles["participation_rate_pct"].delta_pct is None
    assert tiles["active_users"].value_fmt == "12,345" and tiles["no_show_rate_pct"].value_fmt == "10.3%"
    assert tiles["nps_score"].value_fmt == "-31" and tiles["avg_csat"].value_fmt is None
    directions = {r.kpi: r.direction for r in dashboard.kpi_direction(dashboard.kpi_tiles(summary, participation)).collect()}
    assert directions["nps_score"] == "down" and directions["no_show_rate_pct"] == "up"
    assert directions["telehealth_adoption_pct"] == "flat" and directions["active_users"] == "up"


def test_sparklines_keep_the_last_twelve_months_oldest_first(spark):
    rows = [(f"2025-{m:02d}", 100 + m, 1.25, 30.0, 4.125, 10.0) for m in range(1, 13)]
    rows += [(f"2026-{m:02d}", 200 + m, 2.25, 30.0, 4.135, 10.0) for m in range(1, 3)]
    summary = spark.createDataFrame(rows, SUMMARY)
    participation = spark.createDataFrame([("2026-02", 5.0)], "year_month string, participation_rate_pct double")
    lines = dashboard.kpi_sparklines(summary, participation).collect()
    au = sorted((r.position, r.year_month) for r in lines if r.kpi == "active_users")
    assert au[0] == (1, "2025-03") and au[-1] == (12, "2026-02")
    nps = {r.year_month: r.value for r in lines if r.kpi == "nps_score"}
    assert nps["2025-03"] == 1.2 and nps["2026-01"] == 2.2
    assert [r.position for r in lines if r.kpi == "participation_rate_pct"] == [1]
