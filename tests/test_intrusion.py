"""Alerts on small connection lines made up for the test."""

from quarry.plans.intrusion import intrusion_alerts
from quarry.sources.tables import SCHEMAS

NAMES = SCHEMAS["net_connections"].names


def _line(label, duration, urgent="0"):
    values = {"label": label, "duration": duration, "urgent": urgent}
    return ",".join(str(values.get(name, "tcp" if name in ("protocol_type", "service", "flag") else 0)) for name in NAMES)


def _alerts(spark, tmp_out, lines):
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{tmp_out}/lines")
    rows = intrusion_alerts(spark, f"{tmp_out}/lines", f"{tmp_out}/alerts").collect()
    return {r["label"]: (r["connections"], r["alerts"]) for r in rows}, spark.read.parquet(f"{tmp_out}/alerts")


def test_alerts_beyond_all_but_one_percent_of_normal(spark, tmp_out):
    lines = [_line("normal.", i % 10) for i in range(199)] + [_line("normal", 500)]
    lines += [_line("smurf.", 5), _line("smurf.", 900), _line("smurf.", 5, urgent=1)]
    lines += ["too,few,fields", _line("smurf.", "many"), _line("smurf.", "NaN"), ""]
    got, alerts = _alerts(spark, tmp_out, lines)
    assert got == {"normal.": (199, 0), "normal": (1, 1), "smurf.": (3, 2)}
    assert sorted(r["score"] for r in alerts.collect())[-1] == float("inf") and alerts.count() == 3


def test_no_alerts_without_normal_connections(spark, tmp_out):
    got, alerts = _alerts(spark, tmp_out, [_line("smurf.", 1), _line("smurf.", 900)])
    assert got == {"smurf.": (2, 0)} and alerts.count() == 0
