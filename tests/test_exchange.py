"""Tables that leave the library as text come back the same, and the exploration report shows the stored tables."""

from pedalwise import jobs
from pedalwise.schema import DATA_COLUMNS, EXPECTED_HEADER
from pedalwise.sources import json_snapshot

from conftest import assert_same_rows, duck


def test_csv_deliveries_come_back_unless_their_header_differs(spark, data_dir):
    want = duck(data_dir).execute(f"""
        SELECT file_id, line_no, {", ".join(DATA_COLUMNS)} FROM hourly_counts
        WHERE file_id IN (SELECT file_id FROM feed_files WHERE header_line = '{EXPECTED_HEADER}')""").fetch_df()
    assert_same_rows(jobs.csv_feed_roundtrip(spark, data_dir).toPandas(), want)


def test_exploration_shows_columns_and_first_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {}
    for r in jobs.exploration_report(spark, folder).collect():
        found.setdefault(r.section, {})[r["item"], r.metric] = r.value
    assert len([k for k in found["full_columns"] if k[1] == "position"]) == 31
    first = jobs.first_days_preview(spark, folder).collect()
    shown = {item: value for (item, metric), value in found["first_days"].items() if metric == "total_rentals"}
    assert shown == {f"{r.date} {r.system_id}": str(r.total_rentals) for r in first}
    assert len({item for item, _ in found["first_hours"]}) == 5
    assert len({item for item, _ in found["first_weeks"]}) == 10
    for grain in jobs.rollup_summary(spark, folder).collect():
        assert found["rollup_summary"][grain.grain, "total_rentals"] == str(grain.total_rentals)


def test_json_lines_are_compressed_files_of_limited_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(json_snapshot, "ROWS_PER_FILE", 10)
    rows = spark.range(0, 25, 1, 1)
    json_snapshot.export_json_lines(rows, str(tmp_path / "rows"))
    assert len(list((tmp_path / "rows").glob("*.json.gz"))) == 3
    assert json_snapshot.import_json_lines(spark, str(tmp_path / "rows"), rows.schema).count() == 25
