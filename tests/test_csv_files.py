"""Report folders of several files."""

from tillroll.sources import csv_files


def test_large_reports_are_cut_into_files_that_one_task_can_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "LINES_PER_FILE", 10)
    rows = spark.range(35).selectExpr("id", "concat('two\nlines ', id) AS text").coalesce(1)
    csv_files.write_report(rows, str(tmp_path / "parts"), single_file=False)
    csv_files.write_report(rows, str(tmp_path / "single"))
    assert [len(list((tmp_path / name).glob("part-*"))) for name in ("parts", "single")] == [4, 1]
    assert {(int(r.id), r.text) for r in csv_files.read_report(spark, str(tmp_path / "parts")).collect()} == {(i, f"two\nlines {i}") for i in range(35)}
