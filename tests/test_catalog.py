"""The command-line catalog names every query once, and each name resolves."""

from railgrid.__main__ import main
from railgrid.catalog import QUERY_NAMES, query


def test_catalog_names_resolve_to_functions():
    assert len(QUERY_NAMES) == len(set(QUERY_NAMES))
    for name in QUERY_NAMES:
        assert callable(query(name)), name
        assert query(name).__name__ == name


def test_command_line_runs_a_report(spark, sf0001, capsys):
    main(["peak_hour", sf0001, "--show", "3"])
    out = capsys.readouterr().out
    assert "hour_of_day" in out and "departure_count" in out


def test_load_text_files_and_report_from_the_command_line(spark, tmp_path):
    """Invented text files go into a store, and a report reads them from there."""
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/stop_times.txt").write_text("trip_id,stop_sequence,departure_time\nt,1,07:00:00\nt,1.0,09:00:00\nt,2,25:10:00\n")
    store, out = str(tmp_path / "store"), str(tmp_path / "out")
    main(["text_folder_load", str(tmp_path / "feed"), "--store", store])
    main(["peak_hour", store, "--out", out])
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [(1, 1), (7, 1)]
