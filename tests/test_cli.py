import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import make_trip, write_monthly_file
from tripmart import cli


def test_cli_end_to_end(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    warehouse_dir = tmp_path / "warehouse"
    landing_dir = tmp_path / "landing"
    zones_path = tmp_path / "zones.csv"
    write_monthly_file(
        landing_dir,
        "2021-03",
        make_trip("2021-03-01 07:00:00"),
        make_trip("2021-03-01 07:00:00"),
    )
    (landing_dir / "yellow_tripdata_2021-04.parquet").write_text(
        "made up for the test; not Parquet"
    )
    zones_path.write_text("LocationID,Borough,Zone\n1,North,Alder\n2,North,Birch\n")

    def run_cli(*args):
        return cli.main(["--warehouse", str(warehouse_dir), *map(str, args)])

    def run_peak_hours_report():
        assert run_cli("report", "--year", 2021) == 0
        return (warehouse_dir / "exports" / "reports" / "peak_hours.csv").read_text()

    assert (
        run_cli(
            "refresh", "--landing", landing_dir, "--zones", zones_path, "--years", 2021
        )
        == 1
    )
    assert "yellow_tripdata_2021-04.parquet failed" in capsys.readouterr().out
    assert run_cli("build", "--select", "fct_trips") == 0
    assert run_cli("check", "--select", "fct_trips") == 0
    assert run_cli("check", "--select", "dim_ratecode") == 1
    assert run_peak_hours_report() == "hh,trips\n7,1\n"

    capsys.readouterr()
    assert run_cli("outdated") == 0
    outdated_output = capsys.readouterr().out
    assert (
        "fct_trips/v000001" in outdated_output
        and "fct_trips/v000002" not in outdated_output
    )

    write_monthly_file(landing_dir, "2021-04", make_trip("2021-04-01 09:00:00"))
    assert (
        run_cli("update", "--landing", landing_dir, "--years", 2021, "--months", 4) == 0
    )
    assert run_peak_hours_report() == "hh,trips\n7,1\n9,1\n"
    assert run_cli("rebuild") == run_cli("compact") == 0
    assert "rewrote 0 partitions" in capsys.readouterr().out

    probe = {
        "probe_id": 1,
        "service_type": "yellow",
        "year": 2021,
        "month": 4,
        "checked_at": "T",
    }
    response = {"http_status": 200, "content_length": "9", "error_type": ""}
    pq.write_table(
        pa.Table.from_pylist([probe | response]), tmp_path / "probes.parquet"
    )
    assert (
        run_cli("coverage", "--probes", tmp_path / "probes.parquet", "--years", 2021)
        == 0
    )
    assert (
        "2021,4,yellow,true,ok,1,"
        in (warehouse_dir / "exports" / "load_status.csv").read_text()
    )
    assert (
        "yellow,2021,4,"
        in (warehouse_dir / "exports" / "coverage_matrix.csv").read_text()
    )
