import pytest

from readerpulse.cli import main
from readerpulse.jobs import STREAMS, find_jobs
from readerpulse.sources.inputs import Inputs
from readerpulse.storage.warehouse import Warehouse
from tests.compare import to_sorted_tuples
from tests.tables import day, hit, snapshot, write_inputs, write_table


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_inputs(
        tmp_path / "inputs",
        activity=[hit("u", 16)],
        account_snapshots=[snapshot("u", 16)],
    )


def test_every_job_is_listed_with_a_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == sorted(find_jobs())


def test_job_publishes_for_the_given_run_date(spark, data_dir, tmp_path):
    main(
        [
            "job",
            "outcome_status",
            f"--data-dir={data_dir}",
            f"--run-date={day(7)}",
            f"--output-dir={tmp_path}",
        ]
    )
    assert set(
        to_sorted_tuples(
            Warehouse(spark, str(tmp_path)).read("outcome_status"), "period_current"
        )
    ) == {(day(7),)}


def test_backfill_writes_to_the_environment_directory(spark, data_dir, tmp_path):
    main(
        [
            "backfill",
            "PROD",
            str(day(7)),
            str(day(0)),
            f"--data-dir={data_dir}",
            f"--root={tmp_path}",
        ]
    )
    for table_name in ("engagement_rollup", "section_rollup"):
        assert Warehouse(spark, f"{tmp_path}/prod/tables").run_dates(table_name) == [
            day(7),
            day(0),
        ]


def test_a_run_can_be_refreshed_synced_and_erased(spark, data_dir, tmp_path):
    spark.sql("SELECT 'u' AS userid").write.parquet(f"{tmp_path}/ids")
    main(["run", "dev", str(day(7)), f"--data-dir={data_dir}", f"--root={tmp_path}"])
    main(["refresh", "dev", str(day(7)), f"--root={tmp_path}"])
    main(["sync", "dev", str(day(7)), f"--data-dir={data_dir}", f"--root={tmp_path}"])
    main(["erase", "dev", f"{tmp_path}/ids", f"--root={tmp_path}"])
    warehouse = Warehouse(spark, f"{tmp_path}/dev/tables")
    assert warehouse.run_dates("dash_pack_view") == [day(7)]
    assert warehouse.read("section_current").isEmpty()


def test_load_ingests_date_sharded_csv_files(spark, tmp_path):
    (tmp_path / f"catalogue_{day(3):%Y%m%d}.csv").write_text(
        "content_key,section_level2\na,Law\n"
    )
    dir_args = [f"--shard-dir={tmp_path}", f"--table-dir={tmp_path}/t"]
    main(["load", "content_catalogue", str(day(5)), str(day(1)), *dir_args])
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/t")) == [
        ("a", "Law", day(3))
    ]


def test_stream_stops_after_processing_available_data(spark, data_dir, tmp_path):
    write_table(tmp_path / "landing/activity/first.parquet", "activity", [hit("u", 1)])
    dir_args = [
        f"--data-dir={data_dir}",
        f"--landing-dir={tmp_path}/landing",
        f"--output-dir={tmp_path}/out",
    ]
    main(["stream", "visits", *dir_args])
    assert (
        STREAMS["visits"](Inputs(spark, data_dir), f"{tmp_path}/out").result().count()
        == 1
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "staging", "2024-02-05", "--data-dir=x", "--root=y"],
        ["job", "subscription_spells", "--data-dir=x", "--run-date=2024-02-05"],
        ["job", "usage_master", "--data-dir=x"],
        ["stream", "live_bins", "--data-dir=x", "--landing-dir=y", "--output-dir=z"],
    ],
)
def test_rejects_unknown_environments_unsupported_options_and_missing_dates(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
