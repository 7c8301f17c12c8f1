"""End-to-end CLI tests, from source tables to report output."""

from uuid import uuid4

import pytest

from postlake.cli import main
from postlake.sources.store import TableStore
from postlake.sources.tables import read_source_tables
from postlake.streaming.current import read_current_users
from tests.support import get_dataset_path, query_cleaned_tables

RECORDS_SOURCE_ARGS = "--source {data} --option pathGlobFilter=stream_records.parquet"
LINES_SOURCE_ARGS = "--source {data} --option pathGlobFilter=topic_lines.parquet"


def run(command, output, **places):
    args = [
        arg.format(data=get_dataset_path("sf0.001"), **places)
        for arg in command.split()
    ]
    main([*args, "--output", str(output)])


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "The most popular category in each country." in capsys.readouterr().out


def test_batch_pipeline_runs_from_source_tables_to_report(spark, tmp_path, capsys):
    landing_args = ["--landing", f"{tmp_path}/landing"]
    output_args = ["--output", f"{tmp_path}/reports"]
    main(
        [
            "sample",
            "--data",
            get_dataset_path("sf0.001"),
            "--fraction",
            "1",
            "--output",
            f"{tmp_path}/all",
        ]
    )
    main(
        [
            "publish",
            "--data",
            f"{tmp_path}/all",
            *landing_args,
            "--output",
            f"{tmp_path}/outbox",
        ]
    )
    main(["refresh", *landing_args, *output_args, "--retries", "0"])
    main(["compact", *output_args, "--by-year"])
    main(["show", *output_args, "top_category_by_age"])
    assert "25-35" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("quarantine --data {data}", "accepted"),
        ("validate --data {data}", "findings"),
        ("facts --data {data}", "post_facts"),
        ("merge-routes --data {data}", "merged_records"),
        ("user-history --data {data}", "user_history"),
        (f"stream hourly-volume {RECORDS_SOURCE_ARGS}", "hourly_volume"),
    ],
)
def test_job_publishes_output_table(spark, tmp_path, command, table):
    run(command, tmp_path)
    assert TableStore(spark, str(tmp_path)).read(table).count() > 0


def test_stream_publish_uses_requested_table_format(spark, tmp_path):
    run("stream-publish --data {data} --table-format orc", tmp_path)
    assert spark.read.orc(str(tmp_path / "streaming-geo")).count() > 0


def test_streamed_tables_support_compact_erase_query_and_show(spark, tmp_path, capsys):
    stream_dir = tmp_path / "live"
    for command in (
        f"stream-clean {RECORDS_SOURCE_ARGS}",
        "compact",
        "erase --where age>50",
        "show users",
    ):
        run(command, stream_dir)
    stdout = capsys.readouterr().out
    assert "rows deleted" in stdout and "user_name" in stdout
    main(["query", "top_category_by_age", "--data", str(stream_dir)])
    stdout = capsys.readouterr().out
    assert "25-35" in stdout and "50+" not in stdout
    run("answer --data {live}", tmp_path / "answers", live=stream_dir)
    assert "top_poster_by_country" in TableStore(spark, str(tmp_path / "answers"))


def test_gateway_requests_are_delivered(spark, tmp_path):
    run("deliver --data {data}", tmp_path)
    assert TableStore(spark, str(tmp_path / "stream_tables")).read("posts").count() > 0


def test_streamed_lines_are_landed_and_counted(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    run(
        f"stream-land {LINES_SOURCE_ARGS} --landing {{landing}}",
        tmp_path / "offsets",
        landing=landing_dir,
    )
    run(
        "count-categories --landing {landing}", tmp_path / "counts", landing=landing_dir
    )
    assert (
        TableStore(spark, str(tmp_path / "counts")).read("category_counts").count() > 0
    )


def test_extract_reads_jdbc_user_from_environment(spark, tmp_path, monkeypatch):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    # Use a dummy test user. Derby resolves tables in the schema named after the user.
    for entity, df in read_source_tables(spark, get_dataset_path("sf0.001")).items():
        df.write.jdbc(url, entity.source_table, properties={"user": "analyst"})
    monkeypatch.setenv("POSTLAKE_DB_USER", "analyst")
    run("extract --url {url} --readers 2", tmp_path, url=url)
    assert TableStore(spark, str(tmp_path)).read("source_users").count() > 0


def test_query_result_is_written_as_parquet(spark, tmp_path):
    main(
        [
            "query",
            "link_coverage",
            "--data",
            get_dataset_path("sf0.001"),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert "key_count" in spark.read.parquet(f"{tmp_path}/out").columns


def test_streaming_job_processes_available_data_and_terminates(spark, tmp_path):
    run(f"stream current-users {RECORDS_SOURCE_ARGS}", tmp_path)
    [(expected_count,)] = query_cleaned_tables(
        get_dataset_path("sf0.001"), "SELECT count(DISTINCT ind) FROM streamed_users"
    )
    assert read_current_users(spark, str(tmp_path)).count() == expected_count


def test_show_prints_one_row_per_key_for_merged_table(spark, tmp_path, capsys):
    output_args = ["--output", str(tmp_path)]
    stdout_per_run = []
    for _ in range(2):
        main(["merge-posts", "--data", get_dataset_path("sf0.001"), *output_args])
        main(["show", *output_args, "latest_posts", "--rows", "1000"])
        stdout_per_run.append(sorted(capsys.readouterr().out.splitlines()))
    assert stdout_per_run[0] == stdout_per_run[1]
    with pytest.raises(SystemExit, match="no published table"):
        main(["show", *output_args, "other"])


def test_conf_option_without_value_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["--conf", "spark.sql.ansi.enabled", "list"])
    assert "expected NAME=VALUE" in capsys.readouterr().err
