"""Test that streaming results match batch results regardless of arrival order, batch boundaries or restarts."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from growthframe import cli
from growthframe.plans.refresh import refresh
from growthframe.queries import streams_sql
from growthframe.schemas import FEED_TABLE_SCHEMAS
from growthframe.sinks.manifest import Manifest
from growthframe.sinks.site import NotPublishedError, Site
from growthframe.sources.tables import read_panel, read_table, stream_table
from growthframe.streaming.days import LandedDays, GrowthTablesJob, PublishedTables
from growthframe.streaming.reports import (
    DailyTotalsJob,
    LatestPerPlaceJob,
    PeakAlertsJob,
    ReportDeduplicationJob,
)
from tests.builders import (
    HEADER,
    day,
    write_landing_file,
    make_timestamp,
    write_parquet,
)
from tests.compare import assert_matches_sql, assert_rows_equal


def write_input_batch(
    tables_dir: str, table_name: str, input_dir: Path, offset: int
) -> None:
    """Write every other row as one batch, so batches contain late data and duplicates of each other's rows."""
    arrow_table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    (input_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table[offset::2],
        input_dir / f"{table_name}.parquet" / f"half-{offset}.parquet",
    )


@pytest.fixture
def stop_then_resume(monkeypatch):
    """Return a runner that fails a stream between processing and committing its first micro-batch, then restarts it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped before the commit")

        return original_foreach_batch(writer, process_and_fail)

    def run(start_stream) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped before the commit"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            start_stream().awaitTermination()
        start_stream().awaitTermination()

    return run


@pytest.mark.parametrize(
    "job_type, sql",
    [
        pytest.param(DailyTotalsJob, streams_sql.STREAM_DAILY_TOTALS, id="totals"),
        pytest.param(
            LatestPerPlaceJob, streams_sql.STREAM_LATEST_PER_PLACE, id="latest"
        ),
        pytest.param(PeakAlertsJob, streams_sql.STREAM_RECORD_DAYS, id="alerts"),
        pytest.param(
            ReportDeduplicationJob, streams_sql.STREAM_DROP_RESENT_ROWS, id="unique"
        ),
    ],
)
def test_report_streams_resume_without_data_loss_or_duplicates(
    spark, messy_tables, tmp_path, stop_then_resume, job_type, sql
):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")

    def start_stream():
        return job_type(spark, job_dir).follow(
            stream_table(spark, str(input_dir), "daily_reports")
        )

    write_input_batch(messy_tables, "daily_reports", input_dir, 0)
    start_stream().awaitTermination()
    write_input_batch(messy_tables, "daily_reports", input_dir, 1)
    stop_then_resume(start_stream)
    assert_matches_sql(job_type(spark, job_dir).read(), sql, messy_tables)


def test_latest_per_place_upserts_only_newer_records(spark, tmp_path):
    job = LatestPerPlaceJob(spark, str(tmp_path / "job"))

    def ingest_batch(filename: str, reports: dict[str | None, tuple]):
        rows = [
            (
                day(report_day),
                country,
                None,
                None,
                count,
                deaths,
                None,
                None,
                make_timestamp(timestamp_day),
            )
            for country, (report_day, timestamp_day, count, deaths) in reports.items()
        ]
        write_parquet(
            tmp_path / "daily_reports.parquet" / filename,
            rows,
            FEED_TABLE_SCHEMAS["daily_reports"],
        )
        job.follow(
            stream_table(spark, str(tmp_path), "daily_reports")
        ).awaitTermination()

    ingest_batch(
        "first.parquet",
        {
            "A": (2, 3, 5, 1),
            "B": (2, 3, 5, 1),
            "C": (2, 3, 5, 0),
            None: (2, 3, 5, None),
        },
    )
    ingest_batch(
        "second.parquet",
        {
            "A": (1, 9, 8, 1),
            "B": (2, 4, 4, 1),
            "C": (2, 3, 5, None),
            None: (2, 3, 5, 0),
        },
    )

    expected = [("A", 5, 1), ("B", 4, 1), ("C", 5, 0), (None, 5, 0)]
    assert_rows_equal(job.read().select("country", "confirmed", "deaths"), expected)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "job").rglob("part-*.parquet")
        )
        == 4 + 2
    )


def test_late_row_retracts_only_alert_for_country(spark, tmp_path):
    job = PeakAlertsJob(spark, str(tmp_path / "job"))

    def ingest_batch(filename: str, counts: dict[int, int]):
        rows = [
            (day(day_num), "A", None, None, count, None, None, None, make_timestamp(9))
            for day_num, count in counts.items()
        ]
        write_parquet(
            tmp_path / "daily_reports.parquet" / filename,
            rows,
            FEED_TABLE_SCHEMAS["daily_reports"],
        )
        job.follow(
            stream_table(spark, str(tmp_path), "daily_reports")
        ).awaitTermination()
        return job.read()

    assert_rows_equal(
        ingest_batch("on-time.parquet", {1: 10, 2: 50}), [("A", day(2), 40, None)]
    )
    assert_rows_equal(ingest_batch("late.parquet", {1: 40}), [])


@pytest.mark.parametrize("first_half", [0, 1])
def test_growth_tables_apply_restatements_in_any_order(
    spark, messy_tables, tmp_path, stop_then_resume, first_half
):
    input_dir = tmp_path / "inbox"
    job = GrowthTablesJob(spark, str(tmp_path / "job"))

    def start_stream():
        job.seed(read_panel(spark, messy_tables))
        restatements_df = stream_table(spark, str(input_dir), "restatements")
        return job.follow(
            restatements_df, lambda: read_table(spark, messy_tables, "restated_reports")
        )

    write_input_batch(messy_tables, "restatements", input_dir, first_half)
    start_stream().awaitTermination()
    write_input_batch(messy_tables, "restatements", input_dir, 1 - first_half)
    stop_then_resume(start_stream)
    assert_matches_sql(job.read(), streams_sql.STREAM_GROWTH_TABLES, messy_tables)


def test_landing_files_insert_overwrite_and_delete_daily_rows(
    spark, tmp_path, stop_then_resume
):
    source = tmp_path / "landing zone"
    job_dir = str(tmp_path / "job")
    job = LandedDays(spark, job_dir)
    for day_num in range(2, 7):
        write_landing_file(source, day_num, HEADER, f",A,{day_num}", at=10)
    job.follow(str(source)).awaitTermination()
    assert_rows_equal(
        job.read().select("confirmed"), [(count,) for count in range(2, 7)]
    )

    write_landing_file(source / "later", 1, HEADER, ",Late,1", at=20)
    write_landing_file(source / "later", 2, HEADER, ",Corrected,20", at=20)
    write_landing_file(source / "later", 3, HEADER, ",Outdated,30", at=5)
    write_landing_file(source / "later", 4, HEADER, "broken on purpose", at=20)
    write_landing_file(source / "later", 5, HEADER, at=20)
    write_landing_file(source / "later", 6, at=20)
    stop_then_resume(lambda: job.follow(str(source)))

    expected = [("Late", day(1), 1), ("Corrected", day(2), 20), ("A", day(3), 3)]
    assert_rows_equal(job.read().select("country", "day", "confirmed"), expected)


def test_corrected_file_lowers_published_peak(spark, tmp_path):
    source = tmp_path / "landing"
    job_dir = str(tmp_path / "job")

    def run_follow_command():
        cli.main(["follow", str(source), job_dir])
        return (
            PublishedTables(spark, job_dir)
            .read()
            .filter("level = 'world'")
            .select("peak_new", "current_day")
        )

    for day_num in range(1, 16):
        write_landing_file(
            source, day_num, HEADER, f",A,{500 if day_num == 5 else day_num}"
        )
    assert_rows_equal(run_follow_command(), [(496, 15)])
    write_landing_file(source / "later", 5, HEADER, ",A,5", at=1)
    write_landing_file(source, 16, HEADER, ",A,17", at=1)
    assert_rows_equal(run_follow_command(), [(2, 17)])


class TestFilesRewrittenInPlace:
    @pytest.fixture
    def source(self, tmp_path) -> Path:
        for day_num in range(1, 16):
            write_landing_file(
                tmp_path / "landing", day_num, HEADER, f"Bay,US,{100 + day_num}", at=10
            )
        return tmp_path / "landing"

    @pytest.fixture
    def job(self, spark, source, tmp_path) -> LandedDays:
        job = LandedDays(
            spark,
            str(tmp_path / "job"),
            day(1),
            tables=PublishedTables(spark, str(tmp_path / "job")),
        )
        job.follow(str(source)).awaitTermination()
        return job

    def test_stream_matches_full_refresh_when_file_size_or_mtime_is_unchanged(
        self, spark, job, source, tmp_path
    ):
        write_landing_file(source, 1, HEADER, "Bay,US,999", at=11)
        write_landing_file(source, 2, HEADER, "Bay,US,7", at=10)
        write_landing_file(source, 3, HEADER, "Bay,US,333", at=9)

        job.follow(str(source)).awaitTermination()

        rebuilt_site = Site(
            spark,
            refresh(spark, str(source), str(tmp_path / "rebuilt"), day(15)).target,
        )
        assert_rows_equal(
            job.read().filter("confirmed NOT BETWEEN 104 AND 115").select("confirmed"),
            [(999,), (7,), (333,)],
        )
        assert_rows_equal(job.read(), rebuilt_site.read_base())
        assert_rows_equal(
            PublishedTables(spark, str(tmp_path / "job")).read(),
            rebuilt_site.read_tables(),
        )
        mtimes_before = {
            path: path.stat().st_mtime_ns for path in (tmp_path / "job").rglob("*")
        }
        assert job.poll(str(source)) == []
        assert mtimes_before == {
            path: path.stat().st_mtime_ns for path in (tmp_path / "job").rglob("*")
        }

    def test_invalid_or_empty_rewrites_clear_days_and_unpublish_tables(
        self, spark, job, source, tmp_path, monkeypatch
    ):
        write_landing_file(source, 1, HEADER, "Bay,US,many", at=11)
        write_landing_file(source, 2, HEADER, at=11)
        write_landing_file(source, 3, at=11)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Manifest, "update", Mock(side_effect=InterruptedError))
            job.poll(str(source))

        assert job.poll(str(source)) == [day(1), day(2), day(3)]

        expected = [
            ("bad_count", 0, 0),
            ("loaded", 0, 0),
            ("no_header", 0, 0),
            ("loaded", 1, 104),
        ]
        assert_rows_equal(
            job.audit(day(4)),
            [(day(day_num), *row) for day_num, row in enumerate(expected, 1)],
        )
        with pytest.raises(NotPublishedError):
            Site(spark, str(tmp_path / "job" / "site")).read_country_table()
