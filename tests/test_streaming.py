"""Streaming tests for late data, duplicates, batch boundaries, failures and restarts."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest

from bureaumill.streaming.job import read_landing
from bureaumill.streaming.latest_scores import LatestScoreStream
from bureaumill.streaming.request_sessions import RequestSessionStream
from bureaumill.streaming.segment_yield import SegmentYieldStream
from bureaumill.streaming.typed_load import TypedLoadStream
from tests.builders import delivery, header, inquiry, score, trade, write_rows
from tests.compare import row_multiset
from tests.stops import stop_before_recording


@pytest.fixture
def feed(spark, tmp_path, target):
    """Return a helper that lands rows and runs a new job of the given type on unprocessed files."""
    file_numbers = count()

    def land_and_process(job_type, *rows):
        if rows:
            write_rows(
                tmp_path / "landing" / f"{next(file_numbers)}.parquet",
                "raw_reports",
                rows,
            )
        job = job_type(spark, target)
        job.start(read_landing(spark, str(tmp_path / "landing"))).awaitTermination()
        return job

    return land_and_process


def stop_before_commit(feed, job_type, *rows) -> None:
    """Write a micro-batch, then fail before the stream commits it to the checkpoint."""

    class FailingStream(job_type):
        def store(self, batch, step):
            super().store(batch, step)
            raise OSError("made-up outage")

    with pytest.raises(Exception, match="made-up outage"):
        feed(FailingStream, *rows)


def test_typed_load_writes_exactly_once_across_failures(feed):
    report = header() + trade() + inquiry()
    with stop_before_recording("typed_inquries"):
        feed(TypedLoadStream, delivery("1", report), delivery("1", report))
    stop_before_commit(feed, TypedLoadStream)
    warehouse = feed(TypedLoadStream, delivery("late", report, "2021-01-01")).warehouse
    for table_name in ("header", "trade_check", "inquries"):
        months_df = warehouse.table(table_name).read().select("file_month")
        assert row_multiset(months_df) == {("2024-02",): 2, ("2021-01",): 1}


def test_weekly_yield_ignores_redeliveries(feed):
    sunday_report = delivery("1", header() + inquiry() * 3, "2024-02-11")
    stop_before_commit(feed, SegmentYieldStream, sunday_report, sunday_report)
    job = feed(
        SegmentYieldStream,
        sunday_report._replace(file_name="again.txt", business_partner_id=None),
        delivery("1", header() + inquiry(), "2024-02-11"),
        delivery("2", header() + inquiry(), "2024-02-12"),
    )
    assert sorted(row_multiset(job.result()).elements()) == [
        (date(2024, 2, 5), "IQ", 4, 2, 3),
        (date(2024, 2, 12), "IQ", 1, 1, 1),
    ]


def test_latest_score_follows_report_order_not_arrival(feed):
    def make_scored_report(
        report_id: str, value: int | str, day: str, name: str = "DOE"
    ):
        return delivery(report_id, header(name) + score(value), day)

    def run_batch(*rows) -> list[tuple]:
        df = feed(LatestScoreStream, *rows).result()
        return list(
            row_multiset(
                df.select("id", "score", "previous_score", "sharp_drop")
            ).elements()
        )

    stop_before_commit(
        feed, LatestScoreStream, make_scored_report("5", 600, "2024-05-01")
    )
    assert run_batch(make_scored_report("9", "", "2024-09-01")) == [
        ("5", 600, None, False)
    ]
    assert run_batch(make_scored_report("1", 650, "2024-01-01")) == [
        ("5", 600, 650, True)
    ]
    late_rows = (
        make_scored_report("2", 649, "2024-02-01"),
        make_scored_report("5", 1, "2024-05-01", name="ABE"),
    )
    assert run_batch(*late_rows) == [("5", 600, 649, False)]
    assert run_batch(make_scored_report("5", 500, "2024-05-01", name="ZED")) == [
        ("5", 500, 649, True)
    ]


def test_late_request_merges_two_sessions(feed):
    first = delivery("1", None, "2024-01-01")
    last = delivery("3", None, "2024-03-01")
    stop_before_commit(feed, RequestSessionStream, first, last)
    assert feed(RequestSessionStream).result().count() == 2
    job = feed(RequestSessionStream, delivery("2", None, "2024-01-31"), first)
    assert row_multiset(job.result()) == {
        ("P1", date(2024, 1, 1), date(2024, 3, 1), 3): 1
    }


def test_sessions_match_reference_implementation_across_batches(feed):
    rng = random.Random(3)
    days = [
        None,
        *(str(date(2022, 1, 1) + timedelta(offset)) for offset in range(0, 900, 5)),
    ]
    rows = [
        delivery(
            f"{rng.randrange(3)}",
            None,
            rng.choice(days),
            rng.choice([None, *"ABCDEFG"]),
        )
        for _ in range(400)
    ]
    sessions = []
    requests = {(row.business_partner_id, row.file_date, row.id) for row in rows}
    for partner, day, _ in sorted(
        request for request in requests if None not in request
    ):
        if (
            sessions
            and sessions[-1][0] == partner
            and (day - sessions[-1][2]).days <= 30
        ):
            sessions[-1] = (partner, sessions[-1][1], day, sessions[-1][3] + 1)
        else:
            sessions.append((partner, day, day, 1))
    for start in (0, 120, 240):
        job = feed(RequestSessionStream, *rows[start : start + 160])
    assert row_multiset(job.result()) == Counter(sessions)


@pytest.mark.parametrize(
    "job_type", [LatestScoreStream, RequestSessionStream, SegmentYieldStream]
)
def test_batch_appends_only_new_rows_without_report_text(feed, target, job_type):
    def make_reports(week_offsets: range) -> list:
        days = (
            str(date(2020, 1, 1) + timedelta(weeks=offset)) for offset in week_offsets
        )
        return [delivery("1", header() + score(700), day, partner=day) for day in days]

    existing = feed(job_type, *make_reports(range(200))).table.folders()
    job = feed(job_type, *make_reports(range(199, 203)))
    added = set(job.table.folders()) - set(existing)
    assert (
        set(existing) < set(job.table.folders())
        and job.table.read_folders(added).count() == 3
    )
    assert "FULL" not in str(job.table.read().collect())
    assert not list(Path(target).rglob("state"))

    result = row_multiset(job.result())
    job.compact()
    assert len(job.table.folders()) == 1
    assert (
        len(result) == 203
        and row_multiset(feed(job_type, *make_reports(range(5))).result()) == result
    )


def test_failure_between_key_and_count_commits_loses_no_data(feed):
    with stop_before_recording("request_sessions"):
        feed(RequestSessionStream, delivery("1", None), delivery("2", None))
    job = feed(RequestSessionStream, delivery("2", None), delivery("3", None))
    assert [session.n_requests for session in job.result().collect()] == [3]


def test_running_stream_picks_up_new_files(spark, tmp_path, target):
    landing = tmp_path / "landing"
    landing.mkdir()
    job = RequestSessionStream(spark, target, compact_after=1)
    query = job.start(read_landing(spark, str(landing)), interval="100 milliseconds")
    try:
        for index, request_id in enumerate("112"):
            rows = [delivery(request_id, None)]
            # Write to a hidden file and rename it so the stream never reads a partial file.
            Path(write_rows(landing / ".draft", "raw_reports", rows)).rename(
                landing / f"{index}"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert [session.n_requests for session in job.result().collect()] == [2]
