"""Tests for analyses whose report keys exceed the capacity of a single bitmap."""

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from bureaumill.models.default_risk import add_application_features
from bureaumill.models.false_hits import extract_hit_traits
from bureaumill.operators import ties
from bureaumill.operators.bitmaps import BLOCK_BITS, MAX_BITMAP_SETTING
from bureaumill.operators.reports import DELIVERY_KEY
from bureaumill.sources.inputs import input_path, read_deliveries, read_input
from tests.compare import row_multiset

ORDER_DEPENDENT_QUERIES = [
    "account_change_log",
    "address_history",
    "application_report_asof",
    "member_group_exposure",
    "partner_latest_profile",
    "public_record_timeline",
    "score_migration",
    "trade_roll_rates",
]


@pytest.fixture(scope="module")
def dealt_dir(damaged_dir, tmp_path_factory) -> str:
    """Copy the corrupted dataset, splitting the deliveries round-robin across two files."""
    data_dir = str(tmp_path_factory.mktemp("dealt") / "data")
    shutil.copytree(
        damaged_dir, data_dir, ignore=shutil.ignore_patterns("raw_reports.*")
    )
    deliveries = pq.read_table(input_path(damaged_dir))
    reports_dir = Path(input_path(data_dir))
    reports_dir.mkdir()
    for file_index in range(2):
        pq.write_table(deliveries[file_index::2], reports_dir / f"{file_index}.parquet")
    return data_dir


@pytest.fixture
def in_waves(spark, monkeypatch):
    """Return a session where two rows exceed the bitmap capacity, forcing one batch per file."""
    monkeypatch.setattr(ties, "_BITS_PER_ROW", BLOCK_BITS)
    session = spark.newSession()
    session.conf.set(MAX_BITMAP_SETTING, BLOCK_BITS // 8)
    return session


def test_text_is_retained_only_for_tied_reports(in_waves, dealt_dir):
    deliveries_df = read_deliveries(in_waves, dealt_dir)
    tied_keys = {
        key
        for key, count in row_multiset(deliveries_df.select(*DELIVERY_KEY)).items()
        if count > 1
    }
    result_df = ties.transform_reports_with_hits(deliveries_df, ["BS"], "hits")
    assert result_df.columns == [*ties.COMPACT_ORDER, "hits"]
    cases = Counter(
        (row[:-1] in tied_keys, row[-1] is not None)
        for row in row_multiset(result_df.drop("hits"))
    )
    assert set(cases) == {(True, True), (False, False)}


def test_bitmap_batching_does_not_change_model_inputs(spark, in_waves, dealt_dir):
    def collect_model_inputs(session) -> list[Counter]:
        deliveries_df = read_deliveries(session, dealt_dir)
        applications_df = read_input(session, dealt_dir, "loan_applications")
        dfs = add_application_features(
            applications_df, deliveries_df
        ), extract_hit_traits(deliveries_df)
        return [row_multiset(df.selectExpr("to_json(struct(*))")) for df in dfs]

    assert collect_model_inputs(in_waves) == collect_model_inputs(spark)
