"""Tests for storage layouts that avoid downstream shuffles or scans: buckets, id ranges, manifests."""

import re

import pytest

import clustermill as cm
from clustermill import session
from clustermill.operators import points as point_operators
from clustermill.session import configured, create_small_df
from clustermill.sources import lines as text
from tests.helpers import assert_same_rows
from tests.test_scale import NO_AQE_OR_BROADCAST_CONF


@pytest.fixture
def shuffles(spark, capsys):
    def count_shuffles(df):
        with configured(spark, NO_AQE_OR_BROADCAST_CONF):
            df.select("*").explain()
        return len(re.findall(r"\bExchange", capsys.readouterr().out))

    return count_shuffles


@pytest.fixture
def beans(spark):
    features_expr = "IF(id % 50 = 1, NULL, array(double(id), 1D)) AS features"
    return (
        spark.range(5_000)
        .selectExpr("id * 7 - 99 AS point_id", features_expr)
        .repartition(3)
    )


def make_requests_df(spark, point_ids):
    return create_small_df(
        spark, enumerate(point_ids), "request_id bigint, point_id bigint"
    )


def test_small_lookup_prunes_files_by_id_range(spark, beans, tmp_path, monkeypatch):
    cm.write_ranged(beans, tmp_path, rows_per_file=125)
    requests_df = make_requests_df(
        spark, [-99, -99, -92, -93, None, 20_005, 34_894, 2**63 - 1, -(2**63)]
    )
    fetched_df = cm.fetch_points(requests_df, tmp_path, 2)
    statuses = [row.status for row in sorted(fetched_df.collect())]
    assert (
        statuses
        == "found found invalid unknown unknown found found unknown unknown".split()
    )
    assert len(fetched_df.inputFiles()) == 3

    monkeypatch.setattr(point_operators, "MAX_LISTED_VALUES", 2)
    assert_same_rows(cm.fetch_points(requests_df, tmp_path, 2), fetched_df)
    monkeypatch.setattr(session, "MAX_SHARED_VALUES", 0)
    joined_df = cm.fetch_points(requests_df, tmp_path, 2)
    assert len(joined_df.inputFiles()) == 40
    assert_same_rows(joined_df, fetched_df)


def test_null_and_out_of_range_lookups_read_no_files(spark, beans, tmp_path):
    for stored_df in (beans, beans.limit(0)):
        cm.write_ranged(stored_df, tmp_path)
        fetched_df = cm.fetch_points(make_requests_df(spark, [None, -100]), tmp_path, 2)
        assert not fetched_df.inputFiles() and {
            row.status for row in fetched_df.collect()
        } == {"unknown"}
    assert cm.fetch_points(make_requests_df(spark, []), tmp_path, 2).isEmpty()
