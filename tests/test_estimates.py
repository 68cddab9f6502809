"""Tests that approximate aggregations stay within their stated error bounds."""

import math
import random

import pytest

from readerpulse.reports import estimates
from readerpulse.sql_spec import load_statement
from tests.compare import sql_rows, to_sorted_tuples
from tests.tables import hit, write_inputs


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, key_length):
    return {row[:key_length]: row[key_length:] for row in rows}


def is_within_rank_error(estimate, sorted_values, probability, error):
    last_index = len(sorted_values) - 1
    return (
        sorted_values[math.floor((probability - error) * last_index)]
        <= estimate
        <= sorted_values[math.ceil((probability + error) * last_index)]
    )


def test_metric_thresholds_are_within_rank_error(spark, data_dir):
    sql = f"""
        SELECT product_usage_duration, product, metric_name, list(metric_value ORDER BY metric_value)
        FROM ({load_statement("metrics_unpivoted")}) GROUP BY ALL"""
    exact = index_by_key(sql_rows(sql, data_dir), 3)
    estimated = index_by_key(
        to_sorted_tuples(estimates.approx_metric_thresholds(spark, data_dir)), 3
    )
    assert estimated.keys() == exact.keys()
    for key, (user_count, low, high) in estimated.items():
        (values,) = exact[key]
        assert user_count == len(values)
        assert is_within_rank_error(low, values, 0.33, 0.001) and is_within_rank_error(
            high, values, 0.66, 0.001
        )


def test_dwell_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""
        SELECT period_active, level, list(timed_secs ORDER BY timed_secs)
        FROM (SELECT *, unnest([device, 'All']) AS level FROM ({load_statement("audience_hits")}))
        WHERE event_type = '0' AND timed_secs IS NOT NULL GROUP BY ALL"""
    exact = index_by_key(sql_rows(sql, data_dir), 2)
    estimated = index_by_key(
        to_sorted_tuples(estimates.approx_dwell_quantiles(spark, data_dir)), 2
    )
    assert estimated.keys() == exact.keys()
    for key, (views, *quantiles, max_dwell) in estimated.items():
        (values,) = exact[key]
        assert (views, max_dwell) == (len(values), values[-1])
        assert all(
            is_within_rank_error(q, values, probability, 0.001)
            for q, probability in zip(quantiles, (0.5, 0.9, 0.99))
        )


def test_reach_is_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT product_usage_duration, level,
            count(*), count(DISTINCT userid), count(DISTINCT session_id), count(DISTINCT content_id)
        FROM (SELECT *, unnest([product_name, 'All']) AS level FROM ({load_statement("audience_hits")}))
        JOIN ({load_statement("usage_windows")}) ON roll_cont_weeks BETWEEN 14 AND reach GROUP BY ALL"""
    exact = index_by_key(sql_rows(sql, data_dir), 2)
    estimated = index_by_key(
        to_sorted_tuples(estimates.approx_window_reach(spark, data_dir)), 2
    )
    assert estimated.keys() == exact.keys()
    for key, (events, *distinct_counts) in estimated.items():
        assert events == exact[key][0]
        assert distinct_counts == pytest.approx(exact[key][1:], rel=0.05)


def check_top_articles(spark, data_dir):
    sql = f"""
        SELECT period_active, content_id, count(*), (sum(count(*)) OVER (PARTITION BY period_active))::BIGINT
        FROM ({load_statement("audience_hits")}) WHERE event_type = '0' AND content_id <> '' GROUP BY 1, 2"""
    exact = index_by_key(sql_rows(sql, data_dir), 2)
    estimated = index_by_key(
        to_sorted_tuples(estimates.approx_top_articles(spark, data_dir)), 2
    )
    assert estimated.keys() >= {
        key for key, (views, total) in exact.items() if views >= total / 1000
    }
    for key, (views, week_views) in estimated.items():
        exact_views, total = exact[key]
        assert week_views == total
        assert exact_views >= total / 2000
        assert 0 <= views - exact_views <= total / 2000


def test_top_articles_are_complete_and_within_error_bounds(spark, data_dir):
    check_top_articles(spark, data_dir)


def test_top_articles_stay_within_error_bounds_when_cardinality_exceeds_sketch_size(
    spark, tmp_path
):
    popular_ids = [f"top{rank}" for rank in range(40) for _ in range(40 + 3 * rank)]
    content_ids = [
        *popular_ids,
        *(f"tail{i}" for i in range(100_000 - len(popular_ids))),
    ]
    random.Random(0).shuffle(content_ids)
    check_top_articles(
        spark,
        write_inputs(
            tmp_path, activity=[hit("u", 9, content_id=key) for key in content_ids]
        ),
    )
