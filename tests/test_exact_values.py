"""Hand-made cases whose results follow from the jobs' own rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickscope.functions.lists import split_id_list
from clickscope.operators import explore, models, pages, products
from clickscope.params import TaskParams
from clickscope.plans import analytics, streams
from tests.helpers import raw_actions


@pytest.fixture(scope="module")
def folder_tables(spark, small_dir, tmp_path_factory):
    """The streamed tables, each a folder of several files."""
    out = str(tmp_path_factory.mktemp("tables"))
    for name in ("ad_click_log", "user_visit_action"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", [streams.read_ad_clicks, streams.ad_click_province_trend, streams.stream_session_summary])
def test_streams_read_a_folder_table_like_a_single_file(spark, small_dir, folder_tables, tmp_path, job):
    single, folder = job(spark, small_dir, f"{tmp_path}/a"), job(spark, folder_tables, f"{tmp_path}/b")
    assert single.count() > 0
    assert single.exceptAll(folder).isEmpty() and folder.exceptAll(single).isEmpty()


def test_every_click_counts_in_all_its_windows(spark, small_dir, tmp_path):
    clicks = streams.ad_click_dedupe(spark, small_dir, f"{tmp_path}/clicks").count()
    trend = streams.ad_click_province_trend(spark, small_dir, f"{tmp_path}/trend", slide_minutes=20)
    assert trend.agg(F.sum("clicks")).first()[0] == 3 * clicks


def test_id_lists_drop_all_white_space(spark):
    row = spark.createDataFrame([("1,\t2,3\n, 4",)], "ids string").select(split_id_list(F.col("ids"))).first()
    assert row[0] == [1, 2, 3, 4]


@pytest.mark.parametrize(("text", "status"), [
    ('{"product_status": 1}', 1), (' {"product_status": 0, "x": [1]} ', 0), ("{'product_status': 1}", None),
    ('{"product_status": 1} junk', None), ('{"product_status": "1"}', None), ("null", None), ("", None), (None, None),
])
def test_status_needs_a_standard_json_object(spark, text, status):
    rows = spark.createDataFrame([(1, "p", text)], "product_id long, product_name string, extend_info string")
    assert products.product_status(rows).first().product_status == status


def test_sample_size_is_exact_for_fractional_shares(spark):
    cohort = spark.range(10_000).select(
        F.col("id").cast("string").alias("session_id"), F.col("id").alias("user_id"),
        *[F.lit("2019-09-01 08:00:00").cast("timestamp_ntz").alias(c) for c in ("start_time", "end_time")],
        *[F.lit(1).cast("bigint").alias(c) for c in ("visit_length", "step_length")],
        F.array().cast("array<string>").alias("search_keywords"), F.array().cast("array<bigint>").alias("click_category_ids"),
    )
    assert explore.session_random_extract(cohort, "t", pct=0.07).count() == 7


def test_repeated_flow_pairs_are_reported_once(spark):
    actions = analytics.norm.normalize_actions(raw_actions(spark, [
        {"session_id": "a", "page_id": p, "action_time": f"2019-09-01 08:00:0{i}"} for i, p in enumerate((1, 2, 1, 2))
    ]))
    rows = {r.page_flow: r.moves for r in pages.page_conversion(actions, (1, 2, 1, 2)).collect()}
    assert rows == {"1_2": 2, "2_1": 1}


def test_unsettled_ranks_raise(spark, small_dir):
    with pytest.raises(RuntimeError, match="settle"):
        pages.page_transition_rank(analytics.common.all_actions(spark, small_dir), max_iter=1)


def test_users_with_large_ids_get_recommendations(spark):
    big = 2**40
    rows = [{"user_id": big + u, "session_id": str(u), "click_category_id": c, "action_time": "2019-09-01 08:00:00"}
            for u in range(6) for c in range(1, 4 + u % 2)]
    found = models.category_recommendations(analytics.norm.normalize_actions(raw_actions(spark, rows)), k=2, rank=2)
    assert {r.user_id for r in found.select("user_id").distinct().collect()} == {big + u for u in range(6)}


def test_a_separator_alone_does_not_switch_a_filter_off():
    dates = {"start_date": "2019-09-01", "end_date": "2019-09-02"}
    assert TaskParams.from_mapping({**dates, "cities": ","}).cities == ("",)
    assert TaskParams.from_mapping({**dates, "cities": ""}).cities == ()


def test_repeated_actions_tell_rows_of_equal_hash_apart(spark):
    from clickscope.operators.quality import repeated_actions
    from clickscope.schemas import RAW_ACTIONS

    row = lambda **v: tuple(v.get(f.name) for f in RAW_ACTIONS.fields)
    # A hash skips NULLs, so the first two rows have the same one.
    rows = [row(date="x"), row(session_id="x"), row(page_id=1), row(page_id=1), row(page_id=1), row()]
    found = repeated_actions(spark.createDataFrame(rows, RAW_ACTIONS))
    assert [(r.page_id, r.copies) for r in found.collect()] == [(1, 3)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()  # single rows are out before whole rows are grouped
