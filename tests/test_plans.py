"""Physical plans: pushed filters, top-k operators, no Python in the reports."""

from logweave.jobs import devices, news, search, shop, text
from tests.conftest import data_dir


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_and_columns_reach_the_scan(spark):
    plan = plan_of(news.daily_page_uv(spark, data_dir("sf0.001"), "2026-03-05"))
    assert "PushedFilters: [IsNotNull(date), IsNotNull(action), EqualTo(date,2026-03-05), EqualTo(action,view)" in plan
    assert "ReadSchema: struct<date:date,userid:bigint,pageid:bigint,action:string>" in plan


def test_top_k_is_take_ordered_and_top_n_is_a_group_limit(spark):
    folder = data_dir("sf0.001")
    assert "TakeOrderedAndProject" in plan_of(devices.top_k_upload(spark, folder))
    plan = plan_of(news.top_pages_per_section(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_evaluate_no_python(spark):
    folder = data_dir("sf0.001")
    jobs = [news.news_daily_metrics, search.keyword_daily_uv, shop.products_by_category_total,
            devices.device_traffic_totals, text.word_count, shop.user_activity_cogroup]
    for job in jobs:
        plan = plan_of(job(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_allow_lists_reach_the_scan(spark):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = plan_of(search.search_filter_by_params(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    pushed = plan[plan.index("PushedFilters"):]
    assert "EqualTo(city,beijing)" in pushed and "In(version" in pushed
