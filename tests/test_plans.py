"""Plan shape: no Python evaluation, anti-joins planned as such, model tables broadcast."""

from moodtide.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_and_detection_run_without_python(spark, sf0001):
    for name in ["sentiment_score", "detect_language", "daily_metrics", "term_frequency", "hashtag_counts"]:
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_pending_work_is_an_anti_join(spark, sf0001):
    assert "LeftAnti" in _plan(jobs.pending_events(spark, sf0001))
    assert "LeftAnti" in _plan(jobs.pending_messages(spark, sf0001))


def test_lexicon_is_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" in _plan(jobs.sentiment_score(spark, sf0001))


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = _plan(jobs.label_distribution(spark, sf0001))
    assert "ReadSchema: struct<id:string,created_at:timestamp>" in plan
    assert "GreaterThan" in plan.partition("PushedFilters")[2]


def test_trigrams_are_summed_without_texts_or_sorting(spark, sf0001):
    sums = [line for line in _plan(jobs.detect_language(spark, sf0001)).splitlines() if "sum(w0" in line]
    assert sums and all("HashAggregate" in line and "text" not in line for line in sums)
