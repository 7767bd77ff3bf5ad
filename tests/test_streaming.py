"""Streams over several landed files end with the same tables as the batch jobs."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.operators import activity
from moodtide.plans import jobs, stages
from moodtide.plans.store import LayerStore
from moodtide.streaming import jobs as stream_jobs
from moodtide.streaming import stages as S


def _land_in_parts(spark, df, folder, name, parts, order):
    """Write a table as several files, oldest rows first, so each trigger sees one."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/{name}/{p:03d}")
    return f"{folder}/{name}"


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_stream_clean_and_volume_and_bursts_equal_batch(spark, sf0001, tmp_path):
    raw = jobs._t(spark, sf0001, "raw_events")
    land = _land_in_parts(spark, raw, str(tmp_path), "raw", 4, "ingested_at")
    stream = lambda: spark.readStream.schema(schemas.RAW_EVENTS).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(land)
    profiles = jobs._profiles(spark, sf0001)

    store = LayerStore(spark, str(tmp_path / "store"), {"messages": [f"{sf0001}/messages.parquet"]})
    S.stream_clean_messages(store, stream(), profiles, str(tmp_path / "ck-clean"))
    batch = jobs.clean_messages(spark, sf0001)
    added = store.read("messages").join(jobs._t(spark, sf0001, "messages").select("id"), "id", "left_anti")
    assert _rows(added, "id") == _rows(batch, "id")

    S.stream_daily_volume(store, stream(), str(tmp_path / "ck-volume"))
    want = raw.select("id", F.to_date("created_at").alias("day")).distinct().groupBy("day").count()
    assert _rows(store.read("day_counts"), "day") == _rows(want, "day")

    S.stream_author_bursts(store, stream(), str(tmp_path / "ck-bursts"))
    want = activity.author_bursts(raw.select("id", "author", "created_at").dropDuplicates(["id"]))
    assert _rows(store.read("bursts"), "author") == _rows(want, "author")

    # A batch that is replayed after it was stored changes nothing.
    for layer, run in (("day_counts", S.stream_daily_volume), ("bursts", S.stream_author_bursts)):
        before = sorted(map(str, store.read(layer).collect()))
        name = {"day_counts": "ck-volume", "bursts": "ck-bursts"}[layer]
        last = max((tmp_path / name / "commits").glob("[0-9]*"), key=lambda f: int(f.name))
        last.unlink()
        last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
        run(store, stream(), str(tmp_path / name))
        assert sorted(map(str, store.read(layer).collect())) == before

    # A restart from the same checkpoint finds nothing new and changes nothing.
    before = store.read("messages").count()
    S.stream_clean_messages(store, stream(), profiles, str(tmp_path / "ck-clean"))
    assert store.read("messages").count() == before


def test_stream_all_stages_equals_batch_run(spark, sf0001, tmp_path):
    pages = jobs._t(spark, sf0001, "search_pages")
    fetches = jobs._t(spark, sf0001, "feed_fetches")
    p_dir = _land_in_parts(spark, pages, str(tmp_path), "pages", 3, "fetched_at")
    f_dir = _land_in_parts(spark, fetches, str(tmp_path), "fetches", 3, "fetched_at")
    payloads = S.landed_payloads(
        spark.readStream.schema(schemas.SEARCH_PAGES).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(p_dir),
        spark.readStream.schema(schemas.FEED_FETCHES).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f_dir))
    store = jobs.open_store(spark, sf0001, "test-stream-all", jobs.ALL_LAYERS)
    S.stream_all_stages(store, payloads, jobs._profiles(spark, sf0001), jobs._t(spark, sf0001, "lexicon"),
                        jobs._t(spark, sf0001, "modifiers"), jobs.SNAPSHOT_AS_OF, str(tmp_path / "ck-all"))
    one = jobs.open_store(spark, sf0001, "test-batch-all", jobs.ALL_LAYERS)
    stages.run_all_stages(one, pages, fetches, jobs._profiles(spark, sf0001), jobs._t(spark, sf0001, "lexicon"),
                          jobs._t(spark, sf0001, "modifiers"), jobs.SNAPSHOT_AS_OF)
    for layer, key in [("raw_events", "id"), ("messages", "id"), ("rejected", "id"), ("daily_metrics", "day")]:
        assert _rows(store.read(layer), key) == _rows(one.read(layer), key), layer
    strip = lambda df: df.select("id", "compound", "label")
    assert _rows(strip(store.read("sentiment")), "id") == _rows(strip(one.read("sentiment")), "id")


def test_stream_ingest_equals_batch(spark, sf0001):
    want = jobs.insert_if_absent(spark, sf0001)
    assert _rows(stream_jobs.stream_ingest_events(spark, sf0001).select(want.columns), "id") == _rows(want, "id")
