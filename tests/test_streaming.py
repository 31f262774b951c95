"""Stream jobs resume after a stop and end with the batch result, without double counting.

All rows here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from tallyframe.plans import commerce as C
from tallyframe.plans import ratings as R
from tallyframe.plans import reviews as V
from tallyframe.sources.tables import RAW_SCHEMAS
from tallyframe.streaming import aggregates as A
from tallyframe.streaming import alerts
from tallyframe.streaming import incremental as I
from tallyframe.streaming.tables import read_appended, write_batch
from tests.helpers import bag

RATINGS = [
    ("1", "7", "4.5", "946708561"), (" 2 ", "7", " 3 ", "946708562"), ("3", "8", "bad", "1"),
    ("4", "9", "2", "x"), ("5", "7", "5", "1577836800"), ("5", "7", "5", "1577836800"), ("6", "", "4", "0"),
]
CATALOG = [(1, "7,Seven, The (1999),Drama|Noir"), (2, "8,Eight,Comedy")]


def _publish(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_ratings_streams_resume_and_match_batch(spark, tmp_folder):
    schema = RAW_SCHEMAS["movie_ratings"]
    source, work_m, work_y, work_i = (os.path.join(tmp_folder, n) for n in ("src", "m", "y", "i"))
    catalog = spark.createDataFrame(CATALOG, "line_no bigint, line string")
    _publish(spark, RATINGS[:3], schema, source)
    first = A.stream_ratings_by_movie(spark, source, catalog, work_m)
    assert bag(first.collect()) == bag(R.ratings_by_movie(spark.createDataFrame(RATINGS[:3], schema), catalog).collect())
    A.stream_ratings_by_year(spark, source, work_y)
    I.ingest_ratings_incremental(spark, source, work_i)
    _publish(spark, RATINGS[3:5], schema, source)
    _publish(spark, RATINGS[5:], schema, source)
    whole = spark.createDataFrame(RATINGS, schema)
    assert bag(A.stream_ratings_by_movie(spark, source, catalog, work_m).collect()) == bag(
        R.ratings_by_movie(whole, catalog).collect()
    )
    assert bag(A.stream_ratings_by_year(spark, source, work_y).collect()) == bag(R.ratings_by_year(whole).collect())
    typed = I.ingest_ratings_incremental(spark, source, work_i)
    assert bag(typed.collect()) == bag(R.counted_ratings(whole).collect())
    assert typed.count() + I.read_quarantine(spark, work_i).count() == len(RATINGS)
    # A run with nothing new changes nothing.
    assert I.ingest_ratings_incremental(spark, source, work_i).count() == typed.count()


def test_arriving_ratings_are_written_once(spark, tmp_folder, monkeypatch):
    schema, source, work = RAW_SCHEMAS["movie_ratings"], os.path.join(tmp_folder, "src"), os.path.join(tmp_folder, "w")
    _publish(spark, RATINGS + [(None,) * 4], schema, source)
    writes = []
    monkeypatch.setattr(I, "write_batch", lambda df, path, batch: (writes.append(batch), write_batch(df, path, batch)))
    typed = I.ingest_ratings_incremental(spark, source, work)
    whole = spark.createDataFrame(RATINGS + [(None,) * 4], schema)
    assert bag(typed.collect()) == bag(R.counted_ratings(whole).collect())
    assert bag(I.read_quarantine(spark, work).collect()) == bag(R.rejected_ratings(whole).collect())
    assert writes == [0]


def test_replayed_batch_replaces_its_own_output(spark, tmp_folder):
    path = os.path.join(tmp_folder, "t")
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    write_batch(df, path, 0)
    write_batch(df, path, 1)
    write_batch(df, path, 1)
    assert read_appended(spark, path).count() == 2


def test_commerce_streams_match_batch(spark, tmp_folder):
    ts = dt.datetime
    orders_rows = [("o1", "c1", ts(2024, 3, 1)), ("o2", "c1", ts(2023, 1, 5)), ("o3", "c2", ts(2024, 3, 9)), ("o4", "c2", None)]
    orders = spark.createDataFrame(
        orders_rows, "order_id string, customer_trx_id string, order_purchase_timestamp timestamp_ntz"
    )
    products = spark.createDataFrame([("p", "toys"), ("q", None)], "product_id string, product_category_name string")
    line_rows = [("o1", 1, "p", "s", None, 10.0, 1.0), ("o1", 2, "q", "s", None, 5.0, 0.0),
                 ("o3", 1, "p", "s", None, None, 2.0), ("o2", 1, "p", "s", None, 3.0, 3.0)]
    src_lines, src_orders = os.path.join(tmp_folder, "lines"), os.path.join(tmp_folder, "orders")
    _publish(spark, line_rows[:2], RAW_SCHEMAS["order_lines"], src_lines)
    A.stream_category_revenue(spark, src_lines, orders, products, os.path.join(tmp_folder, "w1"))
    _publish(spark, line_rows[2:], RAW_SCHEMAS["order_lines"], src_lines)
    got = A.stream_category_revenue(spark, src_lines, orders, products, os.path.join(tmp_folder, "w1"))
    lines = spark.createDataFrame(line_rows, RAW_SCHEMAS["order_lines"])
    assert bag(got.collect()) == bag(C.commerce_category_revenue(orders, lines, products).collect())

    full_orders = [r + (None,) * 4 for r in [(a, b, "delivered", c) for a, b, c in orders_rows]]
    _publish(spark, full_orders[:1], RAW_SCHEMAS["shop_orders"], src_orders)
    A.stream_orders_by_month(spark, src_orders, os.path.join(tmp_folder, "w2"))
    _publish(spark, full_orders[1:], RAW_SCHEMAS["shop_orders"], src_orders)
    got = A.stream_orders_by_month(spark, src_orders, os.path.join(tmp_folder, "w2"))
    want = C.commerce_orders_by_month(spark.createDataFrame(full_orders, RAW_SCHEMAS["shop_orders"]))
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]


def test_review_distribution_stream_skips_invalid_scores(spark, tmp_folder):
    rows = [("r1", "o", "5", None, None, None, None), ("r2", "o", "abc", None, None, None, None),
            ("r3", "o", "4.5", None, None, None, None), (None, "o", "5", None, None, None, None)]
    src = os.path.join(tmp_folder, "reviews")
    schema = RAW_SCHEMAS["order_reviews"]
    _publish(spark, rows[:2], schema, src)
    A.stream_review_distribution(spark, src, os.path.join(tmp_folder, "w"))
    _publish(spark, rows[2:], schema, src)
    got = A.stream_review_distribution(spark, src, os.path.join(tmp_folder, "w"))
    assert [tuple(r) for r in got.collect()] == [(4.5, 1), (5.0, 1)]


def test_incremental_review_cleaning_merges_by_key(spark, tmp_folder):
    # Made-up review text and labels.
    rows = [("1", "a b", "A", "C", "positive"), ("2", "x", "A", "C", "negative"),
            ("1", "c a", "A", "C", "positive"), ("id", "review", "aspect", "category", "sentiment")]
    stop = spark.createDataFrame([("x",)], "stopword string")
    src = os.path.join(tmp_folder, "src")
    schema = RAW_SCHEMAS["hotel_reviews"]
    _publish(spark, rows[:2], schema, src)
    I.reviews_clean_incremental(spark, src, stop, os.path.join(tmp_folder, "w"))
    _publish(spark, rows[2:], schema, src)
    got = I.reviews_clean_incremental(spark, src, stop, os.path.join(tmp_folder, "w")).collect()
    want = V.reviews_clean(spark.createDataFrame(rows, schema), stop).collect()
    assert {r.id: sorted(r.words) for r in got} == {r.id: sorted(r.words) for r in want} == {"1": ["a", "a", "b", "c"]}


def test_batch_replayed_after_a_crash_is_not_counted_twice(spark, tmp_folder):
    schema = RAW_SCHEMAS["movie_ratings"]
    source, work = os.path.join(tmp_folder, "src"), os.path.join(tmp_folder, "w")
    catalog = spark.createDataFrame(CATALOG, "line_no bigint, line string")
    for i in range(0, len(RATINGS), 2):
        _publish(spark, RATINGS[i : i + 2], schema, source)
    A.stream_ratings_by_movie(spark, source, catalog, work)
    I.ingest_ratings_incremental(spark, source, os.path.join(tmp_folder, "i"))
    # Forget that the last micro-batch committed, as if the job died right after writing it.
    for job_dir in (work, os.path.join(tmp_folder, "i")):
        commits = os.path.join(job_dir, "checkpoint", "commits")
        last = max(int(n) for n in os.listdir(commits) if n.isdigit())
        for name in (str(last), f".{last}.crc"):
            if os.path.exists(os.path.join(commits, name)):
                os.remove(os.path.join(commits, name))
    whole = spark.createDataFrame(RATINGS, schema)
    again = A.stream_ratings_by_movie(spark, source, catalog, work)
    assert bag(again.collect()) == bag(R.ratings_by_movie(whole, catalog).collect())
    typed = I.ingest_ratings_incremental(spark, source, os.path.join(tmp_folder, "i"))
    assert bag(typed.collect()) == bag(R.counted_ratings(whole).collect())


def test_compacted_results_stay_exact(spark, tmp_folder, monkeypatch):
    monkeypatch.setattr(A, "COMPACT_EVERY", 2)
    schema = RAW_SCHEMAS["movie_ratings"]
    source, work = os.path.join(tmp_folder, "src"), os.path.join(tmp_folder, "w")
    catalog = spark.createDataFrame(CATALOG, "line_no bigint, line string")
    for i in range(len(RATINGS)):
        _publish(spark, RATINGS[i : i + 1], schema, source)
        got = A.stream_ratings_by_movie(spark, source, catalog, work)
        want = R.ratings_by_movie(spark.createDataFrame(RATINGS[: i + 1], schema), catalog)
        assert bag(got.collect()) == bag(want.collect())
    assert any(n.startswith("upto=") for n in os.listdir(os.path.join(work, "result__snapshots")))


def test_compacted_review_table_keeps_every_token(spark, tmp_folder, monkeypatch):
    monkeypatch.setattr(I, "COMPACT_EVERY", 2)
    # Made-up review text and labels.
    rows = [("1", "a b", "A", "C", "positive"), ("1", "c", "A", "C", "positive"), ("2", "x y", "A", "C", "negative"),
            ("1", "a", "A", "C", "positive"), ("2", "y", "A", "C", "negative")]
    stop = spark.createDataFrame([("x",)], "stopword string")
    src, work = os.path.join(tmp_folder, "src"), os.path.join(tmp_folder, "w")
    for i, row in enumerate(rows):
        _publish(spark, [row], RAW_SCHEMAS["hotel_reviews"], src)
        got = I.reviews_clean_incremental(spark, src, stop, work).collect()
        want = V.reviews_clean(spark.createDataFrame(rows[: i + 1], RAW_SCHEMAS["hotel_reviews"]), stop).collect()
        assert {r.id: sorted(r.words) for r in got} == {r.id: sorted(r.words) for r in want}
    assert os.path.isdir(os.path.join(work, "cleaned__snapshots"))


def test_running_job_keeps_processing_new_files(spark, tmp_folder):
    from tallyframe.streaming.tables import query_name

    schema = RAW_SCHEMAS["movie_ratings"]
    source, work = os.path.join(tmp_folder, "src"), os.path.join(tmp_folder, "w")
    _publish(spark, RATINGS[:2], schema, source)
    first = A.stream_ratings_by_year(spark, source, work, interval="1 second")
    query = next(q for q in spark.streams.active if q.name == query_name(work))
    try:
        assert bag(first.collect()) == bag(R.ratings_by_year(spark.createDataFrame(RATINGS[:2], schema)).collect())
        _publish(spark, RATINGS[2:], schema, source)
        query.processAllAvailable()
        now = A.current_result(spark, work, ["year"], first.schema)
        assert bag(now.collect()) == bag(R.ratings_by_year(spark.createDataFrame(RATINGS, schema)).collect())
    finally:
        query.stop()


def test_files_with_old_timestamps_are_read(spark, tmp_folder):
    schema, source = RAW_SCHEMAS["movie_ratings"], os.path.join(tmp_folder, "src")
    _publish(spark, RATINGS[:2], schema, source)
    known = set(os.listdir(source))
    assert I.ingest_ratings_incremental(spark, source, os.path.join(tmp_folder, "w")).count() == 2
    _publish(spark, RATINGS[4:5], schema, source)
    month_ago = dt.datetime.now().timestamp() - 30 * 86400
    for name in set(os.listdir(source)) - known:
        os.utime(os.path.join(source, name), (month_ago, month_ago))
    assert I.ingest_ratings_incremental(spark, source, os.path.join(tmp_folder, "w")).count() == 3


def test_first_batch_without_usable_rows(spark, tmp_folder):
    # Made-up reviews: the first batch has an invalid score only, the second a valid one.
    schema, source, work = RAW_SCHEMAS["order_reviews"], os.path.join(tmp_folder, "src"), os.path.join(tmp_folder, "w")
    _publish(spark, [("r1", "o", "abc", None, None, None, None)], schema, source)
    assert A.stream_review_distribution(spark, source, work).collect() == []
    _publish(spark, [("r2", "o", "4", None, None, None, None)], schema, source)
    assert [tuple(r) for r in A.stream_review_distribution(spark, source, work).collect()] == [(4.0, 1)]
    stop = spark.createDataFrame([("x",)], "stopword string")
    schema, source, work = RAW_SCHEMAS["hotel_reviews"], os.path.join(tmp_folder, "src2"), os.path.join(tmp_folder, "w2")
    _publish(spark, [("1", "x", "A", "C", "positive")], schema, source)
    assert I.reviews_clean_incremental(spark, source, stop, work).collect() == []
    _publish(spark, [("2", "x y", "A", "C", "positive")], schema, source)
    assert [r.words for r in I.reviews_clean_incremental(spark, source, stop, work).collect()] == [["y"]]


def test_poor_reviews_wait_for_their_orders_and_come_once(spark, tmp_folder):
    reviews, orders, work = (os.path.join(tmp_folder, name) for name in ("reviews", "orders", "work"))
    # Made-up reviews: a repeated one, two of one order, a good one, an invalid one, one without an order.
    rows = [("r1", "o1", " 2 ", None, None, "late", None), ("r2", "o2", "1", None, None, None, None),
            ("r3", "o2", "1.5", None, None, None, None), ("r4", "o2", "3", None, None, None, None),
            ("r5", "o1", "0", None, None, None, None), ("r6", None, "1", None, None, None, None), ("r7", "o9", "1", None, None, None, None)]
    bought = [(o, "c" + o, "delivered", None) + (None,) * 4 for o in ("o1", "o2")]

    def found():
        return sorted((r.order_id, r.review_id, r.review_score) for r in alerts.stream_poor_reviews(spark, reviews, orders, work).collect())

    _publish(spark, rows[:3], RAW_SCHEMAS["order_reviews"], reviews)
    _publish(spark, bought[:1], RAW_SCHEMAS["shop_orders"], orders)
    assert found() == [("o1", "r1", 2.0)]
    _publish(spark, rows, RAW_SCHEMAS["order_reviews"], reviews)
    assert found() == [("o1", "r1", 2.0)]
    _publish(spark, bought[1:], RAW_SCHEMAS["shop_orders"], orders)
    assert found() == [("o1", "r1", 2.0), ("o2", "r2", 1.0), ("o2", "r3", 1.5)]
    assert found() == [("o1", "r1", 2.0), ("o2", "r2", 1.0), ("o2", "r3", 1.5)]
