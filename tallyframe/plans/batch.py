"""Run every batch report of the three families and write each result to its own folder.

The raw ratings are typed once and stored; the reviews are cleaned once and stored as ``;``
text with comma-joined words. Every later report reads those stored tables instead of parsing
the raw rows again. Tabular results are written as Parquet (types and arrays kept); text
reports as text files, the ratings report as one ordered file. The returned DataFrame lists each report with its folder and
the number of rows read back from what was written.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans import commerce as C
from tallyframe.plans import ratings as R
from tallyframe.plans import reports as P
from tallyframe.plans import reviews as V
from tallyframe.plans.exchange import read_cleaned_reviews, store_cleaned_reviews
from tallyframe.sources.delimited import write_lines, write_ordered_file
from tallyframe.sources.tables import read_table
from tallyframe.workspace import scratch_dir

TableReader = Callable[[str], DataFrame]
# Reports submitted at once; each is an independent Spark job.
CONCURRENT_REPORTS = 4


def _tabular(t: TableReader, ratings: DataFrame, cleaned: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The table-shaped reports, each a thunk over the raw tables, stored rating facts and cleaned reviews."""
    catalog, viewers, occupations = (t(n) for n in ("movie_catalog", "viewers", "occupations"))
    orders, customers, lines, reviews, products = (
        t(n) for n in ("shop_orders", "shop_customers", "order_lines", "order_reviews", "products")
    )

    def tokens() -> DataFrame:
        return V.tokens_of_cleaned(cleaned)

    return {
        "ratings_by_movie": lambda: R.ratings_by_movie(ratings, catalog),
        "ratings_leaderboard": lambda: R.ratings_leaderboard(ratings, catalog),
        "ratings_best_movie": lambda: R.ratings_best_movie(ratings, catalog),
        "ratings_by_genre": lambda: R.ratings_by_genre(ratings, catalog),
        "ratings_by_genre_year": lambda: R.ratings_by_genre_year(ratings, catalog),
        "ratings_by_gender_wide": lambda: R.ratings_by_gender_wide(ratings, viewers, catalog),
        "ratings_by_gender": lambda: R.ratings_by_gender(ratings, viewers, catalog),
        "ratings_by_age_wide": lambda: R.ratings_by_age_wide(ratings, viewers, catalog),
        "ratings_by_age": lambda: R.ratings_by_age(ratings, viewers, catalog),
        "ratings_by_occupation": lambda: R.ratings_by_occupation(ratings, viewers, occupations),
        "ratings_by_year": lambda: R.ratings_by_year(ratings),
        "ratings_user_activity": lambda: R.ratings_user_activity(ratings),
        "ratings_orphans": lambda: R.ratings_orphans(ratings, catalog, viewers),
        "reviews_top_words": lambda: V.reviews_top_words(tokens()),
        "reviews_by_category": lambda: V.reviews_by_category(tokens()),
        "reviews_by_aspect": lambda: V.reviews_by_aspect(tokens()),
        "reviews_top_aspect": lambda: V.reviews_top_aspect(tokens()),
        "reviews_aspect_sentiment": lambda: V.reviews_aspect_sentiment(tokens()),
        "reviews_sentiment_words": lambda: V.reviews_sentiment_words(tokens()),
        "reviews_category_words": lambda: V.reviews_category_words(tokens()),
        "reviews_word_sentiment_counts": lambda: V.reviews_word_sentiment_counts(tokens()),
        "commerce_entity_counts": lambda: C.commerce_entity_counts(orders, customers, lines),
        "commerce_orders_by_country": lambda: C.commerce_orders_by_country(orders, customers),
        "commerce_orders_by_country_month": lambda: C.commerce_orders_by_country_month(orders, customers),
        "commerce_orders_by_month": lambda: C.commerce_orders_by_month(orders),
        "commerce_subscriber_orders": lambda: C.commerce_subscriber_orders(orders, customers),
        "commerce_review_mean": lambda: C.commerce_review_mean(reviews),
        "commerce_review_distribution": lambda: C.commerce_review_distribution(reviews),
        "commerce_review_score_by_category": lambda: C.commerce_review_score_by_category(reviews, lines, products),
        "commerce_category_revenue": lambda: C.commerce_category_revenue(orders, lines, products),
        "commerce_category_revenue_by_year": lambda: C.commerce_category_revenue_by_year(orders, lines, products),
        "commerce_revenue_by_month": lambda: C.commerce_revenue_by_month(orders, lines),
        "commerce_seller_revenue": lambda: C.commerce_seller_revenue(lines),
        "commerce_order_totals": lambda: C.commerce_order_totals(lines),
    }


def _text(t: TableReader, ratings: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    catalog, viewers = (t(n) for n in ("movie_catalog", "viewers"))
    return {
        "export_ratings_key_value": lambda: P.export_ratings_key_value(ratings, catalog),
        "ratings_gender_wide_report": lambda: P.ratings_gender_wide_report(ratings, viewers, catalog),
        "ratings_age_wide_report": lambda: P.ratings_age_wide_report(ratings, viewers, catalog),
    }


def run_reports(spark: SparkSession, root: str, out: str | None = None, parallel: int = CONCURRENT_REPORTS) -> DataFrame:
    """Write every batch report under ``out`` (a new scratch folder when omitted).

    The reports are independent Spark jobs; up to ``parallel`` of them are submitted at once
    from driver threads, so small reports and the tails of large ones share the cluster.
    Returns (report, path, format, n_rows), the counts read back from the written folders.
    """
    base = (out or scratch_dir(spark, "reports")).rstrip("/")

    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    written: list[tuple[str, str, str]] = []
    # Type the ratings once; every ratings report reads the stored facts.
    facts_path = f"{base}/rating_facts"
    R.rating_facts(t("movie_ratings")).write.mode("errorifexists").parquet(facts_path)
    written.append(("rating_facts", facts_path, "parquet"))
    facts = spark.read.parquet(facts_path)
    # Clean the reviews once, stored as ';' text with comma-joined words; the rankings read it back.
    cleaned_path = f"{base}/reviews_clean"
    store_cleaned_reviews(V.reviews_clean(t("hotel_reviews"), t("stop_words")), cleaned_path)
    written.append(("reviews_clean", cleaned_path, "text"))
    cleaned = read_cleaned_reviews(spark, cleaned_path)
    def tabular(name: str, build: Callable[[], DataFrame]) -> tuple[str, str, str]:
        path = f"{base}/{name}"
        build().write.mode("errorifexists").parquet(path)
        return name, path, "parquet"

    def text(name: str, build: Callable[[], DataFrame]) -> tuple[str, str, str]:
        path = f"{base}/{name}"
        write_lines(build(), "line", path)
        return name, path, "text"

    def ordered_report() -> tuple[str, str, str]:
        path = f"{base}/ratings_report"
        write_ordered_file(P.ratings_report(facts, t("movie_catalog")), "line", [F.col("line_no")], path)
        return "ratings_report", path, "text"

    tasks = [partial(tabular, n, b) for n, b in _tabular(t, facts, cleaned).items()]
    tasks += [partial(text, n, b) for n, b in _text(t, facts).items()]
    tasks.append(ordered_report)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        written += [f.result() for f in [pool.submit(task) for task in tasks]]

    summaries = []
    for name, path, fmt in written:
        back = spark.read.parquet(path) if fmt == "parquet" else spark.read.text(path)
        summaries.append(
            back.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("report"), F.lit(path).alias("path"), F.lit(fmt).alias("format"), "n_rows"
            )
        )
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result
