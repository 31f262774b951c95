"""Text reports over the rating analyses, and jobs that write analyses to folders.

Lines are built with ``format_string`` and ``concat`` on the executors; only the writing of a
single ordered report file happens in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.formats import fixed2
from tallyframe.plans import ratings as R
from tallyframe.sources.delimited import write_lines, write_ordered_file
from tallyframe.sources.tables import read_tables
from tallyframe.workspace import scratch_dir, stored

REPORT_UNKNOWN_TITLE = "Không rõ tên"
# The block that names the best movie in the ratings report (Vietnamese labels, kept verbatim):
# result heading, movie id, movie title, mean rating, number of ratings.
REPORT_RULE = "-" * 50
REPORT_HEADING = "KET QUA: PHIM CO DIEM TRUNG BINH CAO NHAT"
REPORT_ID = "ID phim: %s"
REPORT_TITLE = "Ten phim: %s"
REPORT_MEAN = "Diem trung binh: %s / 5.0"
REPORT_COUNT = "So luot danh gia: %d luot"


def _key_value_parts(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    per = R.ratings_by_movie(ratings, catalog)
    value = F.format_string("Average Rating: %s (Total Ratings: %d)", fixed2("avg_rating"), F.col("n_ratings"))
    return per.select("movie_id", F.col("title").alias("key"), value.alias("value"))


def export_ratings_key_value(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """(movie_id, line): ``title<TAB>Average Rating: 4.25 (Total Ratings: 12)`` per rated movie."""
    parts = _key_value_parts(ratings, catalog)
    return parts.select("movie_id", F.concat_ws("\t", "key", "value").alias("line"))


def ratings_gender_wide_report(ratings: DataFrame, viewers: DataFrame, catalog: DataFrame) -> DataFrame:
    """(movie_id, line): ``title:<TAB>Male: 4.00, Female: 0.00`` per catalogued movie."""
    wide = R.ratings_by_gender_wide(ratings, viewers, catalog)
    body = F.format_string("Male: %s, Female: %s", fixed2("male_avg"), fixed2("female_avg"))
    return wide.select("movie_id", F.concat(F.col("title"), F.lit(":\t"), body).alias("line"))


def ratings_age_wide_report(ratings: DataFrame, viewers: DataFrame, catalog: DataFrame) -> DataFrame:
    """(movie_id, line): ``title:<TAB>[0-18: 3.50, 18-35: NA, 35-50: 4.00, 50+: NA]`` per catalogued movie."""
    wide = R.ratings_by_age_wide(ratings, viewers, catalog)
    cells = [F.concat(F.lit(f"{label}: "), fixed2(name, "NA")) for label, name in R.AGE_WIDE_COLUMNS]
    body = F.concat(F.lit("["), F.concat_ws(", ", *cells), F.lit("]"))
    return wide.select("movie_id", F.concat(F.col("title"), F.lit(":\t"), body).alias("line"))


def ratings_report(ratings: DataFrame, catalog: DataFrame, min_ratings: int = R.MIN_RATINGS) -> DataFrame:
    """(line_no, line): the leaderboard as lines, then eight lines naming the best movie.

    No qualifying movie gives no lines. The block is generated from one global aggregate of the
    leaderboard (its size and its first row), so nothing is collected to the driver.
    """
    board = R.ratings_leaderboard(ratings, catalog, min_ratings, REPORT_UNKNOWN_TITLE)
    lines = board.select(
        F.col("position").alias("line_no"),
        F.format_string("%s, %s, %s, %d", "movie_id", "title", fixed2("avg_rating"), "n_ratings").alias("line"),
    )
    best = board.agg(
        F.max("position").alias("n"),
        F.min_by(F.struct("movie_id", "title", "avg_rating", "n_ratings"), F.col("position")).alias("b"),
    ).where(F.col("n").isNotNull())
    block = F.array(
        F.lit(""),
        F.lit(REPORT_RULE),
        F.lit(REPORT_HEADING),
        F.format_string(REPORT_ID, "b.movie_id"),
        F.format_string(REPORT_TITLE, "b.title"),
        F.format_string(REPORT_MEAN, fixed2("b.avg_rating")),
        F.format_string(REPORT_COUNT, "b.n_ratings"),
        F.lit(REPORT_RULE),
    )
    tail = best.select("n", F.posexplode(block).alias("i", "line")).select(
        (F.col("n") + F.col("i") + 1).cast("long").alias("line_no"), "line"
    )
    return lines.unionByName(tail)


# ---------------------------------------------------------------- entry points that also write


def _written(report: DataFrame, out: str) -> DataFrame:
    """Compute the report once, write its lines as text and return it."""
    report = stored(report, "report-lines")
    write_lines(report, "line", out)
    return report


def export_ratings_key_value_from_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage ``title<TAB>summary`` lines in a folder (a new scratch folder unless ``out`` is given)."""
    df = export_ratings_key_value(*read_tables(spark, root, "movie_ratings", "movie_catalog"))
    return _written(df, out or scratch_dir(spark, "ratings-key-value"))


def ratings_gender_wide_report_from_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    df = ratings_gender_wide_report(*read_tables(spark, root, "movie_ratings", "viewers", "movie_catalog"))
    return _written(df, out or scratch_dir(spark, "ratings-gender-report"))


def ratings_age_wide_report_from_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    df = ratings_age_wide_report(*read_tables(spark, root, "movie_ratings", "viewers", "movie_catalog"))
    return _written(df, out or scratch_dir(spark, "ratings-age-report"))


def ratings_report_from_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the report as one ordered text file and return its numbered lines."""
    lines = stored(ratings_report(*read_tables(spark, root, "movie_ratings", "movie_catalog")), "report-lines")
    write_ordered_file(lines, "line", [F.col("line_no")], out or scratch_dir(spark, "ratings-report"))
    return lines
