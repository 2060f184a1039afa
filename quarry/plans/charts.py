"""Charts of the best-rated titles, from text dumps of ratings and catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.files import read_delimited

RATINGS_DUMP = "user_id long, item_id long, rating double, rated_at timestamp"
TITLES_DUMP = "item_id long, title string, release_date string, genres string"


def read_titles_dump(spark: SparkSession, path: str) -> DataFrame:
    """The pipe-separated Latin-1 catalogue; ``genres`` is a JSON list. Quoted titles may hold line ends."""
    rows = (spark.read.schema(TITLES_DUMP).option("sep", "|").option("encoding", "ISO-8859-1").option("quote", '"')
            .option("escape", '"').option("multiLine", True).option("lineSep", "\n").csv(path))
    return rows.withColumn("genres", F.from_json("genres", "array<string>"))


def genre_charts(spark: SparkSession, ratings_path: str, titles_path: str, least_ratings: int = 100, n: int = 10) -> DataFrame:
    """The ``n`` best-rated titles of each genre among those rated at least ``least_ratings`` times.

    ``ratings_path`` is a tab-separated Latin-1 dump. A title counts in each of its genres, or under
    genre NULL if it has none. Equal means go to the more often rated title, then to the smaller id.
    """
    ratings = read_delimited(spark, ratings_path, RATINGS_DUMP, encoding="ISO-8859-1")
    rated = (ratings.groupBy("item_id").agg(F.count("*").alias("size"), F.round(F.avg("rating"), 6).alias("mean_rating"))
             .where((F.col("size") >= least_ratings) & F.col("mean_rating").isNotNull()))
    genres = F.array_distinct(F.array_compact("genres"))
    titles = read_titles_dump(spark, titles_path).select("item_id", "title", F.explode_outer(genres).alias("genre"))
    best = Window.partitionBy("genre").orderBy(F.desc("mean_rating"), F.desc("size"), "item_id")
    return (titles.join(rated, "item_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("genre", "rank", "item_id", "title", "size", "mean_rating"))
