"""Jobs over a text corpus (``documents``): the words that characterise each document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage, fresh_path
from quarry.sources.tables import read_table

# A word: a longest run of letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
# A word counts as frequent from this share of all (document, word) pairs on, so at most this many can be.
FREQUENT_WORDS = 10_000
# Characters of text whose words one task counts.
CHARS_PER_TASK = 16_000_000

DOCUMENT_KEYWORDS_SQL = rf"""
WITH w AS (SELECT doc_id, lang, lower(unnest(regexp_extract_all(text, '{WORD}'))) AS word FROM documents),
t AS (SELECT doc_id, lang, word, count(*) AS n FROM w GROUP BY ALL),
d AS (SELECT lang, word, count(*) AS df FROM t GROUP BY ALL),
g AS (SELECT lang, count(*) AS docs FROM documents WHERE text IS NOT NULL GROUP BY lang),
s AS (SELECT doc_id, t.word, n, round(n * ln((docs + 1) / (df + 1)), 6) AS weight
      FROM t JOIN d ON t.word = d.word AND t.lang IS NOT DISTINCT FROM d.lang
             JOIN g ON t.lang IS NOT DISTINCT FROM g.lang)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, word) AS INTEGER) AS rank, word, n, weight
FROM s QUALIFY rank <= 10
"""


def keywords(documents: DataFrame, k: int = 10) -> DataFrame:
    """The k words of each document that weigh most: ``n * ln((N + 1) / (df + 1))`` within its language.

    N counts the language's documents, df those that hold the word, n the word's occurrences in
    the document. Documents without text are ignored; a NULL language is a language of its own.
    """
    texts = documents.where(F.col("text").isNotNull())
    # Whole texts go to their document's task, as they are far smaller than their words in rows of their own.
    n_chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_tasks = max(texts.sparkSession.sparkContext.defaultParallelism, 1 + n_chars // CHARS_PER_TASK)
    words = texts.select("doc_id", "lang", "text").repartition(n_tasks, "doc_id").select("doc_id", "lang", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    path = fresh_path(texts.sparkSession, "tables", "word_counts")
    (words.select("doc_id", "lang", F.lower("word").alias("word"))
     .groupBy("doc_id", "lang", "word").agg(F.count(F.lit(1)).alias("n")).write.parquet(path))
    counts = texts.sparkSession.read.parquet(path)
    sizes = texts.groupBy(F.col("lang").alias("of_lang")).agg(F.count(F.lit(1)).alias("docs"))
    held = counts.groupBy(F.col("lang").alias("in_lang"), F.col("word").alias("held")).agg(F.count(F.lit(1)).alias("df"))
    held = cut_lineage(held.join(sizes, F.col("in_lang").eqNullSafe(F.col("of_lang"))).select(
        "in_lang", "held", "df", F.log((F.col("docs") + 1) / (F.col("df") + 1)).alias("rarity")))

    # A common word is in most documents: its rows meet its weight where they are, not in one task.
    frequent = F.col("df") > F.lit(counts.count() / FREQUENT_WORDS)
    same = F.col("lang").eqNullSafe(F.col("in_lang")) & (F.col("word") == F.col("held"))
    common = F.broadcast(held.where(frequent))
    weighed = (counts.join(common, same).select("doc_id", "word", "n", "rarity")
               .unionByName(counts.join(common, same, "left_anti").join(held.where(~frequent), same)
                            .select("doc_id", "word", "n", "rarity")))
    weight = F.round(F.col("n") * F.col("rarity"), 6)
    best = Window.partitionBy("doc_id").orderBy(F.col("weight").desc(), "word")
    return (weighed.select("doc_id", "word", "n", weight.alias("weight"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("doc_id", "rank", "word", "n", "weight"))


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's ten most characteristic words."""
    return keywords(read_table(spark, data_dir, "documents"))
