"""Which products the same people review (``product_reviews``)."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage
from quarry.sources.tables import read_table

PRODUCTS_REVIEWED_TOGETHER_SQL = """
WITH RECURSIVE b AS (SELECT DISTINCT reviewer_id, item_code FROM product_reviews),
n AS (SELECT count(DISTINCT reviewer_id) AS total, greatest(2, ceil(count(DISTINCT reviewer_id) / 100)) AS least FROM b),
one AS (SELECT item_code, list(reviewer_id) AS who FROM b GROUP BY item_code HAVING count(*) >= (SELECT least FROM n)),
s AS (SELECT [item_code] AS items, who FROM one
      UNION ALL
      SELECT list_append(s.items, one.item_code), list_intersect(s.who, one.who)
      FROM s JOIN one ON one.item_code > s.items[-1] WHERE len(list_intersect(s.who, one.who)) >= (SELECT least FROM n)),
r AS (SELECT items, len(who) AS reviewers, unnest(items) AS consequent FROM s WHERE len(items) > 1),
a AS (SELECT list_filter(items, lambda x: x <> consequent) AS antecedent, consequent, reviewers FROM r)
SELECT antecedent, consequent, reviewers, reviewers / len(s.who) AS confidence,
       reviewers / len(s.who) / (len(one.who) / (SELECT total FROM n)) AS lift
FROM a JOIN s ON s.items = antecedent JOIN one ON one.item_code = consequent
"""


def products_reviewed_together(spark: SparkSession, data_dir: str, least_share: float = 0.01,
                               least_reviewers: int = 2) -> DataFrame:
    """Rules from a set of products to one more, for all sets that enough reviewers have reviewed whole."""
    return basket_rules(read_table(spark, data_dir, "product_reviews"), "reviewer_id", "item_code", least_share, least_reviewers)


def basket_rules(rows: DataFrame, person: str, item: str, least_share: float, least_people: int) -> DataFrame:
    """``antecedent, consequent, reviewers, confidence, lift`` of every frequent set of two or more items.

    A set is frequent when at least ``least_people`` people, and at least ``least_share`` of all,
    hold all of it. Repeated rows don't matter; people without items count as people.
    """
    baskets = cut_lineage(rows.groupBy(person).agg(F.collect_set(item).alias("items")))
    people = baskets.count()
    least = max(least_people, -int(-people * least_share // 1))
    if least > people:
        return rows.sparkSession.createDataFrame([], "antecedent array<string>, consequent string, reviewers long, confidence double, lift double")
    # Half a person below the least number, so that rounding can't shift it.
    rules = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / people, minConfidence=0.0).fit(baskets).associationRules
    return rules.select(F.array_sort("antecedent").alias("antecedent"), F.get("consequent", F.lit(0)).alias("consequent"),
                        F.round(F.col("support") * people).cast("long").alias("reviewers"), "confidence", "lift")
