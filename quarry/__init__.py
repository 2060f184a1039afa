"""quarry: ratings, click, sensor, text and stream analytics on Spark DataFrames.

Subpackages:

* ``sources``   -- typed readers for the raw tables, cleaning on the way in.
* ``functions`` -- ``Column`` expressions (text cleaning, unit conversion, array maths).
* ``operators`` -- DataFrame-to-DataFrame building blocks: relational helpers,
  statistics, feature preparation, models, evaluation and item similarity.
* ``plans``     -- the jobs a data team runs, one function of ``(spark, data_dir)`` each.
* ``streaming`` -- replay of stored batches as streams, per-batch word counts and
  online k-means with checkpointed state.
"""

__version__ = "0.1.0"
