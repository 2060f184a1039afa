"""Housing models scored over a grid of median income and age (``homes``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.kernels import Kernel, fit_kernel_svm, input_grid
from quarry.plans.housing import fit_housing_ols
from quarry.session import cut_lineage
from quarry.sources.tables import HOUSING_LABEL, read_table

INPUTS = ["median_income", "housing_median_age"]
STEPS = (1.0, 2.0)
KERNELS = [Kernel("rbf", gamma=0.7), Kernel("poly", degree=3), Kernel("sigmoid")]


def kernel_svm_decision_grid(spark: SparkSession, data_dir: str, pad: float = 0.0) -> DataFrame:
    """Whether a district's value is above the median, by kernel SVMs on income and age.

    One row per kernel and grid point with the predicted class, and the share of all
    districts that the kernel's model gets right. ``pad`` widens the grid at each end.
    """
    homes = read_table(spark, data_dir, "homes")
    middle = homes.agg(F.median(HOUSING_LABEL)).first()[0]
    data = cut_lineage(homes.select(*INPUTS, (F.col(HOUSING_LABEL) > F.lit(middle)).cast("int").alias("label")))
    grid = input_grid(data, *INPUTS, STEPS, pad)
    parts = []
    for kernel in KERNELS if data.na.drop().count() else []:
        model = fit_kernel_svm(data, INPUTS, "label", kernel)
        right = data.select(F.avg((model.predict(*INPUTS) == F.col("label")).cast("int"))).first()[0]
        parts.append(grid.select(F.lit(kernel.kind).alias("kernel"), F.col(INPUTS[0]).alias("income"), F.col(INPUTS[1]).alias("age"),
                                 model.predict(*INPUTS).alias("predicted"), F.lit(float(right)).alias("accuracy")))
    if not parts:
        return spark.createDataFrame([], "kernel string, income double, age double, predicted int, accuracy double")
    return reduce(DataFrame.union, parts)


def housing_value_table(spark: SparkSession, data_dir: str, pad: float = 1.0) -> DataFrame:
    """Estimated house value at every proximity level, income step and age step, by the least-squares fit.

    The grid covers the observed ranges, widened by ``pad`` at each end.
    """
    model, data, terms = fit_housing_ols(spark, data_dir)
    weights = dict(zip(terms, model.coefficients.toArray().tolist()))
    levels = [(t.removeprefix("ocean_proximity="), w) for t, w in weights.items() if t not in INPUTS]
    slopes = [F.lit(weights[c]) * F.col(c) for c in INPUTS]
    grid = input_grid(data, *INPUTS, STEPS, pad).withColumn("level", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(base).alias("base")) for name, base in levels
    ])))
    return grid.select(F.col("level.name").alias("ocean_proximity"), F.col("x_step").alias("income_step"), F.col("y_step").alias("age_step"), *INPUTS,
                       (slopes[0] + slopes[1] + F.col("level.base")).alias("estimated_value"))
