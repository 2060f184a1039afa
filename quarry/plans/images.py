"""Preparing labelled grey images for a classifier network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import rescale, to_indicator


def training_arrays(images: DataFrame, classes: int = 10) -> DataFrame:
    """Grey images (``vec_id``, ``image`` as rows of 0..255, ``label``) as flat pixels in 0..1 and class flags.

    An absent image has no pixels; a label that is absent or outside 0..classes-1 has no flags.
    """
    known = F.col("label").between(0, classes - 1)
    return images.select("vec_id", rescale(F.flatten("image")).alias("pixels"),
                         F.when(known, to_indicator("label", classes)).alias("class_flags"))
