"""Bounded, repeatable samples of labelled texts to fit classifiers on."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = pa.struct([("found", pa.binary()), ("data", pa.binary())])
DRAWS = 1_000_000


def class_sample(rows: DataFrame, label: str, per_class: int) -> tuple[Column, dict]:
    """A condition that about ``per_class`` rows of each class meet, and the classes' row counts.

    It depends on ``doc_id`` alone, so every run draws the same rows.  The classes -
    languages, or toxic and not - are few.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    draw, chosen = F.pmod(F.xxhash64("doc_id"), F.lit(DRAWS)), F.lit(False)
    for value, n in counts.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (draw < int(DRAWS * min(1.0, per_class / n))))
    return chosen, counts


def collect_features(sample: DataFrame, label: str, features: Callable[[str], tuple[np.ndarray, np.ndarray]]) -> tuple[list, list]:
    """What ``features`` makes of each text, and the labels, in an order that doesn't depend on partitions.

    Texts are read whole in the tasks.  Only their features reach Spark's driver: at most
    one number and value for each hash, however long a text is.
    """

    def packed(texts: pa.Array) -> pa.Array:
        found = [features(t.as_py()) for t in texts]
        columns = ([x.astype(kind).tobytes() for x in side] for side, kind in zip(zip(*found), (np.int32, np.float32)))
        return pa.StructArray.from_arrays([pa.array(c, pa.binary()) for c in columns], ["found", "data"]) if found else pa.array([], FEATURES)

    read = F.arrow_udf(packed, "found binary, data binary")
    rows = sample.where(F.octet_length("text") > 0).select(read("text").alias("f"), label).select("f.*", label).toArrow().to_pylist()
    rows.sort(key=lambda r: (r["found"], r["data"], r[label]))
    return [(np.frombuffer(r["found"], np.int32), np.frombuffer(r["data"], np.float32)) for r in rows], [r[label] for r in rows]
