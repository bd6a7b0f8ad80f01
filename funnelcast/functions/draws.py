"""Deterministic hash-based sampling that depends only on a key and a seed.

A key's value is stable across reruns, task retries, row ordering and changes to other rows, and
can be reproduced in any engine that supports MD5.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, floor, lit, md5, substring, when

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def uniform(key: Column | str, seed: int) -> Column:
    """Return a uniform value in [0, 1) from the first 32 bits of the MD5 hash of ``seed:key``."""
    digest = md5(concat_ws(":", lit(str(seed)), key))
    return conv(substring(digest, 1, 8), 16, 10).cast("double") / 2.0**32


def assign_holdout_split(
    key: Column | str, train_fraction: float = 0.7, seed: int = 0
) -> Column:
    """Assign about ``train_fraction`` of the keys to ``train`` and the rest to ``validation``."""
    return when(uniform(key, seed) < train_fraction, TRAIN).otherwise(VALIDATION)


def assign_fold(key: Column | str, num_folds: int = 2, seed: int = 2018) -> Column:
    """Assign each key to a cross-validation fold from 0 to ``num_folds - 1``."""
    return floor(uniform(key, seed) * num_folds).cast("int")
