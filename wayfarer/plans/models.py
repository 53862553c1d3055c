"""Models fitted once per session for the same rows, shared by the jobs that read them.

Several reports read the same fitted model (the pickup zones, the fire zones, the tuned
delay forest), and fitting is the expensive step. A model is looked up by the content of
the rows it was fitted to, so changed tables get a new one wherever they lie.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Models kept at a time; the oldest goes first.
KEPT = 8
_FITTED: dict[tuple, Any] = {}


def content(rows: DataFrame) -> tuple:
    """A number of rows and three checksums that do not depend on their order.

    Equal rows cancel out in the first checksum, so the others add up remainders, which
    are too small for any number of rows to overflow.
    """
    each = F.xxhash64(*rows.columns)
    sums = [F.sum(F.pmod(each, F.lit(prime))) for prime in (65521, 65519)]
    return tuple(rows.agg(F.count("*"), F.bit_xor(each), *sums).first())


def fitted(rows: DataFrame, key: tuple, fit: Callable[[], Any]) -> Any:
    full = (rows.sparkSession.sparkContext.applicationId, *key, content(rows))
    if full not in _FITTED:
        while len(_FITTED) >= KEPT:
            _FITTED.pop(next(iter(_FITTED)))
        _FITTED[full] = fit()
    return _FITTED[full]
