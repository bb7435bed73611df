"""The holdout set: meters excluded from training and used to evaluate model accuracy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOLDOUT_SUFFIXES = ("0", "1", "2")


def is_held_out() -> Column:
    """Flag about 30% of meters as held out, using the ``meter_id`` suffix so that the split is deterministic."""
    return F.substring("meter_id", -1, 1).isin(*_HOLDOUT_SUFFIXES)
