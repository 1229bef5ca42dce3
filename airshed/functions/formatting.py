"""Printing doubles the way the text layouts need them.

Reports and saved stages print a mean as the shortest decimal that reads
back as the same double, with at least one digit after the point
(``42.0``, ``41.25``).  Java 17's ``Double.toString``, which Spark's cast
uses, is not always shortest, so this one formatter runs as an Arrow-batched
pandas UDF on Python's round-trip ``repr``.  It is used only where rows are
written as text, never inside an aggregation.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Functions of this module run inside Python workers; shipping them by value
# means workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _shortest(x: float) -> str | None:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    s = repr(float(x))
    if "e" in s or "E" in s:
        # Spell out exponents as a plain decimal with the same digits.
        mant, exp = s.lower().split("e")
        sign = "-" if mant.startswith("-") else ""
        digits = mant.lstrip("-").replace(".", "")
        point = mant.lstrip("-").find(".")
        point = len(mant.lstrip("-")) if point < 0 else point
        pos = point + int(exp)
        if pos <= 0:
            s = sign + "0." + "0" * (-pos) + digits.rstrip("0")
        elif pos >= len(digits):
            s = sign + digits + "0" * (pos - len(digits)) + ".0"
        else:
            s = sign + digits[:pos] + "." + digits[pos:]
    elif "." not in s and s not in ("inf", "-inf"):
        s += ".0"
    return s


@F.pandas_udf(T.StringType())
def _shortest_udf(values: pd.Series) -> pd.Series:
    return values.map(_shortest)


def shortest_decimal(c: Column | str) -> Column:
    """A double as its shortest round-trip decimal text, e.g. ``41.25``."""
    return _shortest_udf(F.col(c) if isinstance(c, str) else c)


def shortest_decimal_py(x: float) -> str | None:
    """The same rule for plain Python values, for tests and small tools."""
    return _shortest(x)
