"""The Python that runs on executors: an Arrow-batched pandas UDF.

This module is pickled by value, so executors need only pandas and the
standard library, not this package: a cluster can run the jobs without the
package being installed on every worker.
"""

from __future__ import annotations

import html
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _unescape_series(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else html.unescape(v))


# Decode HTML5 character references once (named, legacy and numeric).
unescape_html = F.pandas_udf(_unescape_series, T.StringType())
