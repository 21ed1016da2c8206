"""Verification tokens from a secure random source.

Spark's ``uuid()`` is not meant for secrets, so tokens are drawn with
Python's ``uuid.uuid4``, which reads the operating system's secure random
generator, inside a vectorised Arrow UDF. The UDF is non-deterministic:
callers must checkpoint its output before using it twice.
"""

from __future__ import annotations

import sys
import uuid

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship this module's functions to Python workers by value, so workers need
# no copy of the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _random_guids(keys: pd.Series) -> pd.Series:
    return pd.Series([str(uuid.uuid4()) for _ in range(len(keys))], index=keys.index)


_secure_guid = _random_guids.asNondeterministic()


def secure_token(key: Column | str) -> Column:
    """A new random version-4 GUID, lower-case 8-4-4-4-12, one per row of ``key``."""
    return _secure_guid(F.col(key) if isinstance(key, str) else key)
