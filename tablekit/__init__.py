"""tablekit: table preparation and profiling jobs on Spark DataFrames.

Every operator is a plain function that takes a DataFrame (and parameters)
and returns a new DataFrame, so steps chain with ``DataFrame.transform``.
Missing values follow one rule throughout: a double is missing when it is
NULL or NaN, and a comparison with a missing value is false.
"""

import sys

from pyspark import cloudpickle

from tablekit.session import build_session, work_dir

# Functions of this package that run inside tasks (file decoders, user
# functions) are shipped by value, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "work_dir"]
