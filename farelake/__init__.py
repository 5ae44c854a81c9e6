"""Medallion tables for taxi trips on Spark: raw Bronze, validated Silver and aggregated Gold.

See :mod:`farelake.jobs` for the entry points and :mod:`farelake.plans.taxi` for the definitions of
the datasets they refresh.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
