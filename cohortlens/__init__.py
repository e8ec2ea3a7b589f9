"""Member and activity analytics for an online learning community, built on Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and
writers, ``plans`` batch jobs, ``streaming`` streaming jobs and ``queries`` predefined queries over a
directory of input tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
