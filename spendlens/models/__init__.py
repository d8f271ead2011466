"""Statistical models that are fitted once per project.

Spark aggregates each project into a short daily series, packs it into array columns and distributes the projects
across the cluster. Each model is a column function on those arrays, evaluated with NumPy in Arrow batches.
"""

import sys

from pyspark import cloudpickle

# Pickle this small package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
