"""farebox: taxi-trip analytics on Spark.

Loads monthly trip files incrementally, cleans them, joins the zone lookup,
answers demand, rider, revenue, tipping and operations questions through
views and report tables, and trains and explains models of a trip's total.

Subpackages:

* ``farebox.sources``    reading tables, landing folders and writing tables
* ``farebox.functions``  column expressions: calendar parts, code labels, exact money
* ``farebox.operators``  DataFrame-to-DataFrame steps: cleaning, zone joins, profiles
* ``farebox.plans``      the analytical views, the report roll-ups and the jobs
* ``farebox.ml``         features, the exact split, regressors, evaluation
* ``farebox.streaming``  the weekly load run as an available-now stream
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Functions that run inside Spark tasks (Pandas UDFs, mapInPandas) are
# shipped by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
