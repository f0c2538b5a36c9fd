"""pathlens: clickstream funnel and A/B-experiment analysis on Spark.

Every public function takes and returns lazy DataFrames built from Spark's
built-in expressions, so Catalyst prunes, pushes down and plans the whole
readout. See the README for the list of analyses.
"""

import sys

from pyspark import cloudpickle

from pathlens.sources.readers import Inputs, load_inputs
from pathlens.spec import DEFAULT_SPEC, FunnelSpec

# The few grouped pandas steps ship their functions to Python workers by value,
# so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DEFAULT_SPEC", "FunnelSpec", "Inputs", "load_inputs"]
