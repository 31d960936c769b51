"""Make Python code that runs inside Spark tasks travel with the task.

Modules whose functions run on executors (pandas UDFs, mapInPandas and
applyInPandas bodies) register themselves here, so cloudpickle sends their
code by value and executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
