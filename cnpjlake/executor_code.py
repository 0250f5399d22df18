"""Let Python workers run this package's functions without installing the package.

Modules whose functions run inside tasks (pandas UDFs, ``mapInPandas`` bodies) register
themselves here, so Spark serialises those functions by value instead of by module path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
