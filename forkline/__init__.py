"""Restaurant analytics on Apache Spark: listings, recommendations, rating models and events."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python functions that run on executors are serialized with the task.
# Executors then need only numpy and pyarrow, not an installation of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
