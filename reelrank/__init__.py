"""reelrank: movie-recommendation analytics as Spark DataFrame jobs.

The package turns a ratings log and a movie catalogue into cleaned tables,
content (TF-IDF) similarities, collaborative (ALS) recommendations, hybrid
rankings and quality metrics.  Every operator is a function from DataFrames to
a DataFrame; nothing collects table rows to the driver.

Subpackages:

* ``sources``   -- table schemas, readers, CSV writers and upload parsing
* ``functions`` -- column expressions (text, tokens, vectors)
* ``operators`` -- reusable relational building blocks
* ``plans``     -- end-to-end jobs composed from operators
* ``streaming`` -- Structured Streaming versions of the cleaning jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's worker-side functions (the Pandas cogroup scorers) by
# value, so Python workers need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
