"""Headline analytics on Spark.

Listing pages of news publishers are split into article cards (Bronze),
parsed and de-duplicated into articles (Silver) and counted into trending
headline keywords per publisher (Gold). Every stage is a DataFrame job.

Python code that runs inside tasks (HTML reading, strict JSON checks) is
pickled by value, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
