"""Jobs that prepare text and embeddings for training language models.

Each module holds one operator over plain DataFrames; :mod:`queries` applies
them to a folder of tables.  Executors need no installed copy of the package:
its functions travel with the tasks.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
