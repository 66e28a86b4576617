"""Jobs that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``jobs`` applies them to a folder of tables.
Functions that run on executors are shipped with their tasks, so executors need no install.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
