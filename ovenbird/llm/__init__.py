"""Operators that prepare text and vectors for language-model training.

Every operator takes and returns DataFrames. Jobs over stored tables are in
:mod:`ovenbird.llm.jobs`. Tasks carry this package's code with them, so executors need its
dependencies but not the package itself.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
