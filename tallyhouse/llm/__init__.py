"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Document tables have a bigint ``doc_id`` and a ``text`` column. All operators treat null text as an empty string,
return an empty result for empty input, and overwrite input columns that share a name with an added column.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
