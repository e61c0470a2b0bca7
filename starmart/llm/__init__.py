"""Text corpus preprocessing for language model training.

The rest of starmart does not depend on this package. Its operators read the ``doc_id`` and ``text``
columns of a documents DataFrame and ignore all other columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need its dependencies installed, but not starmart itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
