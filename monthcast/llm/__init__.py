"""Prepare text corpora for language-model training. Nothing else in the library imports this.

Operators take a DataFrame of documents, web pages or chat turns. They are listed in this
package's ``README.md``, and ``queries`` applies each one to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
