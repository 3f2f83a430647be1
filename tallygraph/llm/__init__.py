"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. Its array code travels with the tasks that run it.
"""

from tallygraph.session import register_module_by_value

register_module_by_value(__name__)
