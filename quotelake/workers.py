"""Making the library's Python helpers runnable inside Spark's Python workers.

Functions that run in tasks (payload parsing, keyed lookups, state handlers) are
defined in this package. Registering the package with Spark's cloudpickle ships
them by value with each task, so executors need not have the package installed.
"""

from __future__ import annotations

_done = False


def ship_package_by_value() -> None:
    global _done
    if _done:
        return
    import quotelake
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(quotelake)
    _done = True
