"""railyard: transit vehicle-position analytics on Spark.

Vehicle positions are enriched from stops, scored by zone and by nearby
trains, kept as a rolling fact table with a live view and a leaderboard, and
delivered through an outage-tolerant sink. Everything runs as DataFrame,
Spark SQL and Structured Streaming jobs.
"""

import sys

__all__ = ["__version__"]
__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value, so Python tasks need no installed copy."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
