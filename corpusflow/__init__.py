"""corpusflow: keep a search-ready text corpus in step with changing collections.

Surveys, dashboards and office documents live in a remote key-value store.  Each
sync compares a remote snapshot with a local ``(id, rev)`` ledger, rebuilds the
text of what changed, merges it into the published corpus and commits a new
ledger.  Every step is a DataFrame-to-DataFrame function so the whole job runs
as Spark plans: joins and aggregations on ``id``, windows, and Arrow-batched
helpers only where a per-document JSON walk or file decode is needed.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"



def _ship_with_tasks() -> None:
    """Serialize this package's task code by value.

    Arrow UDFs and partition writers defined here travel with the tasks, so
    executors need no installed copy of the package (no ``--py-files``)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
