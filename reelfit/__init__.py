"""Rating analytics and rating prediction on Apache Spark.

``reelfit.plans`` contains the runnable jobs. They are built from ``functions``, ``storage``,
``operators``, ``sources``, ``models`` and ``streaming``. Each of these layers depends only on those
listed before it and works on any DataFrame with the documented columns.
"""

__version__ = "0.4.0"
