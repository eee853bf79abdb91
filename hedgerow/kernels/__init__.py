"""NumPy kernels that operate on one Arrow batch of shapes or on the geometry fragments in one grid cell.

Spark has no functions for accessing polygon internals, so these steps run in Python tasks.
Partitioning the rows and aggregating the results is handled by Spark in ``hedgerow.operators``.
"""
