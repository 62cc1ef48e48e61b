"""DataFrame transformations that neither read sources nor write tables.

The few that iterate, or that need the size of an intermediate result, materialize it in the shared scratch directory.
"""
