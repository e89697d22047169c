"""Trade promotion planning: baselines, promotions, scenarios, work queues and the nightly run.

Functions that take DataFrames are pure transformations. Those that take a `SnapshotStore` are
idempotent jobs that read tables from the store and commit their changes back to it.
"""
