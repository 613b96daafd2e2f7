"""Incremental maintenance of the build's tables.

Tables maintained here are append-only segment logs: every applied batch
writes its rows under its batch id together with a commit marker, and readers
fold the committed segments. A batch whose marker exists is skipped, so
re-running a batch (after a restart, or by mistake) changes nothing, and no
file is ever overwritten or deleted. ``compact`` folds a log into a new base
snapshot so read cost stays flat as batches accumulate.
"""
