"""Reusable DataFrame operators.

* ``rows``       one row per key (top-1 windows), null-safe comparison, expectations, size-checked broadcast
* ``history``    type-2 history from change logs and from snapshots, latest state, as-of and consecutive versions
* ``tiles``      exact ``NTILE`` over range slices for groups too large for one task
* ``intervals``  overlapping validity intervals per key, split over range slices
"""
