"""Readers and sinks.

* ``delimited``  landed pipe-delimited files: headers, records aligned by name, per-file profiles
* ``stores``     whole-table replacement staged through a checkpoint, small state records
* ``dated``      dated tables with one replaceable slice per ``as_of_date``
* ``widening``   history tables that take batches with wider types or new columns
"""
