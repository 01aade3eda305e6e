"""Triggered Structured Streaming jobs: each run processes everything available, then stops.

* ``runner``  sources (table and landing-folder streams), bucketed key rebuilds, running to completion
* ``jobs``    bronze files, transaction history and current state, failure groups, run outcomes
"""
