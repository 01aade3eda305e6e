"""Jobs and reports: one function per query, each taking ``(spark, tables_dir)``.

* ``registry``    the feed registry: selection, routing, validation, seed merge, cursors
* ``extraction``  request planning, fetching, outcome classification, landing, audit, a whole batch
* ``audit``       failure report and alert, status profiles, streaks
* ``ingest``      landed files to bronze, file quality, key rules, per-feed loading, landing gaps
* ``deals``       transaction change feed: history, current state and monitoring
* ``funds``       fund register from full extracts: history, resume, diffs, change rates
* ``campaign``    monthly advisor campaign: firm, contact, vehicle and overall slices, backfills
* ``crm``         CRM replication, the full history view and data checks
* ``sql``         plain-SQL statements of what several jobs compute (``<job>.sql``), used as checks
"""
