"""outletflow: stock and branch-network analytics on Spark.

The package turns raw back-office exports (service-desk order tickets,
delivery exports, retail sales operations, branch plans, registries and
opening-hours lists) into stored tables and reports, expressed as lazy
DataFrame plans:

* ``functions``  -- column expressions (outlet keys, ticket text, dates).
* ``operators``  -- reusable DataFrame operators (latest-per-key, upserts,
  floored running balances, as-of lookups, OR-key neighbour search,
  connected components).
* ``sources``    -- readers for the export formats and a small versioned
  Parquet table store.
* ``plans``      -- the business jobs (ingest, ledger, triage, KPIs,
  reconciliation, hours reports, analytics).
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
* ``runs``       -- one ``run_<job>(spark, tables_dir)`` per job, reading the
  raw tables from a folder of Parquet files.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
