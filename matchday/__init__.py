"""Fantasy-football league analytics on Spark.

Landed API documents become typed tables through validated, audited upserts, and
the reports answer a manager's questions over those tables.  Every job is a
function from DataFrames to a DataFrame; the modules are:

* ``matchday.sources``   reading typed and landed tables, versioned table store,
                         fetch fan-out, relational import and export
* ``matchday.functions`` column expressions (exact rounding, labels, colours)
* ``matchday.operators`` reusable operators: audited upsert, key checks,
                         strict lookups, ranking, graph components, ratings
* ``matchday.plans``     the jobs: parsing, validation, loads, reports, squads,
                         models
* ``matchday.streaming`` the loads and live views as Structured Streaming jobs
"""
