"""coursestats: Spark jobs for weekly student activity on a learning portal.

The library loads and validates the portal's CSV exports, cleans their
decimal-comma numbers and text keys, joins the activity logs to the
department dimension and answers the reporting questions about courses,
departments, grades and weekly activity.  Every job is a plain function from
DataFrames to a DataFrame built from Spark's own expressions, so the same code
runs on a laptop and on a cluster.

Packages:

* ``coursestats.functions`` - column expressions (strict casts, decimal-comma
  numbers, exact rounding, CSV field splitting, label decoding).
* ``coursestats.sources`` - readers for the stored tables, CSV files and CSV
  text held line by line in a table.
* ``coursestats.operators`` - reusable joins, aggregations, top-k and table
  maintenance.
* ``coursestats.plans`` - the reports and load pipelines.
* ``coursestats.streaming`` - incremental versions of the ingest and the
  weekly department activity.
* ``coursestats.jobs`` - one entry point per job, taking a session and the
  folder that holds the tables; ``python -m coursestats`` runs one of them.
* ``coursestats.workspace`` - the folder and catalog database a job run owns
  for the tables it writes, under the session's checkpoint folder.
"""

__version__ = "0.1.0"
