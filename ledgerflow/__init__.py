"""ledgerflow: bank and card statement analytics on Spark.

The package turns raw statement exports and saved statement pages into a
per-holder daily ledger and monthly cash-flow reports.  Every step is a plain
function from DataFrame to DataFrame, so steps chain with ``DataFrame.transform``
and the whole job stays one lazy Catalyst plan.

Sub-packages:

* ``functions`` - column expressions: dates, money, text and storage keys.
* ``operators`` - table-in, table-out steps: cleaning, ledger assembly,
  gap filling, reports, profiling, page extraction, ordering.
* ``sources``   - reading and writing statements and ledgers.
* ``plans``     - end-to-end jobs over the project's tables.
* ``streaming`` - incremental and Structured Streaming maintenance.
"""

__version__ = "0.1.0"
