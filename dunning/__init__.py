"""dunning: accounts-receivable and delinquency analytics on Apache Spark.

The package turns landed API pages (overdue receivables, customers and roster
queries) into typed snapshots, delinquency flags and roster updates, and turns
a feed of spreadsheet fingerprints into change, debounce and refresh
schedules. Everything is expressed with DataFrames so Catalyst plans it.
"""

__version__ = "0.1.0"
