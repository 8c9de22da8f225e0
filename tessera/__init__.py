"""tessera: a Spark-native taxi-trip analytics warehouse.

Raw monthly trip files and a zone lookup are ingested under an explicit column
contract, turned into daily marts, checked by data-quality gates and published
as consistent snapshots with a ledger of runs.  On top of the marts the package
offers relationship (nested) queries, top-k and aggregate reports, role-scoped
views, operational dashboards and live results through Structured Streaming.

Everything is a plain function from DataFrames to a DataFrame, so Catalyst sees
one declarative plan per query and can prune, push down and re-plan at run time.
"""

__version__ = "0.1.0"
