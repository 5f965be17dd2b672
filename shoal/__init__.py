"""shoal: Spark-native cleaning, merging and auditing of multi-source river snorkel surveys.

The package turns two generations of fish-survey records (an early database and a current one,
with different schemas and spellings) into three consistent published tables - survey
characteristics, fish observations and locations - plus the audits and profiles a data team
runs before a release. Everything is expressed with DataFrame operations so that Catalyst can
prune, push down and plan the work for a cluster.

Layout:
    sources/    declared schemas, table catalog, CSV / Parquet / JDBC readers and writers
    functions/  Column -> Column text and code helpers
    operators/  generic DataFrame operators: rules, cleaning, joins, profiles, sets, order
    plans/      the cleaning and publishing pipelines and the reports built on them
    streaming/  incremental (Structured Streaming) variants of the pipelines
"""

__version__ = "0.1.0"
