"""marquee: a Spark-native warehouse for film and television catalogue dumps.

The package loads the seven tab-separated catalogue dumps (titles, ratings,
people, crew, credits, episodes, alternative titles) into typed tables,
reorganises titles into a partitioned and bucketed ORC layout, derives bridge
and dimension tables from list-valued columns, audits keys and load quality,
and reports on the catalogue.  Every job is expressed with the DataFrame API so
that Catalyst plans it and executors do the work.

Sub-packages:
    sources    readers for raw dumps (parquet snapshots, plain or gzipped TSV)
    functions  column expressions: decoding rules, title families, text keys
    operators  reusable DataFrame operators (current record, top-k, graphs,
               keyed upserts)
    plans      the catalogue jobs and reports built from those pieces
    streaming  Structured Streaming versions of the ingest jobs
"""

__all__ = ["specs", "session", "warehouse"]
