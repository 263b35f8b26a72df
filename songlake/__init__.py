"""songlake: Spark jobs for a large song catalogue.

Ingest song containers and raw JSON song files, assemble songs from source
entities, compact them into Parquet, and report on songs per artist and
year, artist popularity, terms, tags and the similar-artist graph.  Every
operator takes and returns Spark DataFrames.
"""
