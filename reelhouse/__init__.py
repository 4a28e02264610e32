"""reelhouse: a film and series catalogue warehouse built on Spark DataFrames.

The package turns raw catalogue records (delivered CSV and ZIP files, staged
JSON documents, a change feed) into a validated snowflake model -- one fact
table, four dimensions and four bridge tables -- and answers analytical,
data-quality, change-history, graph and approximate questions over it.

Layout:
    functions/  column expressions (cleaning, dates, tokens, names, numbers)
    sources/    readers and writers (delivered files, documents, table store,
                CSV export, JDBC)
    operators/  DataFrame-to-DataFrame building blocks (keys, modelling,
                integrity, change feed, graph, similarity, sketches, models)
    plans/      the catalogue's jobs and queries, each a function of
                (spark, data_dir) over the input tables
    streaming/  Structured Streaming jobs over the change feed and deliveries
"""

__version__ = "0.1.0"
