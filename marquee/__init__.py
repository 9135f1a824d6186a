"""marquee: catalogue normalisation and incremental enrichment on Spark.

The package turns film-catalogue landing data (bulk title and person dumps,
catalogue id exports, landed API and web responses, saved enrichment state)
into analysis-ready tables. Every job is a DataFrame plan; Python runs inside
tasks only in ``operators.html`` (the box-office page reader), over Arrow batches.

Layout:

- ``sources``   readers and writers (dumps, subset files, export and text files, state, sinks)
- ``functions`` column expressions (null markers, money text, URLs, JSON payloads)
- ``operators`` reusable DataFrame operators (latest response, matching, reshaping,
  profiling, HTML extraction, graph search, heavy hitters)
- ``plans``     the jobs themselves, one module per family
- ``streaming`` Structured Streaming versions of the landing jobs
"""

__version__ = "0.1.0"
