"""repolens: repository-health analytics on Spark.

Turns raw code-hosting API responses and collected repository tables into
analysis-ready tables: flattened JSON path rows, link walks with fetch
errors, pruned exports and one row of health features per repository.

Layout:
    functions/  column expressions (JSON typing, URL predicates, version patterns)
    sources/    table readers, response replay, decoding, live HTTP fetch, sinks
    operators/  reusable DataFrame operators (root-entry selection, flattening,
                link walk, path pruning, sketches, graph operators)
    plans/      feature families, the feature table and snapshot maintenance
    streaming/  Structured Streaming jobs over the event log and crawl responses
    jobs        one function per named job, taking (spark, data_dir)
"""

__version__ = "0.1.0"
