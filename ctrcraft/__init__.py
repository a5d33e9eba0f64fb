"""ctrcraft: click-through-rate modelling and tag-based recall on Spark DataFrames.

The package turns daily user, card and sample tables into bucketed and
dictionary-encoded features, LIBSVM training files, chi-square feature
selections, logistic-regression models and ranked recall lists, and publishes
the results as daily tables, text files and JSON messages.

Layout:
    functions/  column expressions (list parsing, number parsing, JSON text)
    sources/    readers for daily tables, the dictionary, allow-lists, LIBSVM
    sinks/      writers for day partitions, outbox messages, models, files
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs and the queries built from them
    streaming/  Structured Streaming versions of the daily jobs
"""

__all__ = ["schema"]
