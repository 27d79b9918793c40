"""tripintent: works out whether hotel-browsing sessions are for leisure or for a necessary purpose.

The package is a set of DataFrame-to-DataFrame operators that together form a daily batch
pipeline on Spark:

* ``sources`` reads the event, order, review and dimension tables and writes partitioned outputs.
* ``functions`` holds reusable ``Column`` expressions (id checks, code flags, distances, ratios).
* ``operators`` holds the table-level steps: cleaning, dimensions, enrichment, session linking,
  bundle roll-ups, model features, weak labels, sampling, evaluation, modelling and publishing.
* ``plans`` wires operators into the daily jobs and the named queries.
* ``streaming`` holds the Structured Streaming variants of page-view processing.
"""

__all__ = ["spec"]
