"""Street-closure compensation on Spark.

The library turns a city's street-closure export and its business register
into what is owed to each business for the days its street was closed.

Layout:

* ``functions`` – column expressions: strict parsing, sentinels, money rules.
* ``sources`` – readers and writers: landed CSV / JSON files, catalog tables.
* ``operators`` – DataFrame -> DataFrame steps: cleaning, interval coverage,
  compensation, validation reports, sketches, graph and forecast jobs.
* ``plans`` – named jobs over a folder of tables, and the scheduled daily run.
* ``streaming`` – Structured Streaming versions of ingest, cleaning and the
  compensation tables.
"""

from closurepay.operators.compensation import Policy, STANDARD_2023

__all__ = ["Policy", "STANDARD_2023"]
