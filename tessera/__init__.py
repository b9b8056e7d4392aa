"""tessera: word frequencies, link-graph ranking and point clustering on Spark.

Every job is a composition of DataFrame operators:

* ``tessera.functions``  -- column expressions (tokenizers, vector distances, parsers)
* ``tessera.operators``  -- DataFrame -> DataFrame steps (word counts, rank rounds, assignment)
* ``tessera.sources``    -- readers and writers (text lines, link lists, points, centroids)
* ``tessera.plans``      -- complete jobs over a folder of tables, one function per report
* ``tessera.streaming``  -- the same computations as Structured Streaming queries
"""

__version__ = "0.1.0"
