"""tidewire: Spark jobs that relate news headlines to market moves.

The package is organised the way the work flows:

- ``sources``: declared schemas, table readers and the run workspace.
- ``functions``: column expressions (dates, bins, tokens, hashing, vectors, time).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: the named jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: the continuously maintained headline table.
"""

__version__ = "0.1.0"
