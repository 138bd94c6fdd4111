"""racelake: motorsport timing data on Spark.

Landed feed records (bronze) are cleaned into typed, deduplicated silver tables
and modelled into a gold star schema plus season analytics. Every transform is a
function from DataFrames to DataFrames built from Spark's own operators, so the
same plans run on a laptop and on a large cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
