"""wattlake: residential energy analytics on Spark.

Ingests metered consumption, the address registry and energy certificates,
links them by normalised address, and reports metered against certified use,
energy classes, renovation costs, data quality, segments and predictions, all
as DataFrame, MLlib and Structured Streaming jobs.
"""

__version__ = "0.1.0"
