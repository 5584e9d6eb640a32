"""marshlens: coastal wetland carbon and land-loss analytics on Spark.

Ground-station measurements, satellite pixels and a 100 m prediction grid are
cleaned, fused, mined and modelled as DataFrame operators.  Every operator takes
and returns Spark DataFrames; only the ``sources`` and ``streaming`` modules
touch paths.
"""

__version__ = "0.1.0"
