"""marketlens: Spark-native analytics for crypto market data, macroeconomic series and policy documents.

The package is a set of ``DataFrame -> DataFrame`` operators (``marketlens.operators``),
readers for landed API payloads and lake folders (``marketlens.sources``), writers for the
partitioned lake (``marketlens.sinks``), an incremental streaming load (``marketlens.streaming``)
and ready-made jobs that read a folder of tables (``marketlens.plans``).
"""

__version__ = "0.1.0"
