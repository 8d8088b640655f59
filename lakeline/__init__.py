"""lakeline: a Spark-native ingest, warehouse, BI and ML pipeline.

Raw records from REST, database, file and message sources are validated and
landed in a bronze layer; silver and gold layers are derived with DataFrame
transformations (deduplication, daily metrics, a zero-filled daily fact,
type 2 dimension history); metrics, row policies, reports, time-series
features, regression training, scoring and drift monitoring sit on top.

Every operator is a function from DataFrames to DataFrames; jobs in
``lakeline.plans`` and ``lakeline.streaming`` wire them to storage.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
