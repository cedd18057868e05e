"""tabflow: Spark-native preparation, feature engineering and regression modelling
for tabular data, with a flight arrival-delay pipeline as its flagship job.

Subpackages:
    sources    -- typed readers and writers (Parquet, CSV) and ingestion jobs
    functions  -- column-level expressions (clipping, date parts, rounding, ...)
    operators  -- DataFrame -> DataFrame operators (sampling, joins, windows,
                  quantiles, profiling, encodings, group statistics, metrics)
    models     -- MLlib workflows (folds, ridge, boosted trees, forests, tuning,
                  stacking, blending, feature selection)
    plans      -- composed jobs and the named queries built from the operators
    streaming  -- Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
