"""Customer analytics on Spark: cleaning, screening, RFM segments, clusters,
lifetime value, churn models, risk-by-value actions, reports and streaming
ingest of invoice lines. Jobs are in ``tillsight.jobs`` and
``tillsight.streaming_jobs``."""
