"""Claim-event pipelines on Spark: ingest, refine, publish and quality checks."""
