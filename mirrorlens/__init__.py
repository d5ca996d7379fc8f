"""mirrorlens: Spark jobs over the raw inputs of a mirror of versioned datasets.

The tables describe commit histories, tags, file manifests, metadata
documents, the content-location registry, the API listing, backup units,
configuration files and update-run logs of many datasets.  Every operator
takes and returns DataFrames keyed by ``dataset_id`` so one Spark job covers
all datasets at once; repairs come out as plan tables and are never executed.

Subpackages:

* ``sources``   explicit schemas, Parquet readers, readers of the raw text,
  JSON and YAML files, and ingest jobs
* ``functions`` column expressions and join helpers shared by the operators
* ``operators`` history, snapshot, metadata, URL, audit, unit, config and log
  operators
* ``plans``     change reports, job runs that write plans and side tables,
  and append-only published tables
* ``streaming`` Structured Streaming variants of the incremental jobs
* ``jobs``      one function per named job, taking ``(spark, tables_root)``;
  ``python -m mirrorlens JOB TABLES_ROOT OUTPUT`` runs one
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
