"""The named passenger queries and batch jobs, each a function of
``(spark, folder)`` over a folder of Parquet tables.

* ``profiling``    -- profiles of the raw labelled manifest.
* ``reports``      -- the numbered segment analyses, cube and correlations.
* ``quality``      -- deduplication, value rules, the Sex dictionary, statistic drift.
* ``modelling``    -- model inputs, training, scoring and model-quality measures.
* ``scoring_runs`` -- scoring runs checked against delivered outcome labels.
* ``manifests``    -- landed manifest files: parsing, validation, quarantine, loads.
* ``exchange``     -- CSV round trips and CSV inputs.
* ``explore``      -- the whole exploration as one job.
* ``reference_sql`` and ``sql/`` -- DuckDB statements of what many queries return, for tests.
"""
