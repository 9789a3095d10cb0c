"""Query entry points: ``name(spark, data_dir)`` runs a job on the tables in ``data_dir``.

A query that writes tables, checkpoints or models uses a new scratch directory under ``spark.checkpoint.dir`` and
returns its output. To run a job against persistent tables, use its class or ``python -m haulsight``.

Log steps, tracks, gauge steps and burn steps are defined in :mod:`haulsight.plans.steps`. Forward messages are
those that advance their machine's latest event time and are not future-dated.
"""
