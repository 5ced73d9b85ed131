"""Courtside: a basketball statistics warehouse and analytics library on Spark.

Raw feeds arrive as text-heavy tables (ids with and without leading zeros,
numbers written as ``"110.0"``, flags as ``"1"``/``"0"``, padded codes).  The
``plans.warehouse`` module turns them into a typed, de-duplicated star schema;
the other ``plans`` modules answer the questions asked of that schema (season
trends, team and player profiles, shot charts, odds, officials, schedules,
integrity reports, chat-log text jobs).  Every plan is a DataFrame-in /
DataFrame-out function built from native Spark expressions, so Catalyst can
prune columns, push filters into the Parquet scan and pick join strategies.

``courtside.jobs`` wraps each plan as a job of ``(spark, source_dir)`` that
reads the raw tables from a folder of ``<table>.parquet`` files.
"""

__all__ = ["jobs"]
