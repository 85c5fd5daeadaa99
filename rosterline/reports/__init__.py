"""Read-only reports that take DataFrames and return a DataFrame.

A ``people`` argument is the flat person table: the ingestion metadata columns ``record_id``, ``batch_id``, ``pos``,
``fetched_at`` and ``landed_at``, then the 34 leaf columns. Rows with the same ``record_id`` are exact duplicates.
"""
