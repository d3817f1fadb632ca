"""Streaming jobs.

Each job processes the files that have arrived since its last run with the same ``output_dir`` and
returns its stored table. Corrections can arrive years late, so no watermark could bound in-memory
state. State is kept in the stored tables instead, and each micro-batch updates only affected rows.
"""
