"""Incremental jobs on Structured Streaming: file and topic ingestion, live window counts and top products.

Every job keeps a checkpoint and writes through an idempotent sink (the file
sink's commit log, or per-batch folders replaced on replay), so a stopped
and restarted query neither loses nor repeats input.
"""
