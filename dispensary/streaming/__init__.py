"""Structured Streaming forms of the daily sales figures and of sale and purchase posting.

Each stream keeps its progress in a checkpoint folder, so a restart resumes
after the last committed micro-batch. Outputs are written per micro-batch into
folders keyed by the batch id and committed with a marker; a replayed batch
finds its marker and writes nothing, so replays never double count.
"""
