"""Structured Streaming versions of the jobs that must keep up with arriving logs.

Each stream reads an export folder as a file stream, keeps its state in the checkpoint folder it is
given, and writes its result so that a restart from the checkpoint neither loses nor repeats work:
stateful aggregations hold absolute values that are upserted by key, and appended outputs are written
per micro-batch into that batch's own folder, so a replayed batch overwrites itself.
"""
