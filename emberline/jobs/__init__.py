"""End-to-end jobs that read from source locations and write to output directories.

A streaming job is a function that takes a session, its sources, an output directory and a checkpoint directory, and
returns a :class:`~emberline.streaming.job.StreamJob`. Each output is a subdirectory of the output directory.
"""
