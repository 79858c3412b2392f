"""Restartable Structured Streaming forms of the analyses.

Every job reads a feed folder as a stream, keeps its progress and state in a
checkpoint folder, and writes to an output folder; both folders are arguments and
belong on shared storage. Stopping a job and starting it again with the same
checkpoint continues where it stopped, with nothing lost or counted twice.
"""
