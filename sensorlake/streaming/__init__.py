"""Structured Streaming versions of the jobs.

Each query reads its source as a stream, keeps its offsets (and any window state) in its own
checkpoint, and writes a sink that stays correct across retries and restarts: append sinks
use Spark's file sink, whose commit log makes every batch land exactly once; keyed sinks
commit each micro-batch once as batch N (a retried batch finds its commit and adds nothing)
and readers take the highest batch per key.
"""
