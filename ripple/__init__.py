"""ripple: batch and streaming jobs for event and report data on Spark DataFrames.

Subpackages: ``functions`` (column expressions), ``operators`` (reusable DataFrame
operators), ``sources`` and ``sinks`` (readers and writers), ``plans`` (the jobs),
``streaming`` (keyed state and streaming jobs) and ``jobs`` (command line).
"""
