"""Column expressions shared by the batch and streaming jobs.

Everything here builds JVM-side ``Column`` expressions: no Python runs per row.
"""
