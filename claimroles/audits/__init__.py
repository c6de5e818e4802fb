"""Read-only reports on the staging tables and the loaded roles.

Reports are plain functions of DataFrames. ``roles`` always means one product's loaded roles as
returned by ``tracing.decode_roles``, or by ``tracing.trace_roles`` where the own case is needed.
"""
