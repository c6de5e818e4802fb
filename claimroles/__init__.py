"""Migrate and audit the contact roles of motor and household insurance claims on Spark.

``plans`` contains the batch jobs and ``streaming`` the streaming jobs; ``queries`` exposes every
job and report as a single function call on an extract directory.
"""

__version__ = "0.3.0"
