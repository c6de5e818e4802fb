"""Entry points for every job and report on an extract: ``name(spark, folder) -> DataFrame``.

These are used by notebooks and by ``claimroles report``. Reports on loaded roles read them from
``target`` if given, and otherwise compute them from the extract. Jobs write to the given location,
or otherwise do a trial run in scratch storage that lasts for the lifetime of the application.
"""
