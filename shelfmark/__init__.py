"""shelfmark: Spark jobs for curating a catalogue of published software.

The package derives search indexes over titles, names and credits, works out
where each item was first published, reconciles storage listings with the
catalogue, expands magazine link masks and runs data-quality rules.  Every job
is a DataFrame plan, so it runs unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
