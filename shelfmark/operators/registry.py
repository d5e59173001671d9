"""Lasting ids for things that are known by name only.

The ids given so far are kept in a register, a table of (name, id) that each run writes
anew as a snapshot.  Names in the register keep their ids; new names are numbered on from the highest
id ever given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.ordinal import ordinal
