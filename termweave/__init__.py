"""termweave: a dictionary-term mention graph and a retail sales mart, as Spark DataFrame jobs.

Operators are lazy ``DataFrame -> DataFrame`` or ``Column -> Column`` functions; jobs in
``termweave.plans`` read input tables from a folder and compose them; ``termweave.streaming``
keeps results current as files arrive.
"""

__version__ = "0.1.0"
