"""shiftframe: workforce time-clock analytics on Apache Spark.

Employees punch typed, timestamped events (IN, OUT, MEAL_START, MEAL_END,
PAID10_START, PAID10_END) at kiosks.  The library turns those event
sequences into daily worked time, open-punch reports and live status,
validates incoming punches against the clock's ordered rules, applies
administrator corrections and employee-table changes as batch upserts, and
keeps derived tables current with Structured Streaming.

Every operator is a DataFrame -> DataFrame function; runnable jobs that read
the Parquet tables live in :mod:`shiftframe.plans.jobs`.

Subpackages: ``sources`` (declared-schema readers, writers), ``functions``
(time zones, formats, JSON meta, PIN hashing), ``operators`` (the clock's
operators), ``plans`` (jobs), ``streaming`` (maintenance streams) and ``sql``
(reference SQL used by the tests).
"""

__version__ = "0.1.0"
