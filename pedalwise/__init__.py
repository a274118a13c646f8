"""pedalwise: Spark jobs for hourly bike-rental demand and weather deliveries.

The package validates delivered hourly files, keeps the first delivered row of
every station-hour, converts scaled weather to physical units, labels codes,
rolls the hours up into daily and weekly tables and answers the analytical
questions asked of those tables. Every operator is a DataFrame function built
from Spark's built-in expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
