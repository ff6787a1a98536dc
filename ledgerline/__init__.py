"""Contract billing analytics on Spark.

From landed billing lines, contract price rules and employee rosters -- or from the raw export
responses they come from -- the jobs clean the data, classify charges as recurring, exam or
one-off, and compute product totals, the latest cost per covered person, contract minimums and a
one-row overview per contract, for every company at once.
"""

__version__ = "0.1.0"
