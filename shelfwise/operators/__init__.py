"""DataFrame-to-DataFrame building blocks of the warehouse.

Operators never read the clock and never collect a table: the run's time is
passed in as ``as_of`` and every result stays a lazy DataFrame, so callers can
chain them with ``df.transform`` and Catalyst optimises the whole chain.
"""
