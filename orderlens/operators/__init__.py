"""Operators: DataFrame-to-DataFrame reports over the four order tables.

Each report takes an ``OrderTables`` bundle and returns a lazy DataFrame;
``*_of`` variants build the same report from an intermediate (a revenue
cube, per-order or per-customer totals) so one read can feed many reports.
The exact tiling reports are the exception to laziness: they freeze their
sorted input with a reliable checkpoint when called.
"""
