"""Plans: runnable reports and jobs over a folder of order tables."""
