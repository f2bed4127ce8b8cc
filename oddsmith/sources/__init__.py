"""Data sources and sinks: the lender's tables, raw text files and run outputs."""
