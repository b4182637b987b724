"""DataFrame-to-DataFrame operators; each works on tables and on streams
unless its docstring says it needs the whole table."""
