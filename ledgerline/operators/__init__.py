"""DataFrame-to-DataFrame operators: ingest, star schema, reports, quality checks,
dashboard requests, range filters, joins against checked-small sides and
positional numbering."""
